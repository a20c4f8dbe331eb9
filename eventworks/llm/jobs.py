"""Corpus jobs over the tables of a folder, each taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.chat_snapshots import maximal_conversations, render
from eventworks.llm.language_id import identify, train
from eventworks.llm.lexical_search import search
from eventworks.llm.mixture import count_words, mix
from eventworks.llm.ngram_join import near_copies
from eventworks.llm.paragraph_sketch import compare_with_edits
from eventworks.llm.pieces import decode, default_model, encode
from eventworks.llm.pivot_index import link_vectors
from eventworks.llm.repeated_spans import remove_repeats
from eventworks.llm.shards import assign, group_links
from eventworks.llm.tables import stored
from eventworks.llm.token_counts import count_tokens
from eventworks.llm.url_templates import judge_urls
from eventworks.sources.tables import read_table

#: Host and path in one string, and what to do with such pages.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]

#: Target shares; sources count alike within a language. All other languages
#: and documents without one count together, so that they don't displace these.
MIX_WEIGHTS = {"domain": {"notes": 0.2, "articles": 0.6, "books": 0.2}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "other": 0.01}}

SHARDS = 24

#: Longer texts don't fit a training example.
TOKEN_LIMIT = 4096


def mix_levels() -> dict[str, Column]:
    """Domain, told by the length of a text, then language (``other`` if it has
    no target share), then source."""
    size = F.length("text")
    domain = F.when(size >= 20_000, "books").when(size >= 1_000, "articles").otherwise("notes")
    lang = F.when(F.col("lang").isin(*MIX_WEIGHTS["lang"]), F.col("lang")).otherwise("other")
    return {"domain": domain, "lang": lang, "source": F.col("source")}


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return near_copies(read_table(spark, folder, "documents"), width=4, percent=85)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by path template."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document: equal texts together where quotas
    allow, row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2("text", 256).alias("same"))
    docs = stored(docs, "shard-documents")
    return assign(docs, group_links(docs, "same", docs.count() // SHARDS), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's best segmentation into pieces and the two next best;
    ``exact`` says whether decoding gives the text back."""
    model = default_model()
    rows = decode(encode(read_table(spark, folder, "documents").select("doc_id", "text"), model, n_best=3), model)
    return rows.select("doc_id", "pieces", "score", "others", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return link_vectors(read_table(spark, folder, "embeddings"), least=0.9)


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that aren't the start of a longer one, as chat text."""
    chats = render(maximal_conversations(read_table(spark, folder, "conversations")))
    return chats.select("conv_id", F.size("turns").alias("n_turns"), "snapshots", "rendered")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train(docs.where(~held_out))
    rows = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return rows.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that the target mix takes, and how often."""
    docs = mix(read_table(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS)
    return docs.select("doc_id", mix_levels()["domain"].alias("domain"), "lang", "source", count_words(F.col("text")).alias("tokens"), "copies")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated runs of 20 words are gone."""
    docs = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), window=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", (count_words(F.col("text")) + F.col("n_removed")).alias("n_words"), "n_removed",
                       F.sha2(words, 256).alias("kept_sha256"))


def compared_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return compare_with_edits(read_table(spark, folder, "documents"))


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training example."""
    counts = count_tokens(read_table(spark, folder, "documents"), default_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
