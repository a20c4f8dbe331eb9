"""The corpus jobs on whole small tables, and the pipeline's stages."""

import hashlib
import re
import zlib

import corpus_pipeline
from eventworks.llm import jobs
from tests.llm.test_repeated_spans import expected


def test_languages_of_unseen_documents(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.predicted_languages(spark, sf001).collect()
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == len(docs) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in unseen) >= 0.95 * len(unseen)
    assert sum(r.accepted for r in rows) >= 0.99 * len(rows)


def test_digest_of_what_is_left(spark, sf0001):
    docs = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    left = expected([(i, " ".join(words)) for i, words in docs.items()], 20)
    rows = jobs.documents_without_repeats(spark, sf0001).collect()
    assert len(rows) == len(docs) and any(r.n_removed for r in rows)
    for r in rows:
        assert (r.n_words, r.n_removed) == (len(docs[r.doc_id]), len(docs[r.doc_id]) - len(left[r.doc_id]))
        assert r.kept_sha256 == hashlib.sha256(b" ".join(left[r.doc_id])).hexdigest()


def test_jobs_take_odd_tables(spark, odd_dir):
    size = {t: spark.read.parquet(f"{odd_dir}/{t}.parquet").count() for t in ("documents", "pages", "embeddings")}
    for job, table in ((jobs.near_copy_groups, "documents"), (jobs.judged_pages, "pages"), (jobs.sharded_documents, "documents"),
                       (jobs.encoded_documents, "documents"), (jobs.linked_vectors, "embeddings"), (jobs.predicted_languages, "documents"),
                       (jobs.documents_without_repeats, "documents"), (jobs.compared_versions, "documents")):
        assert job(spark, odd_dir).count() == size[table], job.__name__
    assert jobs.rendered_conversations(spark, odd_dir).count() > 0
    assert jobs.encoded_documents(spark, odd_dir).where("not exact").count() == 0
    assert jobs.mixed_sources(spark, odd_dir).count() > 0


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns and 0 < docs.count(), name
        if name != "source mix":
            assert docs.count() <= before
            before = docs.count()
    assert corpus_pipeline.run(spark, sf0001).where("size(pieces) > 0").count() > 0
