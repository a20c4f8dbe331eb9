"""Piece encoding: exact round trips, and the n best against all paths."""

import random

import sentencepiece

from eventworks.llm.pieces import PieceModel, decode, default_model, encode, piece_scores


def every_path(model: PieceModel, text: str) -> list[tuple]:
    if not text:
        return [(0.0, ())]
    out = []
    for k in range(1, len(text) + 1):
        piece = model.pieces.get(text[:k])
        options = [(piece[1], (piece[0],))] if piece else []
        if k == 1 and not piece:
            options = [(model.fallback, tuple(model.bytes[b] for b in text[0].encode()))]
        out += [(s + t, ids + rest) for s, ids in options for t, rest in every_path(model, text[k:])]
    return out


def test_n_best_against_all_paths():
    model = PieceModel(default_model())
    for text in (" internal", " über", " ▁x", "  the", "....!!", " ná"):
        paths = sorted(every_path(model, text), reverse=True)
        got = model.n_best(text, 6)
        assert [s for s, _ in got] == [s for s, _ in paths[:6]]
        assert len(set(got)) == len(got) and set(got) <= set(paths)


def test_round_trip_and_alternatives(spark):
    rnd = random.Random(1)
    alphabet = "the and in ing er schön été 世界 ▁ ́ 😀 \n \t  . , ) 1 23 <0x0A> </s>".split(" ") + [" "]
    texts = ["".join(rnd.choices(alphabet, k=rnd.randrange(0, 25))) for _ in range(200)] + [None, "", " ", "a", "ab " * 30_000, "x" * 3000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id bigint, text string, score double")
    rows = decode(encode(docs, default_model(), 4), default_model()).collect()
    assert len(rows) == len(texts) and all(r.decoded == r.text == texts[r.doc_id] and r.score == 0.5 for r in rows)
    model = PieceModel(default_model(), piece_scores(docs, default_model()))
    for r in rows[:200]:
        if not r.text:
            continue
        want = model.n_best(f" {r.text}", 4)
        assert [r.score_, *(o.score for o in r.others)] == [s for s, _ in want]
        for o in r.others:
            ids, moved = list(r.pieces), 0
            for c in o.changes:
                ids[c.at + moved : c.at + moved + c.drop] = c.pieces
                moved += len(c.pieces) - c.drop
            assert b"".join(model.values[i] for i in ids).decode() == f" {r.text}"
    assert encode(docs.limit(0), default_model()).count() == 0


def test_reads_ids_of_the_library(spark):
    text = "Hello wörld\n\n a  b"
    ids = sentencepiece.SentencePieceProcessor(model_file=default_model()).encode(text)
    assert decode(spark.createDataFrame([(ids,), (None,)], "pieces array<int>"), default_model()).collect()[0].decoded == text


def test_about_as_many_pieces_as_the_library(spark, sf0001):
    """Within one in fifty over the corpus, and never many more in a text."""
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    sizes = [(len(r.pieces), len(library.encode(r.text))) for r in encode(docs, default_model()).collect() if r.text]
    assert abs(sum(a for a, _ in sizes) / sum(b for _, b in sizes) - 1) < 0.02
    assert all(a <= 1.1 * b + 2 for a, b in sizes)
