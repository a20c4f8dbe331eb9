"""Token counts against the vocabulary's own library."""

import random

import pytest
import sentencepiece

from eventworks.llm.pieces import default_model
from eventworks.llm.token_counts import count_tokens

ODD = [None, "", " ", "  ", "a", " a", "a  b   c", "a\tb\nc\r\n", "\n\n x", "▁a ▁", "½①éé 　x", "<s> </s><0x0A><unk>", "\x00a", "﻿2024-03",
       "x" * 5000, "don't stop-me 12345 3.14", "日本語のテキスト", "é" * 40, " " * 100 + "end"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_same_counts_as_the_library(spark, library):
    rnd = random.Random(5)
    pool = ["the", "The", "tokenization", "naïve", "Straße", " ", "  ", "\n", "\t", ".", ",", "(", "42", "0x1F", "…", "ß", "▁", "中", "é", "👍🏽", "don't", "-", " "]
    texts = ODD + ["".join(rnd.choice(pool) for _ in range(rnd.randrange(1, 120))) for _ in range(300)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, pieces bigint"), default_model()).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == [
        (i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows]


def test_rare_parts_are_joined_too(spark, library, monkeypatch):
    monkeypatch.setattr("eventworks.llm.token_counts.FREQUENT_PARTS", 3)
    rows = [(i, "the same words again and " + f"other{i} " * i) for i in range(40)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), default_model()).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(library.encode(t)) for i, t in rows}


def test_repeated_ids_and_an_empty_table(spark):
    schema = "doc_id bigint, text string"
    assert count_tokens(spark.createDataFrame([], schema), default_model()).count() == 0
    rows = count_tokens(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (None, None)], schema), default_model()).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == [(0, 1, 1), (1, 6, 4)]
