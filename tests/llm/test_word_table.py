"""The distinct-word table against the tokenizers library on whole texts made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from starload.llm import word_table
from starload.llm.pieces import MARKS, cut_pieces
from starload.llm.word_table import decode_ids, encode_texts, vocabulary

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = [" ", "\n\n", "　", "Word", "don't", "été", "12", ",", "?!", "<|endoftext|>", "漢字", "é", "ΑΣ", "\x00", "(a)", "😀"]


def test_ids_and_texts_equal_the_library(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [(1000, None, "a"), (1001, "", None), (None, "no id", "b"), (5, texts[5], "again"), (1002, "very long " * 50_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    got = decode_ids(encode_texts(docs, FILE, block_bytes=2000), vocabulary(FILE)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_an_empty_table_has_no_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, FILE), vocabulary(FILE)).collect() == []


def test_blocks_are_cut_alike_in_runs(monkeypatch):
    monkeypatch.setattr(word_table, "RUN_BYTES", 10)
    texts = ["", "one, two", "", " a very long text of many words", "x", "", "the end. ", ""]
    for kept in (texts, texts[:1], []):
        data = np.frombuffer("".join(kept).encode(), np.uint8)
        offsets = np.cumsum([0, *map(len, kept)])
        for got, expected in zip(word_table.cut_in_runs(data, offsets), cut_pieces(data, offsets, marks=MARKS)):
            assert got.tolist() == expected.tolist()


def test_documents_are_never_stored_on_the_way(spark):
    """Blocks of words travel only in shuffles, which keeps their disk space small."""
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert "Scan parquet" not in encode_texts(docs, FILE)._jdf.queryExecution().executedPlan().toString()


def test_workers_get_no_more_than_a_block_at_once(spark):
    docs = spark.createDataFrame([(i, f"text {i}" * (i % 3)) for i in range(1200)], "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_file(FILE)
    got = decode_ids(encode_texts(docs, FILE), vocabulary(FILE)).collect()
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= word_table.BLOCK_BYTES
    assert {r.doc_id: r.decoded for r in got} == {
        i: tokenizer.decode(tokenizer.encode(f"text {i}" * (i % 3), add_special_tokens=False).ids, False) for i in range(1200)}
