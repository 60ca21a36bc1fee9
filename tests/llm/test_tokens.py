"""Token folders against the tokenizers library, on texts made up for the test."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from starload.llm import tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_digests_read_back_equal_the_library(spark):
    texts = [None, "", " ", "One, two.\n\nThree  four", "été 漢字 <|endoftext|> x", "long words " * 3000] + [f"Text {i}, made up" for i in range(600)]
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3)
    tokenizer, expected, start = Tokenizer.from_file(FILE), [], 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = tokens.token_digests(docs, FILE, 2)
    assert sorted(map(tuple, got.collect())) == expected


def test_files_are_in_the_order_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i * 7 % 101, f"text {i}") for i in range(101)], "doc_id long, text string").repartition(4)
    tokens.write_tokens(tokens.encode_texts(docs, FILE, 2), str(tmp_path / "tokens"))
    files = sorted((tmp_path / "tokens/blocks").glob("*.parquet"))
    read = [[r.doc_id for r in spark.read.parquet(str(f)).select("doc_id").collect()] for f in files]
    assert [x for ids in read for x in ids] == list(range(101))
