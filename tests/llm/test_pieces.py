"""Encoding piece by piece against encoding whole texts, on texts made up for the test."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starload.llm.pieces import MARKS, PieceMemory, as_pieces, byte_strings, cut_pieces, joined_encoder
from starload.llm.words import text_blocks

PARTS = [" ", "  ", "\n", "\t ", "　", " ", "\u0085", " ", "été", "à", "word", "Don't", "'s", "12", ",", ".", "?!", "<|endoftext|>",
         "<|startoftext|>", "漢字", "é", "́", "ΑΣ", "İ", "\x00", "\x1c", "\U0001F600", "(a)", "x'll", "|", "ﬁ"]


def odd_texts(n=400):
    rng = random.Random(3)
    return [None, "", " "] + ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("limit", [8, 1 << 20])
def test_ids_of_pieces_are_those_of_whole_texts(name, limit):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encode = lambda texts: [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    memory = PieceMemory(lambda pieces: (encode([p.decode() for p in pieces]),), limit=limit)
    texts, found = odd_texts(), []
    for _, data, offsets in text_blocks(pa.array(texts), 200):
        starts, first = cut_pieces(data, offsets, marks=MARKS)
        ids, counts = memory.runs(memory.find(as_pieces(data, starts)))
        ends = [0, *counts.cumsum()]
        found += [ids[ends[a]:ends[b]].tolist() for a, b in zip(first, first[1:])]
    assert found == encode([t or "" for t in texts])


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_joined_pieces_have_the_ids_they_have_alone(name):
    tokenizer = Counting(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    texts = [*odd_texts(2000), *(f"made up {i} words" for i in range(3000))]
    _, data, offsets = next(text_blocks(pa.array(texts), 1 << 30))
    pieces = byte_strings(as_pieces(data, cut_pieces(data, offsets, marks=MARKS)[0]).dictionary)
    random.Random(5).shuffle(pieces)
    memory = PieceMemory(joined_encoder(tokenizer))
    ids, counts = memory.runs(memory.find(pa.array(pieces, pa.large_binary()).dictionary_encode()))
    alone = tokenizer.tokenizer.encode_batch([p.decode() for p in pieces], add_special_tokens=False)
    assert counts.tolist() == [len(x.ids) for x in alone]
    assert ids.tolist() == [i for x in alone for i in x.ids]
    if name.startswith("byte"):
        assert tokenizer.texts < 0.7 * len(pieces)
