"""Token alignment against whole texts worked out in plain Python; the texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starload.llm.pieces import SPACE, as_pieces, cut_pieces
from starload.llm.token_alignment import Aligner, Fragment, align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PARTS = [" ", "  ", "\n", "　", "Word", "don't", "été", "12", ",", "?!", "<|endoftext|>", "<s>", "漢字", "é", "ΑΣ", "\x00", "(a)", "😀", "the"]


def made_up_texts(n=250):
    rng = random.Random(9)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(n)]
    return texts + ["one▁mark", "漢" * 700, "w " * 900, "word  ", " "]


def byte_values():
    """Characters of byte-level pieces, by the byte that they stand for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def expected(rows):
    a, b = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    a.encode_special_tokens = True
    values, links, out = byte_values(), {}, []
    for k, (doc_id, text) in enumerate(rows):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        bytes_a = [bytes(values[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            links[k] = []
            out.append([doc_id, 0, 0, 0, 0, ""])
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]), np.cumsum([*map(len, bytes_b)])
        both, links[k], groups = sorted({*ends_a} & {*ends_b}), [], defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
            for i, e in zip(ids, ends):
                groups[next(x for x in both if x >= e)][side].append(i)
        for i, e, x in zip(ids_a, ends_a, bytes_a):
            links[k] += [(i, j) for j, f, y in zip(ids_b, ends_b, bytes_b) if e - len(x) < f and f - len(y) < e]
        text_of = ";".join("|".join(",".join(map(str, side)) for side in groups[e]) for e in both)
        out.append([doc_id, len(ids_a), len(ids_b), len(both), len(links[k]), hashlib.sha256(text_of.encode()).hexdigest()])
    counts, most = Counter(x for found in links.values() for x in found), Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*row, sum(counts[x] == most[x[1]] for x in links[k]), sum(counts[x] for x in links[k])) for k, row in enumerate(out)]


@pytest.mark.parametrize("range_bytes", [64, 1 << 18])
def test_alignment_equals_plain_python(spark, range_bytes):
    rows = [*enumerate(made_up_texts()), (None, "no id"), (3, None), (3, "")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, part string").repartition(3)
    got = align_tokens(docs, FIRST, SECOND, range_bytes, block_bytes=3000).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows)))


def test_an_empty_table_has_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), FIRST, SECOND).collect() == []


def test_fragments_join_in_any_order():
    with open(FIRST, encoding="utf-8") as f, open(SECOND, "rb") as g:
        aligner = Aligner(f.read(), g.read())
    data, rng = b" " + " été the  Word,漢字 don't".encode() * 3, random.Random(2)
    whole = aligner.closed(data)

    def leaf(part):
        """A range whose only known ends of pieces are before spaces two bytes in or later."""
        places = [k for k in range(2, len(part)) if part[k] == 32 and part[k - 1] != 32]
        if len(places) < 2:
            return Fragment(part)
        inner = aligner.closed(part[places[0]:places[-1]])
        return Fragment(part[:places[0]], False, inner.groups, part[places[-1]:], inner.sizes, inner.new_links)

    for _ in range(40):
        cuts = sorted(rng.sample(range(1, len(data)), 5))
        parts = [leaf(data[a:b]) for a, b in zip([0, *cuts], [*cuts, len(data)])]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k:k + 2] = [parts[k].join(parts[k + 1], aligner)]
        closed = parts[0].close(aligner)
        assert closed.groups == whole.groups and (closed.sizes == whole.sizes).all()
        assert sorted(np.concatenate(closed.new_links)) == sorted(np.concatenate(whole.new_links))
