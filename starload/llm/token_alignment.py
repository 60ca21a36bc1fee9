"""Alignment of two tokenizers' tokens over the same text, and how often ids meet.

Both tokenizers' tokens cover the bytes of a text. Where one of each ends at the same byte,
a group of tokens ends. Tokens that share bytes are linked, and the links of an id pair are
counted over the corpus.

A long text is worked on in byte ranges. A range gives a `Fragment`: closed groups, and at
either end bytes that can't be encoded before the neighbouring range is known. Joining
fragments closes the groups between them. The order of joining doesn't matter, so a tree of
Spark tasks puts the ranges of very long texts together.

Texts that are NULL or empty, or that the second tokenizer doesn't render byte for byte,
have no tokens. Rows with equal or NULL ``doc_id`` stay rows of their own.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.block_join import join_entries
from starload.llm.pieces import SPACE, PieceMemory, as_pieces, cut_pieces, shared_memory
from starload.llm.tokens import pack_ids, unpack_ids
from starload.llm.words import limit_batches, text_blocks
from starload.session import store

#: Bytes of the ranges that longer texts are cut into, and ranges that one task joins at once.
RANGE_BYTES, FANOUT = 1 << 18, 16
#: Bytes of text worked on at once, and distinct pieces that a Python worker remembers.
BLOCK_BYTES, REMEMBERED = 4 << 20, 1 << 18
SIZES = ["n_a", "n_b", "n_groups", "n_links"]
_LOW = (1 << 32) - 1


class Aligner:
    """Aligns runs of pieces (see `starload.llm.pieces`) with a byte-level tokenizer's
    definition and a sentencepiece model that has byte fallback."""

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
        self._a.encode_special_tokens = True
        vocabulary = self._a.get_vocab(with_added_tokens=True)
        self._a_bytes = dict(zip(vocabulary.values(), map(len, vocabulary)))  # a byte-level piece has one character a byte
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [1 if self._b.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in enumerate(pieces)]
        self._space = self._b.piece_to_id("▁")
        self.memory = PieceMemory(self._align, (np.int64, np.uint8, np.int64), REMEMBERED)

    def renders(self, text: str) -> bool:
        """Whether the second tokenizer's pieces spell the text as it is, after a space."""
        return "▁" not in text and self._b.normalize(text) == ("▁" + text.replace(" ", "▁") if text else "")

    def rendered(self, batch: pa.RecordBatch) -> pa.Array:
        """The texts and ranges of a batch, without the whole texts that aren't rendered as they are."""
        texts = batch.column("data").cast(pa.large_binary()).view(pa.large_string())
        whole = batch.column("text_key").is_null()
        kept = [not w.as_py() or not t.is_valid or self.renders(t.as_py()[1:]) for w, t in zip(whole, texts)]
        return texts if all(kept) else pc.if_else(pa.array(kept), texts, None)

    def _align(self, pieces: list[bytes]) -> tuple[list, list, list]:
        """Links, groups as text, and numbers of tokens and groups of each piece."""
        texts = [p.decode() for p in pieces]  # each begins with the space that the second tokenizer adds
        first = [x.ids for x in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        second = self._b.encode([t[1:] for t in texts], num_threads=1)
        found = [self._align_tokens(a, b or [self._space]) for a, b in zip(first, second)]
        return tuple(map(list, zip(*found)))

    def _align_tokens(self, a: list[int], b: list[int]) -> tuple[list[int], bytes, tuple[int, int, int]]:
        links, groups, i, j, from_a, from_b = [], [], 0, 0, 0, 0
        end_a, end_b = self._a_bytes[a[0]], self._b_bytes[b[0]]
        while True:
            links.append(a[i] << 32 | b[j])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))};")
                from_a, from_b = i, j
                if i == len(a):
                    return links, "".join(groups).encode(), (len(a), len(b), len(groups))
            if step_a:
                end_a += self._a_bytes[a[i]]
            if step_b:
                end_b += self._b_bytes[b[j]]

    def closed(self, span: bytes) -> Fragment:
        """The fragment of bytes that begin and end where pieces do."""
        if not span:
            return Fragment(is_open=False)
        data = np.frombuffer(span, np.uint8)
        starts, _ = cut_pieces(data, np.array([0, len(data)]), before=SPACE)
        places = self.memory.find(as_pieces(data, starts))
        links, sizes = self.memory.runs(places)[0], self.memory.runs(places, 2)[0].reshape(-1, 3).sum(axis=0)
        return Fragment(is_open=False, groups=self.memory.runs(places, 1)[0].tobytes(),
                        sizes=np.append(sizes, len(links)), new_links=[links])


@dataclass
class Fragment:
    """A byte range's open beginning, closed groups and open end.

    An open fragment has no place yet where pieces are known to end: all of it is ``head``.
    ``new_links`` are the links of the groups that closed when fragments were joined.
    """

    head: bytes = b""
    is_open: bool = True
    groups: bytes = b""
    tail: bytes = b""
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    new_links: list = field(default_factory=list)

    def join(self, other: Fragment, aligner: Aligner) -> Fragment:
        """The fragment of both ranges, this one first."""
        if self.is_open and other.is_open:
            return Fragment(self.head + other.head)
        if self.is_open:
            return Fragment(self.head + other.head, False, other.groups, other.tail, other.sizes, other.new_links)
        if other.is_open:
            return Fragment(self.head, False, self.groups, self.tail + other.head, self.sizes, self.new_links)
        middle = aligner.closed(self.tail + other.head)
        return Fragment(self.head, False, self.groups + middle.groups + other.groups, other.tail,
                        self.sizes + middle.sizes + other.sizes, self.new_links + middle.new_links + other.new_links)

    def close(self, aligner: Aligner) -> Fragment:
        """The fragment of a whole text, whose ends are ends of pieces."""
        edge = aligner.closed(b"")
        return edge.join(self, aligner).join(edge, aligner)


def open_ends(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, first: np.ndarray, ranged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``from, to``: the pieces of each row that are closed.

    In a row that is a range (``ranged``), the first piece and the last one are open, and so is
    the second one if the byte before it may be the end of a character that began earlier.
    """
    begin, end = first[:-1].copy(), first[1:].copy()
    begin[ranged] += 1
    second = starts[np.minimum(begin, len(starts) - 1)] if len(starts) else begin
    begin[ranged & (begin < end) & (second - offsets[:-1] < 2)] += 1
    end[ranged] -= 1
    return begin, np.maximum(begin, end)


ROW = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text_key", T.StringType()), T.StructField("part", T.LongType()),
    *[T.StructField(n, T.LongType()) for n in SIZES], T.StructField("groups_sha256", T.StringType()),
    T.StructField("head", T.BinaryType()), T.StructField("is_open", T.BooleanType()),
    T.StructField("groups", T.BinaryType()), T.StructField("tail", T.BinaryType())])
BLOCKS = T.StructType([
    T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(ROW)), T.StructField("places", T.BinaryType()),
    T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])
PARTS = "doc_id long, text_key string, part long, data binary"


def digest(groups: bytes) -> str:
    """Digest of the groups' text without its last mark; empty without groups."""
    return hashlib.sha256(groups[:-1]).hexdigest() if groups else ""


class Alignment:
    """The steps of aligning a corpus with one pair of tokenizer files."""

    def __init__(self, first_file: str, second_file: str, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT):
        with open(first_file, encoding="utf-8") as f, open(second_file, "rb") as g:
            first, second = f.read(), g.read()
        self.range_bytes, self.fanout = range_bytes, fanout
        name = hashlib.sha256(first.encode() + second).hexdigest()
        self.aligner = lambda: shared_memory(name, lambda: Aligner(first, second))

    def parts(self, docs: DataFrame) -> DataFrame:
        """Texts after a space, as bytes: short ones whole, longer ones as ranges dealt to all tasks."""
        limit_batches(docs)
        limit, aligner = self.range_bytes, self.aligner

        def run(batches):
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    text, key = text.as_py(), uuid.uuid4().hex
                    data = b" " + text.encode() if aligner().renders(text) else b""
                    for k in range(max(1, -(-len(data) // limit))):
                        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in [
                            (doc_id.as_py(), pa.int64()), (key, pa.string()), (k, pa.int64()),
                            (data[k * limit : (k + 1) * limit], pa.binary())]], ["doc_id", "text_key", "part", "data"])

        docs = docs.select(F.col("doc_id").cast("long"), "text")
        long_text = F.coalesce(F.octet_length("text") >= limit, F.lit(False))
        ranges = store(docs.where(long_text).mapInArrow(run, PARTS), "text-ranges")
        short = docs.where(~long_text).select("doc_id", F.lit(None).cast("string").alias("text_key"), F.lit(0).cast("long").alias("part"),
                                              F.concat(F.lit(" "), F.nullif("text", F.lit(""))).cast("binary").alias("data"))
        return short.unionByName(ranges.repartition("text_key", "part"))

    def blocks(self, parts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Blocks of texts and ranges: their sizes, digests or open ends, and links as places in ``pairs``."""
        aligner = self.aligner

        def run(batches):
            tools = aligner()
            for batch in batches:
                for row, data, offsets in text_blocks(tools.rendered(batch), block_bytes):
                    yield _block(tools.memory, batch.slice(row, len(offsets) - 1), data, offsets)

        return parts.mapInArrow(run, BLOCKS)

    def join_ranges(self, rows: DataFrame) -> DataFrame:
        """Whole texts from the rows of their ranges: ``text_key, doc_id``, sizes, digest, and
        the links that closed between ranges."""
        aligner, fanout = self.aligner, self.fanout
        schema = T.StructType([f for f in ROW if f.name != "groups_sha256"] + [T.StructField("new_links", T.ArrayType(T.LongType()))])
        names = schema.names

        def join(table: pa.Table) -> pa.Table:
            tools, joined, found = aligner(), None, table.sort_by("part").to_pylist()
            for r in found:
                one = Fragment(r["head"], r["is_open"], r["groups"], r["tail"], np.array([r[n] for n in SIZES]), [r["new_links"]])
                joined = one if joined is None else joined.join(one, tools)
            return as_table(found[0], found[0]["part"] // fanout, joined)

        def as_table(row: dict, part: int, x: Fragment) -> pa.Table:
            links = np.concatenate([np.asarray(n, np.int64) for n in x.new_links]) if x.new_links else np.zeros(0, np.int64)
            values = [row["doc_id"], row["text_key"], part, *x.sizes.tolist(), x.head, x.is_open, x.groups, x.tail, links.tolist()]
            return pa.table([pa.array([v], t) for v, t in zip(values, [
                pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary(), pa.bool_(), pa.binary(), pa.binary(), pa.list_(pa.int64())])], names)

        def close(batches):
            for batch in batches:
                for r in batch.to_pylist():
                    x = Fragment(r["head"], r["is_open"], r["groups"], r["tail"], np.array([r[n] for n in SIZES]), [r["new_links"]]).close(aligner())
                    links = np.concatenate([np.asarray(n, np.int64) for n in x.new_links])
                    values = [r["text_key"], r["doc_id"], *x.sizes.tolist(), digest(x.groups), links.tolist()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [
                        pa.string(), *[pa.int64()] * 5, pa.string(), pa.list_(pa.int64())])], whole.names)

        rows = rows.withColumn("new_links", F.array().cast("array<bigint>")).select(*names)
        last = rows.agg(F.max("part")).first()[0] or 0
        while last > 0:
            rows = store(rows.groupBy("text_key", F.floor(F.col("part") / fanout)).applyInArrow(join, schema), "joined-ranges")
            last //= fanout
        whole = T.StructType([T.StructField("text_key", T.StringType()), T.StructField("doc_id", T.LongType()),
                              *[T.StructField(n, T.LongType()) for n in SIZES], T.StructField("groups_sha256", T.StringType()),
                              T.StructField("new_links", T.ArrayType(T.LongType()))])
        return rows.mapInArrow(close, whole)


def _block(memory: PieceMemory, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """One row of `BLOCKS` for the rows of a batch and their bytes."""
    starts, first = cut_pieces(data, offsets, before=SPACE)
    keys = batch.column("text_key")
    ranged = keys.is_valid().to_numpy(zero_copy_only=False)
    begin, end = open_ends(data, offsets, starts, first, ranged)
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.add.at(steps, end, -1)
    places = memory.find(as_pieces(data, starts, np.cumsum(steps)[:-1] > 0))
    bounds = np.append(0, np.cumsum(end - begin))

    def by_row(counts: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(counts))[bounds]

    links, link_counts = memory.runs(places)
    text, text_counts = memory.runs(places, 1)
    sizes = memory.runs(places, 2)[0].reshape(-1, 3)
    link_ends, text_ends = by_row(link_counts), by_row(text_counts)
    groups = [text[a:b].tobytes() for a, b in zip(text_ends, text_ends[1:])]
    at = np.append(starts, len(data))
    head, tail, is_open = [], [], ranged & (begin == end)
    for r, (a, b) in enumerate(zip(offsets, offsets[1:])):
        inner, outer = (at[begin[r]], at[end[r]]) if ranged[r] and not is_open[r] else (b, b)
        head.append(data[a:inner].tobytes() if ranged[r] else None)
        tail.append(data[outer:b].tobytes() if ranged[r] else None)
    pairs = pa.array(links).dictionary_encode()
    codes = pairs.indices.to_numpy()
    rows = pa.StructArray.from_arrays([
        batch.column("doc_id"), keys, batch.column("part"), *[pa.array(np.diff(by_row(sizes[:, k]))) for k in range(3)],
        pa.array(np.diff(link_ends)), pa.array([None if r else digest(g) for r, g in zip(ranged, groups)], pa.string()),
        pa.array(head, pa.binary()), pa.array(is_open), pa.array([g if r else None for r, g in zip(ranged, groups)], pa.binary()),
        pa.array(tail, pa.binary())], ROW.names)
    one = pa.array([0, len(rows)], pa.int32()), pa.array([0, len(pairs.dictionary)], pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([uuid.uuid4().int >> 65]), pa.ListArray.from_arrays(one[0], rows), pa.array([pack_ids(codes)]),
        pa.ListArray.from_arrays(one[1], pairs.dictionary),
        pa.ListArray.from_arrays(one[1], pa.array(np.bincount(codes, minlength=len(pairs.dictionary))))], BLOCKS.names)


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair, n, best``: links of every id pair, from ``pair, n`` counted in parts, and whether
    no other pair of the same second id has more."""
    counted = store(links.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit(_LOW)).alias("second")
    most = counted.groupBy(second).agg(F.max("n").alias("most"))
    return counted.select("pair", "n", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


SUMS = "doc_id long, text_key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"


def _sum_links(batches):
    """The rows of blocks with the sums over their links."""
    for batch in batches:
        for k in range(batch.num_rows):
            rows, places, n, best = (batch.column(c)[k] for c in range(4))
            rows, places = rows.values, unpack_ids(places.as_py()).astype(np.int64)
            ends = np.append(0, np.cumsum(rows.field("n_links").to_numpy()))
            sums = []
            for found in (best, n):
                values = found.values.to_numpy(zero_copy_only=False).astype(np.int64) if found.is_valid else np.zeros(0, np.int64)
                sums.append(np.diff(np.append(0, np.cumsum(values[places]))[ends]))
            names = ["doc_id", "text_key", *SIZES, "groups_sha256"]
            yield pa.RecordBatch.from_arrays([rows.field(c) for c in names] + [pa.array(x) for x in sums], names + ["n_best", "count_sum"])


def align_tokens(docs: DataFrame, first_file: str, second_file: str, range_bytes: int = RANGE_BYTES,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are.

    ``n_best`` are the links whose id pair is the most common one of its second id, and
    ``count_sum`` adds up the links' counts over the corpus.
    """
    work = Alignment(first_file, second_file, range_bytes)
    blocks = store(work.blocks(work.parts(docs), block_bytes), "aligned-blocks")
    ranges = blocks.select(F.explode("rows").alias("r")).where("r.text_key is not null").select("r.*")
    whole = store(work.join_ranges(ranges), "joined-texts")
    between = whole.select("text_key", F.explode("new_links").alias("pair"))
    inside = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("p.pairs", "p.times")
    counts = store(pair_counts(inside.toDF("pair", "n").unionByName(between.select("pair", F.lit(1).cast("long").alias("n")))), "pair-counts")
    joined = join_entries(blocks.select("block", F.transform("rows", lambda r: F.struct(
        *[r[c].alias(c) for c in ("doc_id", "text_key", *SIZES, "groups_sha256")])).alias("rows"), "places", "pairs"), "pairs", counts, "pair")
    summed = store(joined.select("rows", "places", F.col("found.n").alias("n"), F.col("found.best").alias("best")).select(
        "rows", "places", "n", "best").mapInArrow(_sum_links, SUMS), "link-sums")
    sums = [F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")]
    added = summed.where("text_key is not null").select("text_key", "n_best", "count_sum").unionByName(
        between.join(counts, "pair").select("text_key", F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum")))
    long_texts = whole.drop("new_links").join(added.groupBy("text_key").agg(*sums), "text_key")
    return summed.where("text_key is null").unionByName(long_texts).drop("text_key")
