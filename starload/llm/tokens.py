"""Token ids in Huffman-coded files, in document order.

Ids are counted over the whole corpus, and a canonical code with limited length is made
from the counts, so its lengths alone describe it. Each document is a block of its own,
and the bit offset of every 256th id is kept with it. Decoding looks up whole codes in a
table and starts at all those offsets at once.

A token folder holds two Parquet tables: ``code`` (``id, bits``) and ``blocks``
(``doc_id, n_tokens, offsets, data``), whose files are in ascending order of ``doc_id``.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.pieces import BLOCK_BYTES, MARKS, PieceMemory, as_pieces, cut_pieces, joined_encoder, shared_memory
from starload.llm.words import add_columns, text_blocks
from starload.session import new_folder, store

CODE_BITS = 16
STRIDE = 256
_BLOCK_IDS = 1 << 20
#: Ids of a document on their way to the coder: unsigned 32-bit integers without leading zero planes.
_IDS = np.dtype("<u4")


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id, ids``: token ids of the whole ``text`` as packed bytes, ending in ``end_id``.

    NULL texts count as empty. The tokenizer's file is read once and sent to the tasks,
    which encode each distinct piece of text once (see `starload.llm.pieces`).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    name = hashlib.sha256(definition.encode()).hexdigest()

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        return PieceMemory(joined_encoder(Tokenizer.from_str(definition)))

    def compute():
        memory = shared_memory(name, make)

        def step(batch: pa.RecordBatch) -> list:
            packed = []
            for _, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                starts, first = cut_pieces(data, offsets, marks=MARKS)
                ids, counts = memory.runs(memory.find(as_pieces(data, starts)))
                ends = np.append(0, np.cumsum(counts))[first]
                packed += [pack_ids(np.append(ids[a:b], end_id)) for a, b in zip(ends, ends[1:])]
            return [packed]
        return step

    return add_columns(docs.select("doc_id", "text"), T.StructType([T.StructField("ids", T.BinaryType())]), compute).drop("text")


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids as one plane per byte place; places that are 0 throughout are left out."""
    planes = ids.astype(_IDS).view(np.uint8).reshape(-1, 4).T
    used = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
    return bytes([used]) + planes[:used].tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    out = np.zeros((planes.shape[1], 4), np.uint8)
    out[:, : packed[0]] = planes.T
    return out.view(_IDS)[:, 0]


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for the given counts (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, kinds = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        kinds.append(rank < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(kinds):
        own = int(leaf[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Code:
    """A canonical prefix code given by the ids in use and their lengths."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        self.limit = int(self.bits.max(initial=1))
        spans = np.int64(1) << (self.limit - self.bits)
        codes = (np.cumsum(spans) - spans) >> (self.limit - self.bits)
        size = int(self.ids.max(initial=0)) + 1
        self.code_of, self.bits_of = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code_of[self.ids], self.bits_of[self.ids] = codes, self.bits
        self.table = np.zeros((1 << self.limit) + 1, np.int64)  # id and length of the code that starts with these bits
        entries = np.repeat(self.ids << 6 | self.bits, spans)
        self.table[: len(entries)] = entries

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[int]]:
        """``data, offsets``: the bits of the ids, and the bit offset of every `STRIDE`th id."""
        bits = self.bits_of[ids]
        at = np.cumsum(bits) - bits
        wide = self.code_of[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        word = at >> 5
        head = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[head]] |= np.bitwise_or.reduceat(wide >> np.uint64(32), head)
        out[word[head] + 1] |= np.bitwise_or.reduceat(wide & np.uint64(0xFFFFFFFF), head)
        size = (int(at[-1] + bits[-1]) + 7) // 8
        return out.astype(">u4").tobytes()[:size], at[::STRIDE].tolist()

    def decode(self, blocks: list[bytes], offsets: list[list[int]], counts: list[int]) -> np.ndarray:
        """The ids of several blocks, one after the other; all offsets are decoded side by side."""
        data = np.frombuffer(b"".join(blocks) + bytes(8), np.uint8).astype(np.uint32)
        ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        start = np.cumsum([0, *map(len, blocks)])[:-1] * 8
        lanes = np.array([len(x) for x in offsets])
        at = np.repeat(start, lanes) + np.concatenate([np.asarray(x, np.int64) for x in offsets])
        left = np.repeat(counts, lanes) - STRIDE * (np.arange(len(at)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        out, last = np.zeros((len(at), STRIDE), np.int64), len(ahead) - 1
        for k in range(min(STRIDE, int(left.max(initial=0)))):
            bits = (ahead[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.limit)
            entry = self.table[bits]
            out[:, k] = entry >> 6
            at += entry & 63
        return out[np.arange(STRIDE) < left[:, None]]


def count_ids(encoded: DataFrame) -> DataFrame:
    """``id, n`` over all documents, summed within each task before the shuffle."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            packed = batch.column("ids").to_pylist()
            for row in range(0, len(packed), 500):  # a count is as long as the vocabulary, so not one for each document
                found = np.bincount(np.concatenate([unpack_ids(x) for x in packed[row : row + 500]]))
                if len(found) > len(total):
                    found[: len(total)] += total
                    total = found
                else:
                    total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_tokens(encoded: DataFrame, folder: str) -> None:
    """Write ``doc_id, ids`` (see `encode_texts`) as a token folder, NULL ids first."""
    spark = encoded.sparkSession
    counts = count_ids(encoded).toPandas()  # one row per vocabulary entry
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    bits = code_lengths(n, max(CODE_BITS, len(ids).bit_length() + 1))
    code = Code(ids, bits)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("bits", T.LongType())])
    spark.createDataFrame(list(zip(ids.tolist(), bits.tolist())), schema).coalesce(1).write.parquet(f"{folder}/code")

    def compute():
        def step(batch: pa.RecordBatch) -> list:
            counts, offsets, data = [], [], []
            for packed in batch.column("ids"):
                ids = unpack_ids(packed.as_py())
                block, at = code.encode(ids)
                counts.append(len(ids))
                offsets.append(at)
                data.append(block)
            return [counts, offsets, data]
        return step

    added = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("offsets", T.ArrayType(T.LongType())),
                          T.StructField("data", T.BinaryType())])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # coded after the shuffle: what comes before a range shuffle runs twice, first to find the ranges
    ordered = encoded.select("doc_id", "ids").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    add_columns(ordered, added, compute).drop("ids").write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str, columns: dict[str, T.DataType], digest) -> DataFrame:
    """Decode a token folder: ``doc_id, n_tokens`` and what ``digest(ids)`` returns for each
    document, as ``columns``."""
    rows = spark.read.parquet(f"{folder}/code").collect()  # one row per vocabulary entry
    code = Code(np.array([r["id"] for r in rows], np.int64), np.array([r["bits"] for r in rows], np.int64))

    def compute():
        def step(batch: pa.RecordBatch) -> list:
            counts, found = batch.column("n_tokens").to_pylist(), []
            offsets, data = batch.column("offsets").to_pylist(), batch.column("data").to_pylist()
            row = 0
            while row < len(counts):
                end = row + 1
                while end < len(counts) and sum(counts[row : end + 1]) <= _BLOCK_IDS and end - row < 1000:
                    end += 1
                ids = code.decode(data[row:end], offsets[row:end], counts[row:end])
                found += [digest(x) for x in np.split(ids, np.cumsum(counts[row:end])[:-1])]
                row = end
            return [list(x) for x in zip(*found)]
        return step

    added = T.StructType([T.StructField(name, kind) for name, kind in columns.items()])
    return add_columns(spark.read.parquet(f"{folder}/blocks"), added, compute).drop("offsets", "data")


def with_start(counted: DataFrame) -> DataFrame:
    """Add ``start``: the sum of ``n_tokens`` of all rows before, by ``doc_id``.

    Sums within id ranges and offsets between them; no task sees all rows.
    """
    partitions = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = store(store(counted, "token-counts").repartitionByRange(partitions, "doc_id").withColumn(
        "_range", F.spark_partition_id()), "token-ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranged.groupBy("_range").agg(F.sum("n_tokens").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(offsets), "_range").withColumn(
        "start", F.col("_offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).drop("_range", "_offset")


def token_digests(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write a corpus as a token folder and return, read back from it, each document's
    ``doc_id, start, n_tokens, ids_crc32``."""
    spark = docs.sparkSession
    folder = new_folder(spark, "tokens")
    write_tokens(store(encode_texts(docs, tokenizer_file, end_id), "token-ids"), folder)
    digests = read_tokens(spark, folder, {"ids_crc32": T.LongType()}, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),))
    return with_start(digests).select("doc_id", "start", "n_tokens", "ids_crc32")
