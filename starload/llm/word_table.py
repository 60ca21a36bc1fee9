"""Encoding and decoding texts through a table of distinct words.

Tasks cut the texts into words. Documents travel in blocks: a block lists each of its
distinct words once and holds one number for each place. The lists are dealt by a hash of the
word, so every part of the word table sees all uses of its words and the tokenizer encodes
each word once. The ids go back to the blocks, and there to the places where the words stand.
Decoding joins ids to the table of the vocabulary's pieces.

NULL texts count as empty and have no ids. Rows with equal or NULL ``doc_id`` stay rows of
their own. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.pieces import MARKS, PieceMemory, as_pieces, byte_strings, cut_pieces, gather, shared_memory
from starload.llm.tokens import pack_ids, unpack_ids
from starload.llm.words import limit_batches, text_blocks

#: Bytes of text in a block; the larger, the fewer blocks list the same word.
BLOCK_BYTES = 12 << 20
#: Bytes of a block that are cut into words at once.
RUN_BYTES = 1 << 20
#: Documents whose ids are placed or decoded at once.
_ROWS = 500

#: A block is one row with its documents and places, and one with the distinct words of each part.
BLOCKS = T.StructType([
    T.StructField("block", T.StringType()), T.StructField("part", T.IntegerType()), T.StructField("words", T.BinaryType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.LongType())),
    T.StructField("places", T.BinaryType())])
IDS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])


def pack_runs(values: bytes | np.ndarray, counts: np.ndarray) -> bytes:
    """Runs of bytes or ids, and how long each is, compressed."""
    sizes = pack_ids(counts)
    data = sizes + (values if isinstance(values, bytes) else pack_ids(values))
    head = np.array([len(data), len(sizes)], "<i8").tobytes()
    return head + pa.Codec("zstd", 9).compress(data, asbytes=True)


def unpack_runs(packed: bytes) -> tuple[bytes, np.ndarray]:
    """``values, counts`` of `pack_runs`; ids are still packed."""
    size, split = np.frombuffer(packed, "<i8", 2)
    data = pa.decompress(packed[16:], int(size), "zstd", asbytes=True)
    return data[split:], unpack_ids(data[:split]).astype(np.int64)


def pack_places(numbers: np.ndarray, part: np.ndarray) -> bytes:
    """The number of each place's word, and the part of each number, compressed."""
    rare = numbers[numbers >= 255]
    return pack_runs(np.minimum(numbers, 255).astype(np.uint8).tobytes() + pack_ids(rare), np.append(len(numbers), part))


def unpack_places(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    data, part = unpack_runs(packed)
    numbers = np.frombuffer(data, np.uint8, part[0]).astype(np.int64)
    numbers[numbers == 255] = unpack_ids(data[part[0] :])
    return numbers, part[1:]


def cut_in_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`cut_pieces` of a large block, a few texts at a time, which needs less memory."""
    rows = np.unique(np.append(np.searchsorted(offsets, np.arange(0, len(data), RUN_BYTES)), [0, len(offsets) - 1]))
    starts, first = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for a, b in zip(rows, rows[1:]):
        found, rank = cut_pieces(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], marks=MARKS)
        starts.append(found + offsets[a])
        first.append(rank[1:] + first[-1][-1])
    return np.concatenate(starts), np.concatenate(first)


def word_blocks(docs: DataFrame, parts: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of documents: distinct words by their part of the word table, and the places' words.

    A batch for the Python workers makes one block, so that they never hold more than that.
    """
    limit_batches(docs, BLOCK_BYTES)

    def run(batches):
        task, blocks = TaskContext.get().partitionId(), itertools.count()
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for row, data, offsets in text_blocks(batch.column("text"), block_bytes + block_bytes // 8):
                starts, first = cut_in_runs(data, offsets)
                pieces = as_pieces(data, starts)
                words = byte_strings(pieces.dictionary)
                codes = pieces.indices.to_numpy()
                common = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
                number = np.empty(len(words), np.int32)  # common words have small numbers, which pack well
                number[common] = np.arange(len(words))
                part = np.fromiter(map(zlib.crc32, words), np.int64, len(words))[common] % parts
                order = common[np.argsort(part, kind="stable")]
                used, begin = np.unique(np.sort(part), return_index=True)
                lists = [[words[k] for k in found] for found in np.split(order, begin[1:])] if len(order) else []
                packed = [pack_runs(b"".join(x), np.array([*map(len, x)])) for x in lists]
                places = pack_places(number[codes], part)
                # a repeated task gives the same names, unless its documents came in another order
                name = f"{task}-{next(blocks)}-{zlib.crc32(places)}"
                own, none = [None] * len(packed), pa.nulls(len(packed), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * (len(packed) + 1)), pa.array([*used.tolist(), zlib.crc32(name.encode()) % parts], pa.int32()),
                    pa.array([*packed, None], pa.binary()), pa.concat_arrays([none, _one_list(doc_ids.slice(row, len(first) - 1))]),
                    pa.concat_arrays([none, _one_list(pa.array(np.diff(first)))]), pa.array([*own, places], pa.binary())], BLOCKS.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


def encode_words(blocks: DataFrame, tokenizer_file: str) -> DataFrame:
    """``blocks`` with the ids of the words in place of ``words``, each distinct word encoded once.

    Rows come together by ``part``, whose words no other part has.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    name = "words-" + hashlib.sha256(definition.encode()).hexdigest()

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(words: list[bytes]) -> tuple[list]:
            return ([x.ids for x in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)],)
        return PieceMemory(encode, limit=1 << 17)  # a part's words come together and never again

    def run(batches):
        table = shared_memory(name, make)
        for batch in batches:
            found = []
            for packed in batch.column("words"):
                if not packed.is_valid:
                    found.append(None)
                    continue
                letters, sizes = unpack_runs(packed.as_py())
                words = as_pieces(np.frombuffer(letters, np.uint8), np.cumsum(sizes) - sizes)
                found.append(pack_runs(*table.runs(table.find(words))))
            yield batch.set_column(batch.schema.get_field_index("words"), "words", pa.array(found, pa.binary()))
        table.forget()  # the worker lives on, but a part's words never come again

    return blocks.repartition("part").sortWithinPartitions("part").mapInArrow(run, BLOCKS).withColumnRenamed("words", "ids")


def encode_texts(docs: DataFrame, tokenizer_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, ids`` of whole texts, without special tokens added.

    The tokenizer must split words before white space and between letters and punctuation
    marks, as its split pattern does if no part of it matches over such a place.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = encode_words(word_blocks(docs, parts, block_bytes), tokenizer_file)
    whole = encoded.groupBy("block").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("doc_ids", "counts", "places")],
        F.array_sort(F.collect_list(F.when(F.col("ids").isNotNull(), F.struct("part", "ids")))).alias("found"))
    return whole.select("doc_ids", "counts", "places", F.col("found.ids").alias("ids")).mapInArrow(_place_ids, IDS)


def _place_ids(batches):
    """Documents with the ids of their words, in the words' order."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc_ids, counts, places, ids = (batch.column(k)[row] for k in range(4))
            if not places.is_valid:
                raise ValueError("documents came in another order when a task was repeated: store them first")
            places, part = unpack_places(places.as_py())
            found = [unpack_runs(x) for x in ids.as_py() or []]
            length = np.concatenate([n for _, n in found]) if found else np.zeros(0, np.int64)
            if len(length) != len(part):
                raise ValueError("documents came in another order when a task was repeated: store them first")
            words = np.concatenate([unpack_ids(x) for x, _ in found]) if found else np.zeros(0, np.uint32)
            order = np.argsort(part, kind="stable")  # the joined words come part by part
            first = np.empty(len(order), np.int64)
            first[order], length[order] = np.cumsum(length) - length, length.copy()
            bounds = np.append(0, np.cumsum(counts.values.to_numpy()))
            for a in range(0, len(bounds) - 1, _ROWS):
                b = min(a + _ROWS, len(bounds) - 1)
                used = places[bounds[a] : bounds[b]]
                ends = np.append(0, np.cumsum(length[used]))[bounds[a : b + 1] - bounds[a]]
                flat = gather(words, first[used], length[used]).astype(np.int32)
                part = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays([doc_ids.values.slice(a, b - a), part], ["doc_id", "ids"])


def vocabulary(tokenizer_file: str) -> pa.Array:
    """The piece of every id, in id order; ids without one are NULL."""
    from tokenizers import Tokenizer

    entries = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    pieces = [None] * (max(entries.values()) + 1)
    for piece, i in entries.items():
        pieces[i] = piece
    return pa.array(pieces)


def decode_ids(encoded: DataFrame, pieces: pa.Array, between: str = " ") -> DataFrame:
    """``encoded`` with ``decoded``: the pieces of its ``ids``, with ``between`` between them.

    This is what a tokenizer without a decoder gives. The vocabulary is the small side of the
    join, one row for each id, and every task has it. Ids outside it have no piece.
    """
    limit_batches(encoded)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):  # pieces take several times the memory of their ids
                some = batch.slice(at, _ROWS)
                ids = some.column("ids")
                first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
                values = ids.values.slice(first, last - first)
                known = pc.if_else(pc.less(values, len(pieces)), values, None)
                found = pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), pieces.take(known))
                text = pc.binary_join(found, between) if not found.values.null_count else pa.array(
                    [between.join(x for x in row if x is not None) for row in found.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays(some.columns + [text], batch.schema.names + ["decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(run, T.StructType(kept.schema.fields + [T.StructField("decoded", T.StringType())]))


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
