"""Score documents by an n-gram language model of the corpus with stupid backoff.

Documents are gathered in blocks of bounded size. The n-grams of a block are exploded into
one row for each range of their hashes, a sorted list that names every n-gram once with
its count, so even the commonest word is one entry of a block. Grouped by range, these
rows are a part of the corpus-wide count table; the totals return to their block in the
same order, where every word is scored by the longest n-gram that other documents also
have and the logarithms are summed. A document's own n-grams are taken off the counts, so
that texts aren't judged by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.words import hash_words, limit_batches, mix64, text_blocks
from starload.session import store

ORDER = 3
BACKOFF = 0.4
#: UTF-8 bytes of text in a block, and n-grams in a part of the count table.
TEXT_BYTES, PART_GRAMS = 4 << 20, 2 << 20
#: Bits of an n-gram's hash beyond those that number all words: one in a million
#: n-grams or so is taken for another one, whatever the size of the corpus.
SPARE_BITS = 22


def ngrams(hashes: np.ndarray, first: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``n-gram, place`` for all n-grams of 1 to ``order`` words inside each text.

    An n-gram is a hash of ``bits`` bits. Its place is that of its last word, plus the
    number of all words for each word that it has beyond one.
    """
    position = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    grams, places, code = [], [], np.zeros(len(hashes), np.uint64)
    for n in range(min(order, len(hashes))):
        tail = hashes[: len(hashes) - n]
        code = mix64(code[len(code) - len(tail) :] * np.uint64(0xD6E8FEB86659FD93) + tail + np.uint64(n + 1))
        inside = position[n:] >= n  # not reaching back into the text before
        grams.append(code[inside] >> np.uint64(64 - bits))
        places.append(np.flatnonzero(inside) + n + n * (len(hashes) + 1))
    if not grams:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(grams), np.concatenate(places)


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values, compressed as one plane for each byte place in use."""
    used = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:used].tobytes()
    return np.array([len(values), used], "<i8").tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n, used = np.frombuffer(packed, "<i8", 2).tolist()
    planes = np.frombuffer(pa.decompress(packed[16:], n * used, codec="zstd", asbytes=True), np.uint8)
    out = np.zeros((n, 8), np.uint8)
    out[:, :used] = planes.reshape(used, n).T
    return out.view("<u8")[:, 0]


def _edges(grams: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Where the parts of the count table begin and end among sorted n-grams."""
    bounds = np.array([(k << bits) // parts for k in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(grams, bounds), [len(grams)]])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of documents: its number of words, and the documents compressed."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text"), TEXT_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch.slice(row, len(offsets) - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(hash_words(data, offsets)[0])]), pa.array([sink.getvalue().to_pybytes()])], ["words", "docs"])


def _opened(docs: pa.Scalar) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``doc_id, word hashes, first word of each row`` of a block."""
    rows = pa.ipc.open_stream(docs.as_buffer()).read_all().combine_chunks().to_batches()[0]
    _, data, offsets = next(text_blocks(rows.column("text"), 1 << 62))
    return rows.column("doc_id"), *hash_words(data, offsets)


def _exploder(order: int, bits: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch.column("block"), batch.column("docs")):
                _, hashes, first = _opened(docs)
                grams, counts = np.unique(ngrams(hashes, first, order, bits)[0], return_counts=True)
                edge = _edges(grams, bits, parts)
                filled = np.flatnonzero(np.diff(edge))
                cuts = [slice(edge[k], edge[k + 1]) for k in filled]
                yield pa.RecordBatch.from_arrays([
                    pa.array(filled, pa.int64()), pa.array([block.as_py()] * len(cuts), pa.int64()),
                    pa.array([pack(np.diff(grams[c], prepend=np.uint64(0))) for c in cuts], pa.binary()),
                    pa.array([pack(counts[c]) for c in cuts], pa.binary())], ["part", "block", "grams", "counts"])
    return run


def _count_part(rows: pa.Table) -> pa.Table:
    """The corpus-wide counts of the n-grams that each block has in a part."""
    grams = [np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in rows.column("grams")]
    counts = np.concatenate([unpack(x.as_py()) for x in rows.column("counts")])
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.zeros(int(which.max()) + 1, np.uint64)
    np.add.at(total, which, counts)
    ends = np.cumsum([len(x) for x in grams])[:-1]
    return pa.table({"block": rows.column("block"), "part": rows.column("part"),
                     "totals": pa.array([pack(x) for x in np.split(total[which], ends)], pa.binary())})


def backoff_scores(seen: np.ndarray, total: int, alpha: float) -> np.ndarray:
    """Natural logarithm of each word's score.

    ``seen`` (n-gram length x words) has how often other documents have the n-gram that
    ends at a word, 0 where it would begin before the text. A word that no other document
    has counts as seen half a time.
    """
    order = len(seen)
    score = np.log(np.maximum(seen[0], 0.5) / max(total, 1)) + (order - 1) * np.log(alpha)
    for n in range(1, order):
        context = np.append(0, seen[n - 1, :-1])
        found = (seen[n] > 0) & (context > 0)
        longer = np.log(np.maximum(seen[n], 1) / np.maximum(context, 1)) + (order - 1 - n) * np.log(alpha)
        score = np.where(found, longer, score)
    return score


def _scorer(order: int, bits: int, parts: int, total: int, alpha: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, totals in zip(batch.column("docs"), batch.column("totals")):
                ids, hashes, first = _opened(docs)
                words = np.diff(first)
                row = np.repeat(np.arange(len(words)), words)
                grams, place = ngrams(hashes, first, order, bits)
                known, which = np.unique(grams, return_inverse=True)
                edge, count = _edges(known, bits, parts), np.zeros(len(known), np.int64)
                for x in totals.values or ():
                    part = x["part"].as_py()
                    count[edge[part] : edge[part + 1]] = unpack(x["totals"].as_py())
                in_text = row[place % (len(hashes) + 1)] * len(known) + which if len(place) else which
                _, same, own = np.unique(in_text, return_inverse=True, return_counts=True)
                seen = np.zeros(order * (len(hashes) + 1))
                seen[place] = count[which] - own[same]
                scores = backoff_scores(seen.reshape(order, -1)[:, :-1], total, alpha) if len(hashes) else np.zeros(0)
                sums = np.bincount(row, scores, len(words)).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(words, pa.int64()), pa.array(sums, mask=words == 0)], ["doc_id", "n_words", "log_score"])
    return run


def score_documents(docs: DataFrame, order: int = ORDER, alpha: float = BACKOFF) -> DataFrame:
    """``doc_id, n_words, log_score, per_word`` for every row of documents with a ``text``.

    ``per_word`` is the mean logarithm: the higher, the more usual the text. Texts without
    words (NULL, empty) get 0 words and NULL scores. Rows that share a ``doc_id``, or have
    none, are documents of their own. Other columns are ignored.
    """
    limit_batches(docs)
    gathered = docs.select("doc_id", "text").mapInArrow(_gather, "words long, docs binary")
    blocks = store(gathered.withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    total = blocks.agg(F.sum("words")).first()[0] or 0
    parts, bits = 1 + order * total // PART_GRAMS, min(64, total.bit_length() + SPARE_BITS)
    exploded = blocks.select("block", "docs").mapInArrow(
        _exploder(order, bits, parts), "part long, block long, grams binary, counts binary")
    counted = exploded.groupBy("part").applyInArrow(_count_part, "block long, part long, totals binary")
    totals = counted.groupBy("block").agg(F.collect_list(F.struct("part", "totals")).alias("totals"))
    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("n_words", T.LongType()), T.StructField("log_score", T.DoubleType())])
    scored = blocks.join(totals, "block", "left").select("docs", "totals").mapInArrow(_scorer(order, bits, parts, total, alpha), schema)
    return scored.withColumn("per_word", F.col("log_score") / F.nullif("n_words", F.lit(0)))
