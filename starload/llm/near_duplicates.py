"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the set of its distinct word shingles. Every shingle is a Poisson process of
the same rate, however often it occurs: its arrivals fall on random signature slots, each
slot keeps the earliest, and a shingle stops once its next arrival can't win any slot. Two
signatures agree in a slot with probability equal to the Jaccard similarity of the sets,
the measure that links are verified by.

Texts with the same words are grouped first and only one of each group goes on.
Documents that agree in a band of slots share a bucket. All its members are compared with
the one among them that shares most buckets, the likely original of a group of copies,
which settles most buckets. In the others every two members of different components are
compared, in blocks of bounded size: members outside a bucket's largest component meet
all others, and copies inside that component never meet each other again. All links are
verified on the whole shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.components import components
from starload.llm.words import add_columns, hash_words, mix64, text_blocks
from starload.session import store

SHINGLE = 5
SIMILARITY = 0.8
#: Slots per band and bands: a pair at similarity 0.8 shares no band once in 300,000 times.
ROWS, BANDS = 4, 24
#: Members of a bucket that are compared with as many others at once, and shingles counted at once.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1024, 4096
#: Size of the bitmap that marks documents with a bucket in common.
MARK_BITS = 1 << 26


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """``row, shingle`` of the distinct shingles of each row, ordered by row.

    A row with fewer words than ``size`` has one shingle of all its words.
    """
    counts = np.diff(first)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    places = np.where(counts, np.maximum(counts - size + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), places)
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(places) - places, places)
    left = counts[row] - (at - first[row])
    code = np.zeros(len(row), np.uint64)
    for k in range(size):
        code = code * np.uint64(0xD6E8FEB86659FD93) + np.where(k < left, padded[at + k], np.uint64(0))
    code = mix64(code)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[fresh], code[fresh]


def signatures(row: np.ndarray, code: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures (``rows x slots``) of sets with equal weights; rows without elements stay 0."""
    earliest = np.full(rows * slots, np.inf)
    winner = np.zeros(rows * slots, np.uint64)
    live = np.zeros(rows, bool)
    live[row] = True
    time, turn = np.zeros(len(row)), 0
    while len(row):
        turn += 1
        draw = mix64(code + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        slot = (((draw & np.uint64(0xFFFF)) * np.uint64(slots)) >> np.uint64(16)).astype(np.int64) + row * slots
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        winner[slot[won]] = code[won]
        latest = earliest.reshape(rows, slots).max(axis=1)
        on = time < latest[row]
        row, code, time = row[on], code[on], time[on]
    return winner.reshape(rows, slots)


def _sign():
    def step(batch: pa.RecordBatch) -> list:
        n = batch.num_rows
        keys, sizes, bands = np.zeros((n, 2), np.int64), np.zeros(n, np.int64), [None] * n
        for start, data, offsets in text_blocks(batch.column("text")):
            hashes, first = hash_words(data, offsets)
            rows = len(first) - 1
            at = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
            for k in range(2):  # the whole word sequence in 128 bits
                place = mix64(at.astype(np.uint64) * np.uint64(2) + np.uint64(k + 1))
                total = np.append(np.uint64(0), np.cumsum(mix64(hashes ^ place), dtype=np.uint64))
                keys[start : start + rows, k] = (total[first[1:]] - total[first[:-1]]).view(np.int64)
            row, code = shingles(hashes, first)
            sizes[start : start + rows] = np.bincount(row, minlength=rows)
            signed = signatures(row, code, rows, ROWS * BANDS).reshape(rows, BANDS, ROWS)
            mixed = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (rows, BANDS)).copy()
            for k in range(ROWS):
                mixed = mix64(mixed * np.uint64(0xD6E8FEB86659FD93) + signed[:, :, k])
            for k in np.unique(row).tolist():
                bands[start + k] = mixed[k].view(np.int64)
        return [keys[:, 0], keys[:, 1], sizes, bands]
    return step


def _marked_ids(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the hashes of all ``doc_id``."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARK_BITS)) + 1
    rows = ids.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    marks = np.zeros((MARK_BITS >> 15, 4096), np.uint8)
    for part, bits in rows:
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _shingle_sets(marks: np.ndarray):
    """Shingle sets of the texts whose place ``at`` is marked, NULL for the others."""
    def step(batch: pa.RecordBatch) -> list:
        at = batch.column("at").to_numpy()
        chosen = (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        sets = []
        for _, data, offsets in text_blocks(batch.column("text").filter(pa.array(chosen))):
            row, code = shingles(*hash_words(data, offsets))
            # 32 bits: among n shingles about n * n / 2**32 pairs are mistaken for equal
            cut = np.searchsorted(row, np.arange(len(offsets)))
            short = (code >> np.uint64(32)).astype(np.uint32).view(np.int32)
            sets += [short[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
        found = iter(sets)
        return [[next(found) if c else None for c in chosen.tolist()]]
    return step


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have at least this Jaccard similarity."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"), F.col("n").alias(f"n_{name}"))

    near = F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near).where(
        common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every document; the class is its least ``doc_id``.

    Documents are in one class if a chain of links joins them: equal word sequences, or
    Jaccard similarity of their distinct shingles of `SHINGLE` words of at least
    ``similarity``. Texts without words (NULL, empty, only marks) belong to themselves.
    Rows that share a ``doc_id`` are one document if their texts are; rows without one are
    returned with a NULL class. Other columns are ignored.
    """
    added = T.StructType([T.StructField("k1", T.LongType()), T.StructField("k2", T.LongType()),
                          T.StructField("n", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    signed = store(add_columns(docs.select("doc_id", "text"), added, _sign).drop("text"), "signatures")
    worded = signed.where("n > 0 and doc_id is not null")
    copies = worded.groupBy("k1", "k2").agg(F.min("doc_id").alias("first"))
    member = store(worded.select("doc_id", "k1", "k2").join(copies, ["k1", "k2"]).select("doc_id", "first"), "copies")
    alone = worded.join(copies.select(F.col("first").alias("doc_id"), "k1", "k2"), ["doc_id", "k1", "k2"], "left_semi")
    banded = alone.select("doc_id", F.explode("bands").alias("band"))
    full = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = store(banded.join(full, "band"), "buckets")
    wide = shared.groupBy("doc_id").agg(F.sum("members").alias("width"))
    # The bitmap picks these documents without a shuffle of texts; the few others it lets through do no harm.
    marks = _marked_ids(wide)
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(MARK_BITS)).alias("at"))
    sets = store(add_columns(texts, T.StructType([T.StructField("shingles", T.ArrayType(T.IntegerType()))]),
                             lambda: _shingle_sets(marks)).where("shingles is not null").select(
                                 "doc_id", "shingles", F.size("shingles").alias("n")), "shingle-sets")
    links = member.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    ranked = shared.join(wide, "doc_id")
    heart = ranked.groupBy("band").agg(F.max(F.struct("width", -F.col("doc_id"))).alias("heart")).select(
        "band", (-F.col("heart.col2")).alias("b"))
    pairs = shared.join(heart, "band").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = store(links.unionByName(_verified(pairs, sets, similarity)), "links")
    found = store(_remaining_links(shared.select("band", "doc_id"), components(links), sets, similarity), "links")
    label = components(links.unionByName(found))
    classes = signed.select("doc_id").join(label.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return classes.select("doc_id", F.coalesce("label", "doc_id").alias("class_id"))


def _remaining_links(shared: DataFrame, label: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join the components within each bucket as far as its members are similar."""
    rows = shared.join(label.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    sizes = rows.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("members")).where("members > main.n")
    blocks = sizes.select("band", F.col("main.label").alias("main"), F.ceil(F.col("main.n") / BLOCK_MEMBERS).alias("mains"),
                          F.ceil((F.col("members") - F.col("main.n")) / BLOCK_MEMBERS).alias("others"))
    place = F.xxhash64("doc_id")
    own = F.when(F.col("label") == F.col("main"), F.pmod(place, F.col("mains"))).otherwise(
        F.col("mains") + F.pmod(place, F.col("others")))
    met = F.filter(F.sequence(F.lit(0), F.col("mains") + F.col("others") - 1),
                   lambda k: (k != F.col("own")) & (F.greatest(k, F.col("own")) >= F.col("mains")))
    placed = rows.join(blocks, "band").withColumn("own", own).select("band", "doc_id", "label", "own", F.explode(met).alias("met"))
    compared = placed.join(sets, "doc_id").select(
        "band", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "doc_id", "label", "shingles")
    return compared.groupBy("band", "low", "high").applyInArrow(_compare(similarity), "a long, b long").distinct()


def _compare(similarity: float):
    def run(rows: pa.Table) -> pa.Table:
        ids, label = rows.column("doc_id").to_numpy(), rows.column("label").to_numpy()
        lists = rows.column("shingles").combine_chunks()
        size = lists.value_lengths().to_numpy()
        _, code, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = seen[code] > 1
        owner, column = np.repeat(np.arange(len(ids)), size)[shared], (np.cumsum(seen > 1) - 1)[code[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(ids), len(ids)))
        for start in range(0, int(column.max(initial=-1)) + 1, BLOCK_SHINGLES):
            a, b = np.searchsorted(column, [start, start + BLOCK_SHINGLES])
            has = np.zeros((len(ids), BLOCK_SHINGLES), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has @ has.T
        joined = (common >= similarity * (size[:, None] + size - common)) | (label[:, None] == label)
        least, before = np.arange(len(ids)), None
        while before is None or (least != before).any():
            before, least = least, np.where(joined, least, len(ids)).min(axis=1)
        new = label != label[least]
        return pa.table({"a": ids[new], "b": ids[least[new]]})
    return run


def unique_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the least ``doc_id``, columns unchanged.

    Of rows that repeat that ``doc_id`` one stays; rows without ``doc_id`` all stay.
    """
    first = near_duplicate_classes(docs, similarity).where("doc_id = class_id").select("class_id").distinct()
    named = docs.where("doc_id is not null").join(first, F.col("doc_id") == F.col("class_id"), "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(0)))
    rows = named.select(F.struct("*").alias("row"), "doc_id").withColumn("copy", copy).where("copy = 1").select("row.*")
    return rows.unionByName(docs.where("doc_id is null"))
