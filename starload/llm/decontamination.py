"""Remove documents that contain benchmark texts, found with suffix arrays.

Each block of documents gets a suffix array over its words. Every suffix of every
benchmark item is binary-searched in it: the suffixes that begin with the item's next 13
words form one interval, which gives all places of the passage. Matches that continue
each other are joined to the longest verbatim match. Benchmark items visit the documents
in groups of bounded size, so neither side has to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.words import add_columns, hash_words, text_blocks

WINDOW = 13
#: UTF-8 bytes of benchmark text that are searched for in one pass over the documents.
GROUP_BYTES = 8 << 20

MATCH = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("doc_word", T.IntegerType()),
    T.StructField("item_word", T.IntegerType()), T.StructField("words", T.IntegerType()),
])


def _pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Rows of word numbers as rows of fewer, wider keys in the same order."""
    per = 64 // bits
    out = np.zeros((len(ids), -(-ids.shape[1] // per)), np.uint64)
    for k in range(ids.shape[1]):
        out[:, k // per] |= ids[:, k].astype(np.uint64) << np.uint64(bits * (per - 1 - k % per))
    return out


def _bisect(ordered: np.ndarray, keys: np.ndarray, right: bool) -> np.ndarray:
    """Insertion points of all ``keys`` rows among the ``ordered`` rows."""
    low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(ordered), np.int64)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before, equal = np.zeros(len(open_), bool), np.ones(len(open_), bool)
        for k in range(keys.shape[1]):
            a, b = ordered[middle, k], keys[open_, k]
            before |= equal & (a < b)
            equal &= a == b
        before |= equal & right
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


class Passages:
    """The searchable suffixes of a group of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.names = window, [name for name, _ in items]
        blocks = [hash_words(data, offsets) for _, data, offsets in text_blocks(pa.array([t for _, t in items], pa.string()))]
        hashes = np.concatenate([h for h, _ in blocks] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([np.diff(first) for _, first in blocks] or [np.zeros(0, np.int64)])
        self.words = np.unique(hashes)
        self.bits = int(len(self.words) + 1).bit_length()
        ids = np.append(np.searchsorted(self.words, hashes) + 1, np.zeros(window, np.int64))
        starts = np.cumsum(counts) - counts
        places = np.where(counts, np.maximum(counts - window + 1, 1), 0)  # a short item is one window
        self.item = np.repeat(np.arange(len(items)), places)
        self.at = np.arange(len(self.item)) - np.repeat(np.cumsum(places) - places, places)
        self.length = np.minimum(counts, window)[self.item]
        self.least = int(self.length.min()) if len(self.length) else 0
        column = np.arange(window)
        own = ids[(starts[self.item] + self.at)[:, None] + column]
        beyond = column >= self.length[:, None]
        self.low = _pack(np.where(beyond, 0, own), self.bits)
        self.high = _pack(np.where(beyond, (1 << self.bits) - 1, own), self.bits)

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number among the items' words, 0 if no item has it."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """``row, item, word in the row, word in the item, length`` of the longest matches."""
        if not len(self.item) or not len(hashes):
            return tuple(np.zeros(0, np.int64) for _ in range(5))
        ids = self.numbered(hashes)
        stop = np.where(ids == 0, np.arange(len(ids)), len(ids))  # a match ends before a foreign word or the text's end
        ends = first[1:][np.diff(first) > 0]
        reach = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], np.repeat(ends, np.diff(np.append(0, ends))))
        # The suffix array: only suffixes long enough to hold a shortest window can answer a search.
        suffixes = np.flatnonzero(reach - np.arange(len(ids)) >= self.least)
        column = np.arange(self.window)
        seen = np.append(ids, np.zeros(self.window, ids.dtype))[suffixes[:, None] + column]
        keys = _pack(np.where(suffixes[:, None] + column < reach[suffixes, None], seen, 0), self.bits)
        order = np.lexsort(keys.T[::-1])
        suffixes, keys = suffixes[order], keys[order]
        low, high = _bisect(keys, self.low, False), _bisect(keys, self.high, True)
        found = high - low
        query = np.repeat(np.arange(len(found)), found)
        place = suffixes[np.repeat(low, found) + np.arange(len(query)) - np.repeat(np.cumsum(found) - found, found)]
        item, at, length = self.item[query], self.at[query], self.length[query]
        row = np.searchsorted(first, place, side="right") - 1
        order = np.lexsort((place, place - at, item))
        row, item, at, place, length = (x[order] for x in (row, item, at, place, length))
        fresh = np.ones(len(place), bool)
        fresh[1:] = (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1) | (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1])
        head = np.flatnonzero(fresh)
        run = np.diff(np.append(head, len(place)))
        return row[head], item[head], place[head] - first[row[head]], at[head], length[head] + run - 1


def _find(passages: Passages):
    def step(batch: pa.RecordBatch) -> list:
        words, matches = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
        for start, data, offsets in text_blocks(batch.column("text")):
            hashes, first = hash_words(data, offsets)
            words[start : start + len(first) - 1] = np.diff(first)
            for row, item, place, at, length in zip(*(x.tolist() for x in passages.search(hashes, first))):
                matches[start + row].append(
                    {"item_id": passages.names[item], "doc_word": place, "item_word": at, "words": length})
        return [words, matches]
    return step


def covered_words(matches: Column) -> Column:
    """Words inside any match; overlapping matches count once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_word"].cast("long").alias("start"), (m["doc_word"] + m["words"]).cast("long").alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, zero, lambda s, m: F.struct(
        (s["words"] + F.greatest(m["end"] - F.greatest(m["start"], s["upto"]), F.lit(0))).alias("words"),
        F.greatest(m["end"], s["upto"]).alias("upto")), lambda s: s["words"])


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Add ``n_words, matches, n_hit, contaminated`` to documents with a ``text``.

    ``items`` has ``item_id, text``. ``matches`` lists the longest verbatim matches of at
    least ``window`` words (a shorter item counts as a whole) with their places. A document
    is contaminated if matches cover a twentieth of its words or more. NULL or empty texts
    have no words and match nothing; items without id are left out, repeated items count
    once per id. Columns of the same names are replaced, all others stay.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // group_bytes) + 1
    found = docs.drop("n_words", "matches", "n_hit", "contaminated")
    for k in range(groups):  # at most about group_bytes of items reach the driver and a task at once
        group = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == k)
        passages = Passages([tuple(r) for r in group.distinct().collect()], window)
        added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField(f"_matches_{k}", T.ArrayType(MATCH))])
        found = add_columns(found, added, lambda passages=passages: _find(passages))
    parts = [f"_matches_{k}" for k in range(groups)]
    return found.withColumn("matches", F.concat(*parts)).drop(*parts).withColumn(
        "n_hit", F.when(F.size("matches") > 0, covered_words(F.col("matches"))).otherwise(0).cast("long")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return find_passages(docs.select(F.struct("*").alias("row"), "text"), items, window).where(
        "not contaminated").select("row.*")
