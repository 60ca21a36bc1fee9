"""SimHash fingerprints of documents, and all fingerprints within a Hamming radius.

Every pair of neighbouring words is a term whose weight is how often it occurs. The
term's hash votes for or against each of 128 bits, and the signs of the sums are the
fingerprint, so the share of differing bits tells the angle between two texts.

To search within a radius, fingerprints are cut into blocks, and each block may differ in so
many bits that these numbers, plus one for each block, add up to the radius plus one. Two
fingerprints within the radius can't exceed all of them, so looking up every block of a
query with up to so many bits flipped finds every pair.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.near_duplicates import SHINGLE, SIMILARITY
from starload.llm.words import add_columns, hash_words, mix64, text_blocks

BITS = 128


def radius_of(similarity: float) -> int:
    """Bits that two texts of this shingle similarity differ in at most, in about 99 of 100 cases.

    A changed word changes `SHINGLE` shingles, but only two word pairs.
    """
    changed = (1 - similarity) / (1 + similarity) * 2 / SHINGLE
    share = math.acos(1 - changed) / math.pi
    return math.ceil(BITS * share + 2.33 * math.sqrt(BITS * share * (1 - share)))


#: Finds edited copies as far as they count as near-duplicates.
RADIUS = radius_of(SIMILARITY)
#: Each byte's bits in eight lanes of one byte, so that sums of up to 255 terms fit.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def simhash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Fingerprints (rows x 16 bytes) of texts given as word hashes; no words give zeros."""
    counts = np.diff(first)
    out = np.zeros((len(counts), BITS // 8), np.uint8)
    follower = np.append(hashes[1:], np.uint64(0))
    follower[first[1:][counts > 0] - 1] = 0
    term = mix64(hashes * np.uint64(0xD6E8FEB86659FD93) + follower)
    lonely = (follower == 0) & (np.repeat(counts, counts) > 1)  # a last word is in the pair before it
    rows = np.repeat(np.arange(len(counts)), counts)[~lonely]
    term = term[~lonely]
    if not len(term):
        return out
    both = np.stack([term, mix64(term + np.uint64(0x9E3779B97F4A7C15))], axis=1)
    at = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    sizes = np.diff(np.append(at, len(rows)))
    pieces = -(-sizes // 255)
    cut = np.repeat(at, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    lanes = np.add.reduceat(_LANES[both.view(np.uint8).reshape(-1, BITS // 8)], cut, axis=0)
    votes = np.add.reduceat(lanes.view(np.uint8).reshape(-1, BITS), np.cumsum(pieces) - pieces, axis=0, dtype=np.int64)
    out[rows[at]] = np.packbits(2 * votes > sizes[:, None], axis=1)
    return out


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column (32 hexadecimal digits) for each ``{text column: new column}``.

    Equal texts have equal fingerprints. NULL texts count as empty; texts without words
    have the fingerprint zero. Columns of the new names are replaced.
    """
    def compute():
        def step(batch: pa.RecordBatch) -> list:
            found = []
            for name in columns:
                digits: list[str] = []
                for _, data, offsets in text_blocks(batch.column(name)):
                    whole = simhash(*hash_words(data, offsets)).tobytes().hex()
                    digits += [whole[i : i + BITS // 4] for i in range(0, len(whole), BITS // 4)]
                found.append(digits)
            return found
        return step

    return add_columns(docs, T.StructType([T.StructField(c, T.StringType()) for c in columns.values()]), compute)


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""
    def part(x: Column, k: int) -> Column:
        return F.conv(F.substring(x, 1 + 8 * k, 8), 16, 10).cast("long")

    return reduce(lambda x, y: x + y, [F.bit_count(part(a, k).bitwiseXOR(part(b, k))) for k in range(BITS // 32)])


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of two texts from their fingerprints, 0 to 1."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.cos(differing_bits(a, b) * F.lit(math.pi / BITS))))


def _bits(x: Column, start: int, end: int) -> Column:
    """Bits ``start`` to ``end`` of a fingerprint as a number; at most 60 at once."""
    first, last = start // 4, -(-end // 4)
    digits = F.conv(F.substring(x, first + 1, last - first), 16, 10).cast("long")
    return F.shiftright(digits, 4 * last - end).bitwiseAND(F.lit((1 << (end - start)) - 1))


def _blocks(radius: int) -> list[tuple[int, int, int]]:
    """``start, end, bits that may differ`` of the blocks that a search compares."""
    n = max(4, -(-(radius + 1) // 3))
    edge = [round(BITS * k / n) for k in range(n + 1)]
    return [(a, b, (radius + 1 + k) // n - 1) for k, (a, b) in enumerate(zip(edge, edge[1:])) if (radius + 1 + k) // n]


def within_radius(queries: DataFrame, table: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``query, fingerprint, bits`` at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint``; repeated ones are searched once. A pair that
    is close in several blocks is reported by the first of them. NULL finds nothing.
    """
    blocks = _blocks(radius)

    def keyed(df: DataFrame, side: str, near: bool) -> DataFrame:
        x, keys = F.col("fingerprint"), []
        for k, (start, end, most) in enumerate(blocks):
            flips = [sum(1 << i for i in c) for n in range(most * near + 1) for c in combinations(range(end - start), n)]
            own = _bits(x, start, end) + F.lit(k << 32)
            keys.append(F.transform(F.lit(flips).cast("array<bigint>"), own.bitwiseXOR))
        halves = [F.shiftleft(_bits(x, k, k + 32), 32).bitwiseOR(_bits(x, k + 32, k + 64)).alias(f"{side}{k}") for k in (0, 64)]
        rows = df.where("fingerprint is not null").select("fingerprint").distinct()
        if near:  # each row gives over a thousand, so even few rows are spread over the tasks
            rows = rows.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return rows.select(*halves, F.explode(F.flatten(F.array(*keys))).alias("key"))

    apart = [F.col(f"a{k}").bitwiseXOR(F.col(f"b{k}")) for k in (0, 64)]

    def differing(start: int, end: int) -> Column:
        mask = (1 << (BITS - start)) - (1 << (BITS - end))
        halves = np.array([mask >> 64, mask & (1 << 64) - 1], np.uint64).view(np.int64).tolist()
        return reduce(lambda x, y: x + y, [F.bit_count(x.bitwiseAND(F.lit(m).cast("long"))) for x, m in zip(apart, halves) if m])

    first = reduce(lambda x, y: x & y, [
        (F.col("key") < F.lit(k + 1 << 32)) | (differing(start, end) > most) for k, (start, end, most) in enumerate(blocks)])
    # a merge join: the optimizer takes the keys for as small as their rows, and would send millions to the driver and every executor
    pairs = keyed(queries, "a", True).hint("merge").join(keyed(table, "b", False), "key").where(
        (differing(0, BITS) <= radius) & first)

    def whole(side: str) -> Column:
        return F.lower(F.concat(*[F.lpad(F.hex(f"{side}{k}"), 16, "0") for k in (0, 64)]))

    return pairs.select(whole("a").alias("query"), whole("b").alias("fingerprint"), differing(0, BITS).alias("bits"))
