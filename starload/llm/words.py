"""Words of whole texts as 64-bit hashes, worked out over Arrow buffers with numpy.

A word is a run of ASCII letters, digits and characters outside ASCII; A-Z count as a-z.
Texts go through in blocks of bounded size, so a task's memory does not grow with its
partition. Only a single text longer than a block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 2 << 20
#: Bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 32 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _byte_values() -> np.ndarray:
    """One odd-looking value per byte; A-Z share those of a-z, separators have 0."""
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    code = np.arange(256)
    values[65:91] = values[97:123]
    values[(code < 48) | ((code > 57) & (code < 65)) | ((code > 90) & (code < 97)) | ((code > 122) & (code < 128))] = 0
    return values


BYTE_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n at least."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, UTF-8 bytes, offsets`` of runs of rows; NULL texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, first word of each row`` (one entry more than rows) of a block of texts."""
    values = BYTE_VALUES[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = values != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1  # words never cross from one text to the next
    begins[first], ends[last] = inside[first], inside[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    values *= _power_table(_BASE, len(data))[: len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    hashes = (total[ends + 1] - total[begins]) * _power_table(_INVERSE, len(data) + 1)[begins]
    return mix64(hashes), np.searchsorted(begins, offsets)


def add_columns(df: DataFrame, added: T.StructType, compute: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """The rows of ``df`` with new columns worked out batch by batch, without a shuffle.

    ``compute()`` runs once per task and returns the function from a batch to the new
    columns' arrays. A column of ``df`` named like a new one is replaced.
    """
    limit_batches(df)
    names = {f.name.lower() for f in added}
    kept = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in names])
    types = [_arrow_type(f.dataType) for f in added]
    labels = kept.columns + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = compute()
        for batch in batches:
            if batch.num_rows:
                new = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(step(batch), types)]
                yield pa.RecordBatch.from_arrays(batch.columns + new, labels)

    return kept.mapInArrow(run, T.StructType(kept.schema.fields + added.fields))


def limit_batches(df: DataFrame, most: int = BATCH_BYTES) -> None:
    """Bound the bytes of a batch for Python workers, unless the session has a lower bound."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    try:
        bound = int(df.sparkSession.conf.get(key))
    except (TypeError, ValueError):
        bound = -1
    if not 0 < bound <= most:
        df.sparkSession.conf.set(key, str(most))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
