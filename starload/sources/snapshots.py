"""Extract snapshots: timestamped unit-separator text folders, one per poll."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from starload.sources.delimited import SNAPSHOT_NULL, SNAPSHOT_SEP, as_text, read_delimited_text, write_delimited


def run_folder(base: str, run_ts: str) -> str:
    """Folder of one run, named after its timestamp (``2016-12-31 00:00:00`` gives
    ``run=20161231T000000``)."""
    return os.path.join(base, "run=" + re.sub(r"[^0-9]", "", run_ts)[:8] + "T" + re.sub(r"[^0-9]", "", run_ts)[8:])


def write_snapshot(df: DataFrame, base: str, run_ts: str) -> str:
    """Save rows as ``\\x1f``-delimited text in the run's own folder; NULL is ``NULL``
    and separators or line breaks inside text become spaces. Earlier runs are left
    untouched; writing the same run again replaces only that run's folder."""
    path = run_folder(base, run_ts)
    write_delimited(as_text(df, flatten="\x1f\n\r"), path, SNAPSHOT_SEP, SNAPSHOT_NULL, mode="overwrite")
    return path


def read_snapshot(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a snapshot folder back as text columns, ``NULL`` as NULL."""
    return read_delimited_text(spark, path, columns, SNAPSHOT_SEP, SNAPSHOT_NULL)
