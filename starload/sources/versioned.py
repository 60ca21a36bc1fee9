"""Partitioned tables whose versions are switched in one step.

A table folder holds data folders, one for each partition of each load that wrote it, and
manifests. A manifest names the data folder of every partition, and the newest one is the
table. A load writes new folders only for the partitions it replaces and then adds a manifest,
by one rename. Until then readers see the version before, and after a failed load they still do.
Earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOLDER = "_folder"


class VersionedTable:
    """A table of one schema, partitioned by a text column with few values."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str):
        self.spark, self.path, self.schema, self.partition = spark, path, schema, partition

    def _files(self, name: str = ""):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/manifests{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def version(self) -> int:
        """The newest version; 0 is the empty table before the first load."""
        files, path = self._files()
        if not files.exists(path):
            return 0
        names = [f.getPath().getName() for f in files.listStatus(path)]
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)

    def _manifest(self, version: int) -> dict[str, str]:
        if not version:
            return {}
        return json.loads("".join(r[0] for r in self.spark.read.text(f"{self.path}/manifests/{version}.json").collect()))

    def read(self, version: int | None = None, only: list | None = None) -> DataFrame:
        """A version of the table (the newest by default), or some partitions of it."""
        found = self._manifest(self.version() if version is None else version)
        folders = [f for value, f in found.items() if only is None or value in map(str, only)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, partitions: list) -> int:
        """Make a new version in which ``rows`` are the whole content of the named partitions.

        Partitions without rows go; all others keep their files. Returns the new version, or
        fails without an effect if another load has made it meanwhile.
        """
        version, load = self.version(), f"{self.path}/data/{uuid.uuid4().hex}"
        names = [f.name for f in self.schema]
        value = F.col(self.partition).cast("string")
        rows.select(*names).where(value.isin([str(p) for p in partitions])).withColumn(_FOLDER, F.hex(value)).write.partitionBy(
            _FOLDER).parquet(load)
        manifest = {p: f for p, f in self._manifest(version).items() if p not in map(str, partitions)}
        files, _ = self._files()
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for p in map(str, partitions):
            folder = f"{load}/{_FOLDER}={p.encode().hex().upper()}"
            if files.exists(hadoop_path(folder)):
                manifest[p] = folder
        self._publish(manifest, version + 1)
        return version + 1

    def _publish(self, manifest: dict[str, str], version: int) -> None:
        files, draft = self._files(f"/{uuid.uuid4().hex}.draft")
        out = files.create(draft)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        _, final = self._files(f"/{version}.json")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.path} exists already; apply the load again")
