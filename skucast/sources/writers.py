"""Table writers.

* ``write_table``    - replace a whole table, clustered and sorted for readers.
* ``write_dated``    - replace only the date partitions present in a frame
                       (forecast vintages, stock metrics); an empty frame aborts.
* ``VersionedTable`` - write-new-then-switch tables (labels, winners, history):
                       every write lands in a new version folder, and readers see
                       the newest version whose commit marker exists, so a failed
                       write never destroys the previous table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skucast.session import materialize


class EmptyWriteError(RuntimeError):
    """Raised instead of writing an empty snapshot or vintage."""


def write_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path``; rows are sorted by ``sort_by`` within each file."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def is_empty(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) == 0


def write_dated(df: DataFrame, path: str, date_col: str | Sequence[str]) -> None:
    """Replace the partitions present in ``df`` and keep all others.

    ``date_col`` names the partition column(s), for example the run date, or
    the model name and run date of a forecast table.

    Uses dynamic partition overwrite, so re-running a date replaces it instead
    of appending a second copy.  An empty frame aborts before anything is written.
    """
    cols = [date_col] if isinstance(date_col, str) else list(date_col)
    # Computed once: a check of the first rows alone would fit some models twice.
    df = materialize(df)
    if is_empty(df):
        raise EmptyWriteError(f"refusing to write an empty frame to {path}")
    # Rebalancing keeps a small partition in one file and still splits a large one.
    (
        df.hint("rebalance", *cols)
        .sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_dated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned table back with its declared column order and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """A table whose every write is a new version folder ``v=N``.

    The newest version with a ``_SUCCESS`` marker is current; a write that
    fails half-way leaves no marker and is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self._versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, at_most: int | None = None) -> DataFrame:
        """The newest committed version, or the newest at or below ``at_most``."""
        versions = self._versions()
        if at_most is not None:
            versions = [x for x in versions if x <= at_most]
        v = versions[-1] if versions else None
        if v is None:
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.parquet(f"{self.path}/v={v:06d}")
        if self.schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        return df

    def has_version(self, version: int) -> bool:
        return version in self._versions()

    def write(self, df: DataFrame, sort_by: Sequence[str] = (), version: int | None = None) -> int:
        """Write ``df`` as the next version (or as ``version``) and return its number.

        Writing a given version again replaces it, which makes a replayed
        streaming batch idempotent.
        """
        if version is None:
            fs, p = _fs(self.spark, self.path)
            existing = []
            if fs.exists(p):
                for st in fs.listStatus(p):
                    m = _VERSION.match(st.getPath().getName())
                    if m:
                        existing.append(int(m.group(1)))
            version = (max(existing) + 1) if existing else 1
        write_table(df, f"{self.path}/v={version:06d}", sort_by)
        return version
