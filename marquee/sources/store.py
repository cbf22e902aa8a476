"""A store of tables that change together.

Every change writes a whole new version of all tables, and readers move to it when its commit
record is complete.  A write that stops at any point leaves the version before it in place::

    data/v00000007/<name>/...   tables of one version, Parquet
    commits/v00000007/...       its commit record: the names of the tables

One writer at a time.  Old versions stay until their owner deletes them, so running readers
are never cut off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources.parquet import versions_of


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def latest(self) -> int | None:
        """The newest committed version, or None if there is none yet."""
        return max((number for number, done in versions_of(self.spark, f"{self.root}/commits").items() if done), default=None)

    def next(self) -> int:
        """A number that no version has, not even one that was left unfinished."""
        used = [*versions_of(self.spark, f"{self.root}/data"), *versions_of(self.spark, f"{self.root}/commits")]
        return max(used, default=0) + 1

    def path(self, version: int, name: str) -> str:
        return f"{self.root}/data/v{version:08d}/{name}"

    def commit(self, version: int, names: list[str]) -> None:
        """Make the tables of ``version`` visible, all at once."""
        record = self.spark.createDataFrame([(name,) for name in names], "name string")
        record.coalesce(1).write.parquet(f"{self.root}/commits/v{version:08d}")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """A table as of the newest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing committed under {self.root}")
        return self.spark.read.schema(schema).parquet(self.path(version, name)).select(*schema.fieldNames())
