"""Parquet tables with exactly-once streaming writes, even when a batch is replayed after a failure.

Like Spark checkpoints, they require a file system with atomic renames.
"""

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from brewatlas.errors import InputError
from brewatlas.sources import files


@dataclass(frozen=True)
class AppendTable:
    """An append-only table owned by one job. Each batch is committed atomically as an immutable directory."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int, writer: str = "batch") -> None:
        """Append a batch, skipping it if this writer has already committed it."""
        dir_name = f"{writer}-{batch_id:010d}"
        if not files.exists(self.spark, f"{self.path}/{dir_name}"):
            df.write.mode("overwrite").parquet(f"{self.path}/_drafts/{dir_name}")
            files.rename(
                self.spark, f"{self.path}/_drafts/{dir_name}", f"{self.path}/{dir_name}"
            )

    def read(self, schema: str) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class SnapshotVersion:
    """A committed version of a `SnapshotTable`: its number, last applied batch ID and writer-supplied metadata."""

    number: int = -1
    batch_id: int = -1
    notes: dict[str, Any] = field(default_factory=dict)


class SnapshotTable:
    """A table that is fully overwritten on each write, used for state and for results with one row per key.

    Versions rotate through a fixed set of directories and become visible once their commit file is written. A failed
    write therefore leaves the previous version current, and readers have time to finish while the next one is written.
    """

    SLOTS = 3

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def version(self) -> SnapshotVersion:
        commits = [
            files.read_text_file(self.spark, f"{self._folder(slot)}/_commit")
            for slot in range(self.SLOTS)
        ]
        versions = [
            SnapshotVersion(**json.loads(commit)) for commit in commits if commit
        ]
        return max(
            versions, key=lambda version: version.number, default=SnapshotVersion()
        )

    def has_batch(self, batch_id: int) -> bool:
        return self.version().batch_id >= batch_id

    def read(self) -> DataFrame:
        version_number = self.version().number
        if version_number < 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version_number))

    def replace(self, df: DataFrame, batch_id: int, **notes: Any) -> None:
        version = SnapshotVersion(self.version().number + 1, batch_id, notes)
        df.write.mode("overwrite").parquet(self._folder(version.number))
        files.write_text_atomic(
            self.spark,
            f"{self._folder(version.number)}/_commit",
            json.dumps(vars(version)),
        )

    def upsert(self, changes: DataFrame, key: str, batch_id: int) -> None:
        """Insert or replace rows by key, skipping the batch if it has already been applied."""
        if not self.has_batch(batch_id):
            self.replace(
                self.read().join(changes, key, "left_anti").unionByName(changes),
                batch_id,
            )

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/slot-{version_number % self.SLOTS}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0")


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a Parquet table and read it back. Raises `InputError` if the path exists, unless `replace` is set."""
    if not replace and files.exists(df.sparkSession, path):
        raise InputError(f"the output exists already: {path}")
    df.write.mode("overwrite" if replace else "error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
