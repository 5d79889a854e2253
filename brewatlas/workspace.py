"""Checkpoint intermediate results to the cluster's shared directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from brewatlas.errors import InputError
from brewatlas.sources import files

BROADCAST_BYTES = 64 * 2**20
# By default Spark doesn't split a skewed join key if the next operator can reuse the join's partitioning.
SPLIT_HOT_KEYS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Target file or shuffle bytes per task. In sorts and hash tables, narrow rows take 30x their compressed size.
TASK_BYTES = 8 * 2**20
PARTITION_ROWS = 2**18
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS = "spark.sql.shuffle.partitions"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="brewatlas-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new shared scratch directory that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    files.make_temp_dir(spark, scratch_dir)
    return f"{scratch_dir}/{label}"


def get_parallelism(frame: DataFrame) -> int:
    """Return the number of tasks that the cluster runs concurrently."""
    return frame.sparkSession.sparkContext.defaultParallelism


def estimate_num_partitions(rows: int) -> int:
    """Return the number of partitions needed to average fewer than `PARTITION_ROWS` rows each."""
    return rows // PARTITION_ROWS + 1


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small enough; otherwise rely on a skew-aware shuffle join."""
        return broadcast(self.frame) if self.is_small else self.frame


def save(frame: DataFrame, **metrics: str) -> CheckpointedFrame:
    """Checkpoint `frame`, truncating its lineage and freeing its shuffle files. Compute `metrics` in the same pass."""
    spark = frame.sparkSession
    get_shared_dir(spark)
    set_default_conf(spark, SPLIT_HOT_KEYS, "true")
    metric_exprs = {
        "rows": "count(1)",
        "size": f"coalesce(sum({row_size_expr(frame)}), 0)",
        **metrics,
    }
    observation = Observation()
    with _temporary_default_conf(spark, RELEASE_SHUFFLES, "true"):
        observed_df = frame.observe(
            observation,
            *(expr(f"{sql} AS `{name}`") for name, sql in metric_exprs.items()),
        )
        checkpointed_df = observed_df.checkpoint()
    metric_values = dict(observation.get)
    return CheckpointedFrame(
        checkpointed_df,
        metric_values.pop("rows"),
        metric_values.pop("size"),
        metric_values,
    )


def row_size_expr(frame: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(
        [
            "8L",
            *(
                _value_size_expr(f"`{field.name}`", field.dataType)
                for field in frame.schema
            ),
        ]
    )


def set_default_conf(spark: SparkSession, name: str, value: str) -> None:
    """Set a session config unless the user has already set it."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


@contextmanager
def small_tasks(source: DataFrame) -> Iterator[None]:
    """Cap task size within the block, so that a larger `source` produces more tasks instead of larger ones.

    By default, Spark reads up to 128 MiB of a file per task and uses a fixed number of shuffle partitions. Session
    configs that already specify smaller tasks or more partitions are preserved.
    """
    spark = source.sparkSession
    size_confs = {
        name: min(_parse_bytes(spark.conf.get(name)), TASK_BYTES)
        for name in _TASK_SIZES
    }
    num_partitions = max(
        int(spark.conf.get(_PARTITIONS)), estimate_num_partitions(source.count())
    )
    with overridden(spark, {**size_confs, _PARTITIONS: num_partitions}):
        yield


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Override session configs within the block and restore them on exit."""
    original_confs = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, original_value in original_confs.items():
            if original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def _parse_bytes(size: str) -> int:
    """Parse a size string such as 64MB into a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Apply `set_default_conf` for the duration of the block."""
    was_set = spark.conf.get(name, None) is not None
    set_default_conf(spark, name, value)
    try:
        yield
    finally:
        if not was_set:
            spark.conf.unset(name)


def _value_size_expr(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_size_expr(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _value_size_expr("item", data_type.elementType)
        if element_size.isdigit():
            return f"24 + {element_size}L * coalesce(array_size({value}), 0)"
        return f"24 + coalesce(aggregate({value}, 0L, (total, item) -> total + {element_size}), 0)"
    return "8"
