"""Readers for the text tables of a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from brewatlas.sources import files
from brewatlas.sources.tables import table_path
from brewatlas.workspace import get_parallelism

_REPARTITION_BYTES_PER_CORE = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus (doc_id, text, lang, source, n_chars), repartitioning across cores if too small for Spark to split."""
    docs = _read_table(spark, data_dir, "documents")
    size_bytes = files.get_total_size(spark, table_path(data_dir, "documents"))
    return (
        docs.repartition(get_parallelism(docs), "doc_id")
        if size_bytes < get_parallelism(docs) * _REPARTITION_BYTES_PER_CORE
        else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must be excluded from training data."""
    return _read_table(spark, data_dir, "benchmark")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the labels (doc_id, quality, toxic) for a subset of documents, or return None if the table does not exist."""
    return (
        _read_table(spark, data_dir, "labels")
        if files.exists(spark, table_path(data_dir, "labels"))
        else None
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat turns (conv_id, turn, role, text)."""
    return _read_table(spark, data_dir, "conversations")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    files.require_path(spark, table_path(data_dir, name), f"the table {name}")
    return spark.read.parquet(table_path(data_dir, name))
