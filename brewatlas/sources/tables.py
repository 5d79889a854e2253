"""Read the project's inputs from a data directory of Parquet tables, each stored as `<name>.parquet`.

Some jobs read an input in its original published format. The data directory may hold a copy in that format next to the
table; otherwise, one is exported to the shared scratch directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brewatlas.operators.gazetteer import build_city_lookup, parse_features
from brewatlas.operators.messages import CHECKIN_SCHEMA, filter_allowed_styles
from brewatlas.sources import files
from brewatlas.sources.elements import ELEMENT_SCHEMA, write_extract_by_type
from brewatlas.sources.geojson import write_features
from brewatlas.sources.styles import write_styles
from brewatlas.sources.topics import MESSAGE_SCHEMA, stream_files
from brewatlas.workspace import get_parallelism, new_scratch_path

SCHEMAS = {
    "map_elements": ELEMENT_SCHEMA,
    "draft_elements": ELEMENT_SCHEMA,
    "city_features": "feature_no bigint, feature string",
    "beer_styles": "style string",
    "checkin_messages": MESSAGE_SCHEMA,
    "checkin_history": CHECKIN_SCHEMA,
    "update_messages": MESSAGE_SCHEMA,
}

_MIN_BYTES_PER_CORE = 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    files.require_path(spark, table_path(data_dir, name), f"the table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if small to parallelize expensive per-row work such as parsing."""
    return _repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_elements")


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gazetteer as a lookup table with one row per city."""
    return build_city_lookup(
        parse_features(read_repartitioned(spark, data_dir, "city_features"))
    )


def read_allowed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived check-ins, filtered by the same style allow-list as the counter."""
    return filter_allowed_styles(
        read_table(spark, data_dir, "checkin_history"),
        read_table(spark, data_dir, "beer_styles"),
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream, with no ordering guarantee."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `stream_table`, but repartition a small table to parallelize expensive per-row work."""
    return _repartition_if_small(
        stream_table(spark, data_dir, name), table_path(data_dir, name)
    )


def extract_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path to the map's ORC extract, exporting it if needed."""
    return _export_table(spark, data_dir, "map_elements", "orc", write_extract_by_type)


def gazetteer_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path to the GeoJSON gazetteer, exporting it if needed."""
    return _export_table(spark, data_dir, "city_features", "geojson", write_features)


def styles_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path to the plain-text style allow-list, exporting it if needed."""
    return _export_table(spark, data_dir, "beer_styles", "txt", write_styles)


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table across all cores if it is too small for Spark to split on read."""
    is_small = (
        files.get_total_size(df.sparkSession, path)
        < get_parallelism(df) * _MIN_BYTES_PER_CORE
    )
    return df.repartition(get_parallelism(df), df.columns[0]) if is_small else df


def _export_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    extension: str,
    write_fn: Callable[[DataFrame, str], None],
) -> str:
    path = f"{data_dir}/{name}.{extension}"
    if not files.exists(spark, path):
        path = new_scratch_path(spark, name)
        write_fn(read_table(spark, data_dir, name), path)
    return path
