"""Read and write map extracts: ORC files that store nodes, ways and relations in one table."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from brewatlas.errors import InputError
from brewatlas.sources import files
from brewatlas.workspace import overridden, small_tasks

ELEMENT_COLUMNS = {
    "id": "bigint",
    "type": "string",
    "tags": "map<string, string>",
    "lat": "decimal(9, 7)",
    "lon": "decimal(10, 7)",
    "nds": "array<struct<ref: bigint>>",
    "members": "array<struct<type: string, ref: bigint, role: string>>",
}
ELEMENT_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in ELEMENT_COLUMNS.items()
)

# Concurrent writers keep one file open per type, so tasks can skip sorting by the partition column before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 8}


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the element columns of an extract. Raise `InputError` if the path or a required column is missing."""
    files.require_path(spark, path, "the map extract")
    try:
        extract = spark.read.orc(path)
    except AnalysisException as error:
        raise InputError(
            f"the map extract cannot be read: {path}: {error.getMessage()}"
        ) from error
    missing_columns = [name for name in ELEMENT_COLUMNS if name not in extract.columns]
    if missing_columns:
        raise InputError(
            f"the map extract {path} lacks the columns {', '.join(missing_columns)}"
        )
    return extract.selectExpr(*ELEMENT_COLUMNS)


def write_extract(elements: DataFrame, path: str) -> None:
    elements.selectExpr(*ELEMENT_COLUMNS).write.orc(path, compression="snappy")


def write_extract_by_type(elements: DataFrame, path: str) -> None:
    """Write an extract partitioned by type, so reads of the few relations and ways can prune the node files."""
    # A partitioned write of an empty DataFrame produces no files, so readers could not infer the schema.
    partition_column = None if elements.isEmpty() else "type"
    with small_tasks(elements), overridden(
        elements.sparkSession, _CONCURRENT_WRITERS_CONF
    ):
        elements.selectExpr(*ELEMENT_COLUMNS).write.orc(
            path, partitionBy=partition_column, compression="snappy"
        )
