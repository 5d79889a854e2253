"""Read and write GeoJSON FeatureCollections as rows of feature_no and feature (the feature's JSON text).

JSON documents are not splittable, so each file is read by a single task. A large collection is stored as a directory of
smaller ones, each with a `feature_numbers` member giving its features' positions in the full collection.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.errors import InputError
from brewatlas.functions.evaluation import once
from brewatlas.functions.jsonvalues import parse_with_sentinel, unwrap_if_complete
from brewatlas.sources import files
from brewatlas.workspace import save

FEATURES_PER_FILE = 2048

_COLLECTION_SCHEMA = (
    "type string, features array<string>, feature_numbers array<bigint>"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the features from a file or directory, numbered from 1.

    Raises `InputError` if a document is not a FeatureCollection, or if there are multiple files and any of them lacks
    `feature_numbers`, since the feature order would be undefined.
    """
    files.require_path(spark, path, "the gazetteer")
    parsed = save(
        spark.read.text(path, wholetext=True)
        .selectExpr(
            f"inline_outer(array(from_json(value, '{_COLLECTION_SCHEMA}', {_STRICT_JSON_OPTIONS})))"
        )
        .selectExpr(
            "type <=> 'FeatureCollection' AND features IS NOT NULL AS accepted",
            "posexplode_outer(zip_with(features, nvl(feature_numbers, array()), (text, number) -> (text, number)))",
        )
        .selectExpr(
            "accepted",
            "if(pos = 0, col.number IS NOT NULL, NULL) AS file_has_numbers",
            "nvl(col.number, pos + 1) AS feature_no",
            "nvl(col.text, 'null') AS feature",
        ),
        accepted="bool_and(accepted)",
        ordered="count(file_has_numbers) < 2 OR bool_and(file_has_numbers)",
    )
    if not parsed.metrics["accepted"]:
        raise InputError(f"the gazetteer is no GeoJSON FeatureCollection: {path}")
    if not parsed.metrics["ordered"]:
        raise InputError(
            f"the gazetteer has several files, and not all of them have feature_numbers: {path}"
        )
    return parsed.frame.filter("feature_no IS NOT NULL").select("feature_no", "feature")


def write_features(features: DataFrame, path: str) -> None:
    """Write a directory of FeatureCollections. Features that are not valid JSON objects are written as null."""
    is_object = rf"{unwrap_if_complete('sealed', 'feature')} IS NOT NULL AND feature RLIKE '\\A\\s*\\{{'"
    entries = features.selectExpr(
        "*", once(sealed=parse_with_sentinel("feature"))
    ).selectExpr(
        f"feature_no div {FEATURES_PER_FILE} AS file",
        f"struct(feature_no AS number, if({is_object}, feature, 'null') AS text) AS entry",
    )
    first_file_placeholder = features.sparkSession.range(1, numPartitions=1).selectExpr(
        "id", "NULL"
    )
    document_expr = """concat(
        '{"type":"FeatureCollection","feature_numbers":', to_json(entries.number),
        ',"features":[', array_join(entries.text, ','), ']}')"""
    (
        entries.union(first_file_placeholder)
        .groupBy("file")
        .agg(expr("sort_array(collect_list(entry)) AS entries"))
        .selectExpr(document_expr)
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )
