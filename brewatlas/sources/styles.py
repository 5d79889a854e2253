"""Read and write the beer style allow-list: a text file with one style per line, used verbatim."""

from pyspark.sql import DataFrame, SparkSession

from brewatlas.sources import files


def read_styles(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path, "the style list")
    return spark.read.text(path).toDF("style")


def write_styles(styles: DataFrame, path: str) -> None:
    styles.select("style").write.text(path)
