"""Jobs that load raw inputs into validated, typed tables, and republish archived check-ins as messages."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.errors import InputError
from brewatlas.operators.elements import HAS_POSITION
from brewatlas.operators.gazetteer import build_city_lookup, parse_features
from brewatlas.operators.messages import (
    CHECKIN_COLUMNS,
    decode_checkins,
    encode_checkins,
    get_invalid_messages,
)
from brewatlas.operators.ordering import with_row_number
from brewatlas.sources.elements import read_extract
from brewatlas.sources.geojson import read_features
from brewatlas.sources.stores import write_table
from brewatlas.sources.topics import Topic
from brewatlas.workspace import save, small_tasks

# The last millisecond of the year 9999.
_MAX_TIMESTAMP_MS = 253_402_300_799_999


def split_extract(spark: SparkSession, extract_path: str, output_dir: str) -> DataFrame:
    """Deduplicate the elements and write them partitioned by type (`output_dir`/type=node and so on).

    Returns reconciliation counts per type: rows read, elements written, how many of those have tags or a position, and
    their node and member references.
    """
    elements = read_extract(spark, extract_path)
    deduplicated = elements.dropDuplicates(["type", "id"]).withColumns(
        {"lat": expr("double(lat)"), "lon": expr("double(lon)")}
    )
    with small_tasks(elements):
        deduplicated.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("type").parquet(output_dir)
    # An empty-string partition value is read back as null.
    element_type = expr("nvl(type, '') AS type")
    written_counts = (
        spark.read.schema(deduplicated.schema)
        .parquet(output_dir)
        .groupBy(element_type)
        .agg(
            expr("count(1) AS elements"),
            expr("count_if(size(tags) > 0) AS tagged"),
            expr(f"count_if({HAS_POSITION}) AS located"),
            expr("sum(nvl(array_size(nds.ref), 0)) AS node_refs"),
            expr("sum(nvl(array_size(members.ref), 0)) AS member_refs"),
        )
    )
    return (
        elements.groupBy(element_type)
        .agg(expr("count(1) AS rows_read"))
        .join(written_counts, "type")
    )


def load_gazetteer(
    spark: SparkSession, geojson_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write and return the city lookup table (`output_dir`/lookup), including the full features.

    Features without a valid id go to `output_dir`/unusable, or fail the job before anything is written if `strict`.
    """
    parsed = save(
        parse_features(read_features(spark, geojson_path)),
        unusable="min(if(city_id IS NULL, feature_no, NULL))",
    )
    if strict and parsed.metrics["unusable"] is not None:
        raise InputError(
            f"feature {parsed.metrics['unusable']} of {geojson_path} has no usable geoname_id"
        )
    write_table(
        parsed.frame.filter("city_id IS NULL").select("feature_no", "feature"),
        f"{output_dir}/unusable",
    )
    return write_table(build_city_lookup(parsed.frame), f"{output_dir}/lookup")


def load_checkins(
    messages: DataFrame, output_dir: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write and return the valid check-ins (`output_dir`/checkins) and the invalid messages (`output_dir`/quarantine).

    If `strict`, an invalid message fails the job before anything is written.
    """
    decoded = save(
        decode_checkins(messages).withColumn(
            "payload", expr("if(valid, NULL, payload)")
        ),
        invalid="min(if(valid, NULL, log_offset))",
    )
    if strict and decoded.metrics["invalid"] is not None:
        raise InputError(
            f"the message at offset {decoded.metrics['invalid']} is no valid check-in"
        )
    return (
        write_table(
            decoded.frame.filter("valid").select("log_offset", *CHECKIN_COLUMNS),
            f"{output_dir}/checkins",
        ),
        write_table(get_invalid_messages(decoded.frame), f"{output_dir}/quarantine"),
    )


def publish_history(history: DataFrame, topic: Topic, name: str | None = None) -> None:
    """Publish the complete rows of a check-in archive as keyed JSON messages, timestamped with their event time.

    Messages are sorted by event time, as the counter requires. A folder topic accepts each `name` only once, so naming
    an archive guards against publishing it twice.
    """
    ordered = with_row_number(
        history.select(*CHECKIN_COLUMNS).dropna(), ["timestamp_ms", "city_id", "style"]
    )
    messages = encode_checkins(ordered.frame).selectExpr(
        "seq AS log_offset",
        f"timestamp_millis(least(greatest(timestamp_ms, 0), {_MAX_TIMESTAMP_MS})) AS received_at",
        "msg_key",
        "payload",
    )
    if not topic.publish(messages, 0, name or uuid.uuid4().hex):
        raise InputError(
            f"an archive named {name} has been published to this topic before"
        )
