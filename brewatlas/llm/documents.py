"""Shared helpers for document DataFrames: passthrough columns, join keys and text spans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from brewatlas.functions.evaluation import let
from brewatlas.workspace import save, set_default_conf

ARROW_BATCH_BYTES = 4 * 2**20

# `text_tag` is a hash of the text. It keeps one text's results from being joined to another text with the same id.
DOC_KEY = ["doc_id", "text_tag"]
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def split_on_whitespace(text: str) -> str:
    """Return SQL that splits a text into words on ASCII whitespace."""
    return rf"regexp_extract_all(coalesce({text}, ''), r'[^\x20\x09-\x0D]+', 0)"


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` to avoid name collisions with intermediate columns."""
    limit_arrow_batches(docs)
    return docs.toDF(*_get_column_aliases(docs))


def restore_columns(rows: DataFrame, docs: DataFrame, **result_exprs: str) -> DataFrame:
    """Restore the columns of `docs` from the aliased `rows`, adding or replacing columns with the SQL `result_exprs`."""
    columns = [
        (
            expr(result_exprs[name.lower()]).alias(name.lower())
            if name.lower() in result_exprs
            else col(alias).alias(name)
        )
        for name, alias in zip(docs.columns, _get_column_aliases(docs))
    ]
    input_names = {name.lower() for name in docs.columns}
    return rows.select(
        *columns,
        *(
            expr(sql).alias(name)
            for name, sql in result_exprs.items()
            if name not in input_names
        ),
    )


def limit_arrow_batches(df: DataFrame) -> None:
    """Cap Arrow batches in bytes. With Spark's default of 10,000 rows, Python worker memory grows with text length."""
    set_default_conf(
        df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(ARROW_BATCH_BYTES),
    )


def select_keyed_texts(rows: DataFrame) -> DataFrame:
    """Select the document key and text of the rows where neither `doc_id` nor `text` is null."""
    return rows.filter("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS text_tag", "text"
    )


def join_by_doc_key(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per key, on the document key."""
    return rows.withColumn("text_tag", F.hash("text")).join(results, DOC_KEY, "left")


def total_text_bytes(rows: DataFrame) -> int:
    return rows.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def with_merged_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `spans`: each document's spans (key, start, stop), sorted and merged where they overlap or are adjacent."""
    # With starts and stops sorted independently, there is a gap wherever a stop is less than the next start.
    merged = (
        spans.groupBy(*DOC_KEY)
        .agg(
            expr("sort_array(collect_list(start)) AS starts"),
            expr("sort_array(collect_list(stop)) AS stops"),
        )
        .selectExpr(
            *DOC_KEY,
            """zip_with(filter(starts, (start, i) -> nvl(start > get(stops, i - 1), true)),
                        filter(stops, (stop, i) -> nvl(stop < get(starts, i + 1), true)),
                        (start, stop) -> named_struct('start', int(start), 'stop', int(stop))) AS spans""",
        )
    )
    return join_by_doc_key(rows, save(merged).frame).withColumn(
        "spans", expr(f"nvl(spans, CAST(array() AS {SPANS_TYPE}))")
    )


def text_outside_spans(text: str, spans: str) -> str:
    """Return SQL for the substrings of a text outside the sorted byte spans. They may begin or end mid-character."""
    return let(
        f"""zip_with(array_prepend({spans}.stop, 0), array_append({spans}.start, length(bytes)),
                     (start, stop) -> string(substring(bytes, start + 1, stop - start)))""",
        bytes=f"binary({text})",
    )


def _get_column_aliases(docs: DataFrame) -> list[str]:
    names = [name.lower() for name in docs.columns]
    return [
        name if name in ("doc_id", "text") else f"given_{idx}"
        for idx, name in enumerate(names)
    ]
