"""Removing the lines that many documents share, such as menus and licence notices. Built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.evaluation import let, once
from brewatlas.llm.documents import (
    DOC_KEY,
    join_by_doc_key,
    select_keyed_texts,
    restore_columns,
    alias_passthrough_columns,
)
from brewatlas.workspace import save

MIN_DOCUMENTS = 10

_LINES = r"split(coalesce(text, ''), '\n')"
_HASH_COLUMNS = ["high_hash", "low_hash"]


def remove_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1
) -> DataFrame:
    """Drop, everywhere, the lines whose key is found in at least `min_documents` documents.

    A line's key is the line without ASCII white space at its ends and with A to Z in lower case. Keys of fewer than
    `min_length` code points never count. Only 128-bit hashes of the keys are shuffled. `text` becomes the other lines
    in their order; added are `n_lines` (before) and `n_dropped`.

    A null or empty text is one empty line and stays as it is. A text that loses all its lines becomes empty. Rows that
    share an id count as one document, and each loses its own common lines. A row without an id takes no part.
    """
    rows = alias_passthrough_columns(docs)
    # lower() is much the faster, but it would change other letters too.
    translated = f"translate(line, '{ascii_uppercase}', '{ascii_lowercase}')"
    lines = save(
        select_keyed_texts(rows)
        .selectExpr(
            *DOC_KEY,
            rf"posexplode(transform({_LINES}, it -> btrim(it, ' \t\u000B\u000C\r'))) AS (place, line)",
        )
        .filter(f"length(line) >= {min_length}")
        .selectExpr(
            *DOC_KEY,
            "place",
            once(
                key=f"if(octet_length(line) = length(line), lower(line), {translated})"
            ),
        )
        .selectExpr(
            *DOC_KEY,
            "place",
            "xxhash64(1, key) AS high_hash",
            "xxhash64(2, key) AS low_hash",
        )
    ).frame
    counts = lines.groupBy(*_HASH_COLUMNS).agg(
        expr("count(DISTINCT doc_id) AS documents")
    )
    common = save(counts.filter(f"documents >= {min_documents}").select(*_HASH_COLUMNS))
    dropped = lines.join(common.for_join(), _HASH_COLUMNS, "left_semi").groupBy(
        *DOC_KEY
    )
    kept = let(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place]), '\n')",
        lines=_LINES,
    )
    return restore_columns(
        join_by_doc_key(rows, dropped.agg(expr("collect_set(place) AS dropped"))),
        docs,
        text=f"nvl2(dropped, {kept}, text)",
        n_lines=f"bigint(size({_LINES}))",
        n_dropped="bigint(nvl(array_size(dropped), 0))",
    )
