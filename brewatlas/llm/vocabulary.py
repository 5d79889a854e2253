"""Select the most frequent words of a corpus, up to a size that is safe to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.workspace import save

_LEVELS_PER_DOUBLING = 8
_BYTES_PER_ENTRY = 4


def select_frequent_words(partial_counts: DataFrame, max_bytes: int) -> DataFrame:
    """Return `word` and `count` for the most frequent words that fit in `max_bytes`, excluding words that occur once.

    `partial_counts` has the same two columns. The cutoff comes from a log-scale histogram of the counts, which has a
    few hundred rows at any corpus size. This avoids computing a top-k list in a single task.
    """
    counts = (
        partial_counts.groupBy("word")
        .agg(expr("sum(count) AS count"))
        .filter("count > 1")
    )
    counts = save(
        counts.selectExpr("*", f"int({_LEVELS_PER_DOUBLING} * log2(count)) AS level")
    ).frame
    histogram = (
        counts.groupBy("level")
        .agg(expr(f"sum(octet_length(word) + {_BYTES_PER_ENTRY})"))
        .collect()
    )
    for level, level_bytes in sorted(histogram, reverse=True):
        max_bytes -= level_bytes
        if max_bytes < 0:
            return counts.filter(f"level > {level}").drop("level")
    return counts.drop("level")
