"""Weighted random sampling with replacement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.random import uniform
from brewatlas.workspace import save

# Cumulative weights are computed within this many hash partitions, then offset by the totals of earlier partitions.
NUM_BUCKETS = 64


def sample_weighted(
    draws: DataFrame, choices: DataFrame, value_col: str, seed: int, stream: int = 0
) -> DataFrame:
    """Sample a `value_col` from `choices` for each row of `draws`, with probability proportional to `weight`.

    Uses inverse transform sampling: each value gets a subinterval of [0, 1), and each draw gets a uniform point derived
    from its draw_no. Splitting the range into as many buckets as there are values turns the range join into an
    equi-join with about two candidates per draw.
    """
    weights = save(
        choices.groupBy(value_col)
        .agg(expr("sum(cast(weight AS decimal(28, 0))) AS weight"))
        .selectExpr("*", f"int(pmod(xxhash64({value_col}), {NUM_BUCKETS})) AS part")
    )
    partition_totals = dict(weights.frame.groupBy("part").sum("weight").collect())
    offsets = [
        sum(int(partition_totals.get(i, 0)) for i in range(partition_id))
        for partition_id in range(NUM_BUCKETS + 1)
    ]
    cumulative_weight = (
        f"array({', '.join(f'{offset}BD' for offset in offsets)})[part]"
        f" + sum(weight) OVER (PARTITION BY part ORDER BY {value_col})"
    )
    intervals = save(
        weights.frame.selectExpr(value_col, "weight", f"{cumulative_weight} AS up_to")
        .selectExpr(
            value_col,
            f"double(up_to - weight) / {offsets[-1]}D AS low",
            f"double(up_to) / {offsets[-1]}D AS high",
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(low * {weights.rows}), floor(high * {weights.rows}))) AS bucket",
        )
    )
    return (
        draws.selectExpr("*", f"{uniform('draw_no', seed, stream)} AS point")
        .join(
            intervals.for_join(),
            expr(
                f"bucket = floor(point * {weights.rows}) AND low <= point AND point < high"
            ),
        )
        .select(*draws.columns, value_col)
    )
