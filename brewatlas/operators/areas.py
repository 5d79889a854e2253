"""Exact spatial joins of points and areas."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from brewatlas.functions.geometry import (
    ENDPOINT_COLUMNS,
    IS_CLOSED,
    CROSSES_SOUTH_RAY,
    START,
    area_to_equator_km2,
)
from brewatlas.functions.tags import CITY_LEVEL
from brewatlas.operators.boundaries import (
    get_border_members,
    extract_edges,
    with_vertices,
)
from brewatlas.operators.tiles import TileIndex, tile_bits_exprs
from brewatlas.workspace import CheckpointedFrame, save

Points = DataFrame | CheckpointedFrame


class Areas:
    """Polygonal areas represented as an unordered collection of line segments.

    `segments` has a bigint `key` column and x1, y1, x2, y2. `labels` optionally provides extra columns per key, such as
    a name. An area is closed if every endpoint is shared by an even number of its segments; only closed areas can
    contain points. Containment uses the even-odd rule, so holes and multipolygons need no special handling, and segment
    order and direction don't matter. An area's segments are never collected on the driver or in a single task.
    """

    def __init__(
        self,
        segments: DataFrame,
        key: str = "relation_id",
        labels: DataFrame | None = None,
    ):
        self.key = key
        self._columns = [key] if labels is None else labels.columns
        self.all_edges = save(segments.selectExpr(key, *ENDPOINT_COLUMNS)).frame
        outline_stats = self.all_edges.groupBy(key).agg(
            expr(f"{IS_CLOSED} AS closed"),
            expr("count(1) AS segments"),
            expr("sum(double(abs(x2 - x1))) AS run"),
            expr("sum(double(abs(y2 - y1))) AS rise"),
            expr("max(greatest(x1, x2)) - min(least(x1, x2)) AS width"),
            expr("max(greatest(y1, y2)) - min(least(y1, y2)) AS height"),
        )
        if labels is not None:
            outline_stats = outline_stats.join(labels.distinct(), key)
        metric_exprs = (
            "segments",
            "run",
            "rise",
            "least(width, run / 2) * least(height, rise / 2)",
        )
        self._outlines = save(
            outline_stats,
            **tile_bits_exprs(
                *(f"sum(if(closed, {metric}, NULL))" for metric in metric_exprs)
            ),
        )

    @classmethod
    def of_map(
        cls, elements: DataFrame, levels: Iterable[int] = (CITY_LEVEL,)
    ) -> "Areas":
        """Build the administrative areas of a map, labelled with relation_id, admin_level and name."""
        members = get_border_members(elements, levels)
        edges = extract_edges(with_vertices(elements, members), "relation_id")
        return cls(
            edges, labels=members.frame.selectExpr("relation_id", "admin_level", "name")
        )

    @property
    def closed(self) -> DataFrame:
        """The key and labels of each closed area."""
        return self._outlines.frame.filter("closed").selectExpr(*self._columns)

    @cached_property
    def edges(self) -> DataFrame:
        """The segments of the closed areas."""
        return self.all_edges.join(
            self._outlines.for_join().filter("closed"), self.key, "left_semi"
        )

    @cached_property
    def index(self) -> TileIndex:
        return TileIndex(
            self.edges.withColumnRenamed(self.key, "area"), **self._outlines.metrics
        )

    def with_closed_flag(self, df: DataFrame) -> DataFrame:
        """Add the `closed` flag to `df` by joining on the area key."""
        flags = self._outlines.for_join().selectExpr(self.key, "closed")
        return df.join(flags, self.key, "left").fillna({"closed": False})

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Add the label columns to `df` by joining on the area key."""
        return df.join(self._outlines.for_join().selectExpr(*self._columns), self.key)

    def locate(self, points: Points, only_in: str | None = None) -> DataFrame:
        """Return one row per point and closed area containing it, with the point's columns and the area key.

        `points` must have integer or fractional x and y columns and no duplicate rows. `only_in` names a column of
        `points` holding the key of the only area to test. The points are broadcast if they are small enough, otherwise
        the index is. If neither is small, the join shuffles both sides by tile.
        """
        points = points if isinstance(points, CheckpointedFrame) else save(points)
        tiled_points = self.index.with_tile(points.frame)
        if points.is_small:
            join_sides = broadcast(tiled_points), self.index.entries
        else:
            join_sides = tiled_points, self.index.saved().for_join()
        containment = _test_containment(
            *join_sides, f"area = {only_in}" if only_in else "true", "inner"
        )
        return containment.filter("inside").selectExpr(
            *points.frame.columns, f"area AS {self.key}"
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Return each distinct point with the number of `areas` containing it and the smallest of their keys.

        Points are read once and shuffled once. With a small index, the shuffle deduplicates them. With a large index,
        it partitions them by tile, and each duplicate is tested separately so that Spark can split skewed tiles.
        """
        index = self.index.saved()
        if index.is_small:
            tiled_points = self.index.with_tile(points.distinct())
        else:
            tiled_points = self.index.with_tile(points).withColumn(
                "copy_no", monotonically_increasing_id()
            )
        return (
            _test_containment(tiled_points, index.for_join(), "true", "left")
            .groupBy(*tiled_points.columns)
            .agg(
                expr("int(count_if(inside)) AS areas"),
                expr(f"min(if(inside, area, NULL)) AS {self.key}"),
            )
            .drop("copy_no")
            .distinct()
            .drop("tile")
        )

    def first_around(self, points: Points, *point_key: str) -> DataFrame:
        """Return the smallest key among the areas containing each point, omitting points outside all areas."""
        return (
            self.locate(points)
            .groupBy(*point_key)
            .agg(expr(f"min({self.key}) AS {self.key}"))
        )

    def tally(self, points: Points, **agg_exprs: str) -> DataFrame:
        """Return every closed area with its labels and aggregates over the points it contains, or 0 if it has none."""
        aggregated = (
            self.locate(points)
            .groupBy(self.key)
            .agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
        )
        return self.closed.join(aggregated, self.key, "left").fillna(0, list(agg_exprs))

    def surface_km2(self) -> DataFrame:
        """Return the key and area_km2 of each closed area with nonzero width.

        An edge with the interior to its south adds the strip between itself and the equator; any other edge subtracts
        its strip. A containment test on the edge's midpoint determines the interior side, so rings never need to be
        assembled. This requires edges to intersect only at their endpoints, which `repair_boundaries` ensures.
        """
        midpoints = self.edges.filter("x1 <> x2").selectExpr(
            f"{self.key} AS owner",
            "(x1 + x2) / 2 AS x",
            "(y1 + y2) / 2 AS y",
            f"{START} AS start",
            f"cast({area_to_equator_km2()} AS decimal(28, 14)) AS strip",
        )
        containment = _test_containment(
            self.index.with_tile(midpoints),
            self.index.saved().for_join(),
            "area = owner",
            "inner",
        )
        return (
            containment.filter("inside")
            .selectExpr("owner", "strip + strip AS strip")
            .union(midpoints.selectExpr("owner", "-strip"))
            .groupBy(expr(f"owner AS {self.key}"))
            .agg(expr("double(abs(sum(strip))) AS area_km2"))
        )


def _test_containment(
    tiled_points: DataFrame, index_entries: DataFrame, condition: str, how: str
) -> DataFrame:
    """Cast a ray south from each point within its tile, and set `inside` per crossed `area` if the crossing count is odd."""
    index_entries = index_entries.selectExpr(
        "tile AS entry_tile", "area", *ENDPOINT_COLUMNS
    )
    return (
        tiled_points.join(
            index_entries,
            expr(f"tile = entry_tile AND {CROSSES_SOUTH_RAY} AND {condition}"),
            how,
        )
        .groupBy(*tiled_points.columns, "area")
        .agg(expr("count(area) % 2 = 1 AS inside"))
    )
