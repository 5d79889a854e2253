"""Count breweries per city by mapping points and polygons to hexagon ids, turning the spatial join into an equi-join."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.functions.hexgrid import DEFAULT_RESOLUTION, validate_resolution
from brewatlas.functions.tags import BREWERY_RULES
from brewatlas.jobs.rankings import order_by_count_desc
from brewatlas.operators import cells, h3_cells
from brewatlas.operators.boundaries import city_edges
from brewatlas.operators.elements import breweries
from brewatlas.operators.faces import trace_outer_walks
from brewatlas.sources import files
from brewatlas.sources.elements import read_extract
from brewatlas.workspace import small_tasks

PLANET_RESOLUTION = 6
SHOWN_ROWS = 20

# Each grid module implements `with_cell` for points and `cells_inside` for closed outlines.
GRIDS = {"equal-area": cells, "h3": h3_cells}
DEFAULT_GRID = "equal-area"

log = logging.getLogger(__name__)


def map_names_to_cells(
    edges: DataFrame, resolution: int, grid: str = DEFAULT_GRID
) -> DataFrame:
    """Return distinct (name, cell) pairs for cells whose centre lies in a region enclosed by that name's edges."""
    return (
        GRIDS[grid]
        .cells_inside(trace_outer_walks(edges, "name"), resolution)
        .select("name", "cell")
        .distinct()
    )


def count_points_by_name(
    points: DataFrame, name_cells: DataFrame, resolution: int, grid: str = DEFAULT_GRID
) -> DataFrame:
    """Count points per name. Points are pre-aggregated by cell so that dense cells don't skew the join."""
    counts_per_cell = GRIDS[grid].with_cell(points, resolution).groupBy("cell").count()
    return (
        counts_per_cell.join(name_cells, "cell")
        .groupBy("name")
        .agg(expr("sum(count) AS count"))
    )


def count_by_cells(
    spark: SparkSession,
    extract: str,
    output: str,
    resolution: int = DEFAULT_RESOLUTION,
    grid: str = DEFAULT_GRID,
    rules: Iterable[str] = BREWERY_RULES,
) -> DataFrame:
    """Write the name and count of every city with a brewery as ORC, show the top rows and return the written table."""
    elements = read_extract(spark, extract)
    with small_tasks(elements):
        name_cells = map_names_to_cells(
            city_edges(elements, "name"), validate_resolution(resolution), grid
        )
        counts = _write_counts(
            count_points_by_name(
                breweries(elements, rules=rules), name_cells, resolution, grid
            ),
            output,
        )
    counts.orderBy(*order_by_count_desc()).show(SHOWN_ROWS, truncate=False)
    return counts


class ResumableCountJob:
    """Resumable `count_by_cells` for runs that may be interrupted, such as a planet-scale job on spot instances.

    Each stage is written under `work`, followed by a marker file with a fingerprint of its input and settings. A rerun
    reuses stages whose fingerprint matches and recomputes any that are partially written or stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        extract: str,
        work: str,
        resolution: int = PLANET_RESOLUTION,
        grid: str = DEFAULT_GRID,
    ):
        self.spark = spark
        self.work = work
        self.resolution = validate_resolution(resolution)
        self.grid = grid
        self.elements = read_extract(spark, extract)
        self.source = f"{extract}: {files.get_fingerprint(spark, extract)}"

    def city_edges(self) -> DataFrame:
        return self._stage(
            "city_edges", self.source, lambda: city_edges(self.elements, "name")
        )

    def city_cells(self) -> DataFrame:
        fingerprint = f"{self.source}; {self.grid} grid at resolution {self.resolution}"
        return self._stage(
            "city_cells",
            fingerprint,
            lambda: map_names_to_cells(self.city_edges(), self.resolution, self.grid),
        )

    def run(self, output: str, rules: Iterable[str] = BREWERY_RULES) -> DataFrame:
        """Run the remaining stages, write name and count as ORC, and return the written table."""
        with small_tasks(self.elements):
            points = breweries(self.elements, rules=rules)
            return _write_counts(
                count_points_by_name(
                    points, self.city_cells(), self.resolution, self.grid
                ),
                output,
            )

    def _stage(
        self, name: str, fingerprint: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        path = f"{self.work}/{name}"
        if files.read_text_file(self.spark, f"{path}/_stamp") == fingerprint:
            log.info("reusing %s", path)
        else:
            with small_tasks(self.elements):
                compute().write.mode("overwrite").parquet(path)
            files.write_text_atomic(self.spark, f"{path}/_stamp", fingerprint)
        return self.spark.read.parquet(path)


def _write_counts(counts: DataFrame, output: str) -> DataFrame:
    counts.orderBy(*order_by_count_desc()).write.mode("overwrite").orc(output)
    return counts.sparkSession.read.schema(counts.schema).orc(output)
