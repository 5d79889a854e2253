"""Brewery counts, updated incrementally as map extracts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from brewatlas.operators.areas import Areas
from brewatlas.operators.elements import select_breweries
from brewatlas.sources.stores import SnapshotTable
from brewatlas.streaming.control import start_stateful_query


class BreweryCounts:
    """Maintains brewery counts per city in `folder`/counts.

    Every brewery is kept in streaming state to deduplicate overlapping extracts.
    """

    def __init__(self, spark: SparkSession, folder: str, cities: Areas):
        self.folder, self.cities = folder, cities
        self.counts = SnapshotTable(
            spark,
            f"{folder}/counts",
            "relation_id bigint, name string, breweries bigint",
        )

    def start(self, elements: DataFrame) -> StreamingQuery:
        """Start the query on a stream of map elements.

        A brewery is new if all its rows have the same batch timestamp. Unlike `dropDuplicates`, an aggregation combines
        duplicates map-side, before the shuffle.
        """
        new_breweries = (
            select_breweries(elements, "current_timestamp() AS batch_time")
            .groupBy("brewery_id", "x", "y")
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
            .filter("is_new")
        )
        return start_stateful_query(
            new_breweries, self.process, f"{self.folder}/progress", "update"
        )

    def process(self, new_breweries: DataFrame, batch_id: int) -> None:
        """Add newly seen breweries to the stored per-city counts."""
        if self.counts.has_batch(batch_id):
            return
        increments = self.cities.with_labels(
            self.cities.locate(new_breweries)
        ).selectExpr("relation_id", "name", "1L")
        grouped = self.counts.read().union(increments).groupBy("relation_id", "name")
        self.counts.replace(grouped.agg(expr("sum(breweries) AS breweries")), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()
