"""Queries that count breweries per city and rank cities by that count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.functions.tags import (
    BREWERY_RULES,
    CITY_LEVEL,
    CORRECTED_RULES,
    PROVINCE_LEVEL,
    WORKS_AND_SHOP_RULES,
)
from brewatlas.jobs.cell_counts import ResumableCountJob, count_by_cells
from brewatlas.jobs.rankings import (
    rank_by_borders,
    rank_by_rings,
    rank_by_tag_or_boundary,
)
from brewatlas.operators.areas import Areas
from brewatlas.operators.elements import breweries
from brewatlas.operators.ordering import get_top_n_per_group
from brewatlas.sources.tables import extract_path, read_map
from brewatlas.workspace import save, new_scratch_path

LEADING_CITIES = 10


def top_brewery_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 city names with the most breweries inside their simplified boundary rings."""
    return rank_by_rings(spark, extract_path(spark, data_dir))


def brewery_counts_by_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per city name using a spatial join on hexagonal cells of about 5 square kilometres."""
    return count_by_cells(
        spark, extract_path(spark, data_dir), new_scratch_path(spark, "counts")
    )


def brewery_counts_by_h3_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per city name by joining on standard H3 cells, for consistency with external H3-based counts."""
    return count_by_cells(
        spark,
        extract_path(spark, data_dir),
        new_scratch_path(spark, "counts"),
        grid="h3",
    )


def planet_brewery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per city name on a coarser grid, stopping the job after it writes city cells and resuming it."""
    input_path = extract_path(spark, data_dir)
    work_dir = new_scratch_path(spark, "planet")
    ResumableCountJob(spark, input_path, work_dir).city_cells()
    return ResumableCountJob(spark, input_path, work_dir).run(f"{work_dir}/counts")


def brewery_counts_tag_or_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all city names by brewery count, using each brewery's city tag and falling back to boundaries."""
    return rank_by_tag_or_boundary(spark, extract_path(spark, data_dir))


def top_cities_broad_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 city names when industrial works and beverage shops also count as breweries."""
    return rank_by_borders(
        read_map(spark, data_dir), BREWERY_RULES + WORKS_AND_SHOP_RULES, LEADING_CITIES
    )


def top_cities_corrected_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 city names using exact boundaries and building=brewery instead of the misspelled tag."""
    return rank_by_borders(read_map(spark, data_dir), CORRECTED_RULES)


def top_cities_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities per province, counting breweries that lie in both the city and the province."""
    elements = read_map(spark, data_dir)
    areas = Areas.of_map(elements, [PROVINCE_LEVEL, CITY_LEVEL])
    brewery_areas = save(
        areas.with_labels(areas.locate(breweries(elements))).drop("x", "y")
    ).frame
    counts = (
        brewery_areas.filter(f"admin_level = {PROVINCE_LEVEL}")
        .selectExpr("brewery_id", "relation_id AS province_id", "name AS province_name")
        .join(brewery_areas.filter(f"admin_level = {CITY_LEVEL}"), "brewery_id")
        .groupBy("province_id", "province_name", "relation_id", "name")
        .agg(expr("count(1) AS breweries"))
    )
    return get_top_n_per_group(
        counts, "province_id", "breweries DESC, relation_id", LEADING_CITIES
    ).select("province_id", "rank", "province_name", "relation_id", "name", "breweries")
