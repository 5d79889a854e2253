"""Queries on raw OpenStreetMap elements: nodes, ways and relations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.functions import tags
from brewatlas.functions.coordinates import to_degrees, to_text
from brewatlas.functions.text import quoted
from brewatlas.jobs.extracts import cut_extracts
from brewatlas.jobs.loads import split_extract
from brewatlas.operators.boundaries import build_way_geometries
from brewatlas.operators.elements import (
    HAS_REAL_POSITION,
    breweries,
    find_broken_references,
    members,
)
from brewatlas.operators.graphs import shortest_paths
from brewatlas.sources.tables import extract_path, read_map
from brewatlas.workspace import new_scratch_path

CANDIDATE_RULES = (
    *tags.BREWERY_RULES,
    tags.BUILDING_RULE,
    *tags.WORKS_AND_SHOP_RULES,
    tags.ANY_BREWERY_RULE,
)


def split_elements_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per element type and return row counts for reconciliation."""
    return split_extract(
        spark, extract_path(spark, data_dir), new_scratch_path(spark, "elements")
    )


def province_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one extract per province, keeping ways and city boundaries complete, and list the elements in each."""
    extracts = cut_extracts(
        spark, extract_path(spark, data_dir), new_scratch_path(spark, "provinces")
    )
    return extracts.select("province_id", "type", "id", "core")


def brewery_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brewery that has coordinates, with its name and city tag."""
    points = breweries(
        read_map(spark, data_dir),
        f"{tags.NAME} AS name",
        f"{tags.RAW_CITY_TAG} AS city_tag",
    )
    return points.selectExpr(
        "brewery_id",
        f"{to_degrees('y')} AS lat",
        f"{to_degrees('x')} AS lon",
        "name",
        "city_tag",
    )


def brewery_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate tag rule's matches by element type, and the breweries that adopting it would add."""
    match_exprs = ", ".join(
        f"if({tags.matches(rule)}, {quoted(rule)}, NULL)" for rule in CANDIDATE_RULES
    )
    is_new = f"type = 'node' AND {HAS_REAL_POSITION} AND NOT {tags.matches_any_rule(tags.BREWERY_RULES)}"
    matches = (
        read_map(spark, data_dir)
        .filter(tags.matches_any_rule(CANDIDATE_RULES))
        .selectExpr(
            f"explode(array({match_exprs})) AS rule",
            "type",
            "id",
            f"{is_new} AS is_new",
        )
        .filter("rule IS NOT NULL")
        .distinct()
    )
    all_rules = spark.sql(
        f"SELECT explode(array({', '.join(map(quoted, CANDIDATE_RULES))})) AS rule"
    )
    return (
        matches.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            *(
                expr(f"count_if(type = '{element_type}') AS {element_type}s")
                for element_type in ("node", "way", "relation")
            ),
            expr("count_if(is_new) AS added"),
        )
    )


def brewery_counts_by_city_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct brewery elements of any type, grouped by city tag."""
    brewery_elements = read_map(spark, data_dir).filter(
        tags.matches_any_rule(tags.BREWERY_RULES)
    )
    return (
        brewery_elements.selectExpr("type", "id", f"{tags.CITY_TAG} AS city_tag")
        .distinct()
        .groupBy("city_tag")
        .count()
    )


def way_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way as a WKT LineString, with counts of its vertices and skipped nodes."""
    points_expr = f"transform(vertices, vertex -> concat({to_text('vertex.x')}, ' ', {to_text('vertex.y')}))"
    return build_way_geometries(read_map(spark, data_dir)).selectExpr(
        "way_id",
        "size(vertices) AS vertices",
        "listed - size(vertices) AS skipped",
        f"if(size(vertices) > 1, concat('LINESTRING (', array_join({points_expr}, ', '), ')'), NULL) AS line",
    )


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the way and relation references that a join would silently drop, to check an extract's completeness."""
    return find_broken_references(read_map(spark, data_dir))


def relation_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation's descendant relations at any depth (the transitive closure), for rolling up counts."""
    relations = read_map(spark, data_dir).filter("type = 'relation'")
    edges = members(relations.selectExpr("id AS a", "members"), "relation", "b")
    resolved_edges = edges.join(
        relations.selectExpr("id AS b").distinct(), "b", "left_semi"
    )
    return shortest_paths(resolved_edges).selectExpr(
        "a AS relation_id", "b AS descendant_id", "depth"
    )
