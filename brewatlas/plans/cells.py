"""Queries that build hexagonal cell indexes of nodes and cities and evaluate their accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.functions import hexgrid
from brewatlas.functions.hexgrid import DEFAULT_RESOLUTION
from brewatlas.functions.tags import NAME
from brewatlas.jobs.indexes import index_cities
from brewatlas.operators import h3_cells
from brewatlas.operators.areas import Areas
from brewatlas.operators.cells import (
    explode_resolutions,
    compute_cell_cover,
    cells_inside,
    with_cell,
    with_centre,
)
from brewatlas.operators.elements import breweries, select_distinct_nodes
from brewatlas.operators.graphs import connected_components
from brewatlas.sources.tables import read_map
from brewatlas.workspace import save, new_scratch_path

HEATMAP_RESOLUTIONS = (5, 6, 7)
ACCURACY_RESOLUTIONS = (6, 7, 8)
DEFECT_RESOLUTIONS = (6, 7)


def node_cells(
    spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Return each node with the id and centre of its hexagonal cell."""
    indexed_nodes = with_cell(
        select_distinct_nodes(read_map(spark, data_dir)),
        hexgrid.validate_resolution(resolution),
    )
    return with_centre(indexed_nodes.select("node_id", "cell"), resolution)


def city_cells(
    spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Write and return a cell-to-city index that excludes polygon holes."""
    return index_cities(
        read_map(spark, data_dir), new_scratch_path(spark, "city_cells"), resolution
    )


def city_cell_cover(
    spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Return the cells covering each city, flagging interior cells, whose points need no point-in-polygon test."""
    return compute_cell_cover(
        Areas.of_map(read_map(spark, data_dir)).edges,
        hexgrid.validate_resolution(resolution),
    )


def brewery_cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per cell at three resolutions."""
    points = explode_resolutions(
        breweries(read_map(spark, data_dir)), HEATMAP_RESOLUTIONS
    )
    counts = (
        with_cell(points, "resolution")
        .groupBy("resolution", "cell")
        .agg(expr("count(1) AS breweries"))
    )
    return with_centre(counts, "resolution")


def icosahedral_cell_index(
    spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Return H3 ids for joins with external data: each brewery's cell, and the cells centred in each closed city."""
    elements = read_map(spark, data_dir)
    cities = Areas.of_map(elements)
    points = h3_cells.with_cell(
        breweries(elements, f"{NAME} AS name"), hexgrid.validate_resolution(resolution)
    )
    polyfill_cells = cities.with_labels(h3_cells.polyfill(cities, resolution))
    return (
        points.selectExpr("'brewery' AS kind", "brewery_id AS id", "name", "cell")
        .union(polyfill_cells.selectExpr("'city'", "relation_id", "name", "cell"))
        .selectExpr("*", "lower(hex(cell)) AS cell_hex")
    )


def cell_resolution_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cell index size and its matched, missed and false-positive brewery-city pairs at three resolutions."""
    elements = read_map(spark, data_dir)
    cities = Areas.of_map(elements)
    points = save(breweries(elements))
    index = save(
        cells_inside(
            explode_resolutions(cities.edges, ACCURACY_RESOLUTIONS), "resolution"
        ),
        **{
            f"rows_{resolution}": f"count_if(resolution = {resolution})"
            for resolution in ACCURACY_RESOLUTIONS
        },
    )
    key_cols = ("resolution", "brewery_id", "relation_id")
    cell_matches = with_cell(
        explode_resolutions(points.frame, ACCURACY_RESOLUTIONS), "resolution"
    ).join(index.for_join().drop("resolution"), "cell")
    match_diffs = (
        explode_resolutions(cities.locate(points), ACCURACY_RESOLUTIONS)
        .selectExpr(*key_cols, "-1 AS surplus")
        .union(cell_matches.selectExpr(*key_cols, "1"))
        .groupBy(*key_cols)
        .agg(expr("sum(surplus) AS surplus"))
    )
    report_exprs = [
        f"""struct(
            {resolution} AS resolution,
            {index.metrics[f"rows_{resolution}"]}L AS index_rows,
            count_if(resolution = {resolution} AND surplus = 0) AS matched,
            count_if(resolution = {resolution} AND surplus < 0) AS missed,
            count_if(resolution = {resolution} AND surplus > 0) AS extra)"""
        for resolution in ACCURACY_RESOLUTIONS
    ]
    return match_diffs.selectExpr(
        f"array({', '.join(report_exprs)}) AS reports"
    ).selectExpr("inline(reports)")


def cell_index_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that are missing from the cell index or share cells, with their brewery counts."""
    elements = read_map(spark, data_dir)
    cities = Areas.of_map(elements)
    index = save(
        cells_inside(
            explode_resolutions(cities.edges, DEFECT_RESOLUTIONS), "resolution"
        )
    ).frame
    shared_cells = save(
        index.groupBy("cell").agg(expr("count(1) AS owners")).filter("owners > 1")
    )
    cell_counts = (
        index.join(shared_cells.for_join(), "cell", "left")
        .groupBy("resolution", "relation_id")
        .agg(expr("count(1) AS cells"), expr("count(owners) AS shared_cells"))
    )
    return (
        explode_resolutions(
            cities.tally(breweries(elements), breweries="count(1)"), DEFECT_RESOLUTIONS
        )
        .join(cell_counts, ["resolution", "relation_id"], "left")
        .fillna(0, ["cells", "shared_cells"])
        .filter("cells = 0 OR shared_cells > 0")
        .select(
            "resolution", "relation_id", "name", "cells", "shared_cells", "breweries"
        )
    )


def brewery_cell_clusters(
    spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Return each brewery with its cluster: a connected component of occupied cells, regardless of city borders."""
    points = save(
        with_cell(
            breweries(read_map(spark, data_dir)),
            hexgrid.validate_resolution(resolution),
        )
    ).frame
    occupied_cells = save(
        points.groupBy("cell").agg(
            expr("count(1) AS breweries"), expr("min(brewery_id) AS first")
        )
    )
    adjacency_edges = occupied_cells.frame.selectExpr(
        "cell AS a",
        f"explode(array_append({hexgrid.forward_neighbours('cell')}, cell)) AS b",
    ).join(occupied_cells.for_join(), expr("b = cell"), "left_semi")
    cell_components = save(
        connected_components(adjacency_edges)
        .toDF("cell", "component")
        .join(occupied_cells.for_join(), "cell")
    )
    clusters = save(
        cell_components.frame.groupBy("component").agg(
            expr("min(first) AS cluster_id"),
            expr("sum(breweries) AS cluster_breweries"),
            expr("count(1) AS cluster_cells"),
        )
    )
    return (
        points.join(cell_components.for_join(), "cell")
        .join(clusters.for_join(), "component")
        .select("brewery_id", "cluster_id", "cluster_breweries", "cluster_cells")
    )
