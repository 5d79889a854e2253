"""Partition a large map into one self-contained extract per administrative area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewatlas.errors import InputError
from brewatlas.functions.tags import PROVINCE_LEVEL
from brewatlas.operators.areas import Areas
from brewatlas.operators.elements import select_admin_relations, select_distinct_nodes
from brewatlas.operators.ordering import get_top_n_per_group
from brewatlas.sources import files
from brewatlas.sources.elements import ELEMENT_COLUMNS, read_extract
from brewatlas.workspace import CheckpointedFrame, overridden, save, small_tasks

_ELEMENT_KEY = ["type", "id"]

# Checkpointing an adaptive (AQE) plan loses its output partitioning.
_PRESERVE_PARTITIONING_CONF = {"spark.sql.adaptive.enabled": False}


def cut_extracts(
    spark: SparkSession, extract: str, output: str, level: int = PROVINCE_LEVEL
) -> DataFrame:
    """Write each closed area's extract as ORC to `output`/province_id=N, replacing earlier ones, and read them back.

    An area's `core` is the nodes that it contains, the ways over them, and the relations that have one of those as a
    member. Its extract also holds the node and way members of the core's cities, and all nodes of all its ways. So ways
    and city borders are whole even where they leave the area.
    """
    if unexpected := [
        name
        for name in files.names(spark, output)
        if not name.startswith(("province_id=", "_", "."))
    ]:
        raise InputError(
            f"{output} holds more than earlier extracts, such as {unexpected[0]}"
        )
    elements = read_extract(spark, extract)
    with small_tasks(elements):
        assigned = _assign_to_extracts(elements, level)
        writer = assigned.hint("rebalance", "province_id").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").partitionBy("province_id").orc(output)
    return spark.read.schema(assigned.schema).orc(output)


def _assign_to_extracts(elements: DataFrame, level: int) -> DataFrame:
    """Return one row per element and extract that includes it, with `core` and `province_id` columns."""
    way_node_refs = elements.filter("type = 'way'").selectExpr(
        *_ELEMENT_KEY, "array_distinct(nds.ref) AS parts"
    )
    node_refs = save(
        way_node_refs.union(_get_relation_members(elements, "node")).distinct()
    ).frame
    way_refs = save(_get_relation_members(elements, "way").distinct()).frame

    located_nodes = Areas.of_map(elements, [level]).locate(_materialize_nodes(elements))
    core_nodes = save(
        located_nodes.selectExpr(
            "relation_id AS province_id", "'node' AS type", "node_id AS id"
        )
    ).frame
    node_parents = _find_parent_elements(core_nodes, node_refs)
    core_ways = node_parents.filter("type = 'way'")
    core_relations = (
        node_parents.filter("type = 'relation'")
        .union(_find_parent_elements(core_ways, way_refs))
        .drop("whole")
    )
    cities = core_relations.join(
        select_admin_relations(elements).selectExpr("relation_id AS id"),
        "id",
        "left_semi",
    )
    cities = save(cities.distinct()).frame
    boundary_ways = save(_find_referenced_elements(cities, way_refs, "way")).frame
    # Skip ways whose nodes are all in the core, since they add no new nodes.
    incomplete_ways = (
        core_ways.union(boundary_ways.selectExpr("*", "false"))
        .groupBy("province_id", *_ELEMENT_KEY)
        .agg(expr("bool_or(whole) AS whole"))
        .filter("NOT whole")
        .drop("whole")
    )
    dependencies = boundary_ways.union(
        _find_referenced_elements(
            incomplete_ways.unionByName(cities), node_refs, "node"
        )
    )

    core_elements = core_nodes.union(core_ways.drop("whole")).union(core_relations)
    candidates = core_elements.selectExpr("*", "true AS core").union(
        dependencies.selectExpr("*", "false")
    )
    # An element appears at most twice per province, so one shuffle on the element key serves both the dedup and the join.
    assignments = get_top_n_per_group(
        candidates.repartition(*_ELEMENT_KEY), "type, id, province_id", "core DESC", 1
    )
    unique_elements = get_top_n_per_group(elements, "type, id", "id", 1)
    return unique_elements.join(assignments, _ELEMENT_KEY).select(
        *ELEMENT_COLUMNS, "core", "province_id"
    )


def _materialize_nodes(elements: DataFrame) -> CheckpointedFrame:
    """Checkpoint the deduplicated nodes, preserving partitioning by node so counting ray crossings needs no shuffle."""
    with overridden(elements.sparkSession, _PRESERVE_PARTITIONING_CONF):
        return save(select_distinct_nodes(elements))


def _get_relation_members(elements: DataFrame, member_type: str) -> DataFrame:
    """Return the relations, including duplicates, with their distinct member ids of the given type as `parts`."""
    member_ids_expr = f"array_distinct(filter(members, member -> member.type = '{member_type}').ref) AS parts"
    return elements.filter("type = 'relation'").selectExpr(
        *_ELEMENT_KEY, member_ids_expr
    )


def _find_parent_elements(children: DataFrame, references: DataFrame) -> DataFrame:
    """Find the elements that reference any of `children`. `whole` is true if the province contains all their parts."""
    return save(
        references.selectExpr(
            *_ELEMENT_KEY, "size(parts) AS listed", "explode(parts) AS part_id"
        )
        .join(children.selectExpr("province_id", "id AS part_id"), "part_id")
        .groupBy("province_id", *_ELEMENT_KEY, "listed")
        .agg(expr("count(1) = listed AS whole"))
        .drop("listed")
    ).frame


def _find_referenced_elements(
    parents: DataFrame, references: DataFrame, member_type: str
) -> DataFrame:
    """Return the element keys that `parents` reference, deduplicated per province and including dangling references."""
    parent_refs = references.join(parents, _ELEMENT_KEY)
    return parent_refs.selectExpr(
        "province_id", f"'{member_type}' AS type", "explode(parts) AS id"
    ).distinct()
