"""Views of the element table. Extracts overlap, so any row may be duplicated."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions import tags
from brewatlas.functions.coordinates import to_units
from brewatlas.workspace import save, small_tasks

HAS_POSITION = "lat IS NOT NULL AND lon IS NOT NULL"

# Latitude 0 is a placeholder for objects without a surveyed position.
HAS_REAL_POSITION = f"{HAS_POSITION} AND lat <> 0"


def select_nodes(elements: DataFrame, *columns: str) -> DataFrame:
    """Return nodes with a position, without deduplicating: node_id, x, y and the expressions in `columns`."""
    return elements.filter(f"type = 'node' AND {HAS_POSITION}").selectExpr(
        "id AS node_id", f"{to_units('lon')} AS x", f"{to_units('lat')} AS y", *columns
    )


def select_distinct_nodes(elements: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated rows of `select_nodes`."""
    return select_nodes(elements, *columns).distinct()


def select_breweries(
    elements: DataFrame, *columns: str, rules: Iterable[str] = tags.BREWERY_RULES
) -> DataFrame:
    """Return brewery nodes, without deduplicating: brewery_id, x, y and the expressions in `columns`."""
    matching = elements.filter(
        f"{HAS_REAL_POSITION} AND {tags.matches_any_rule(rules)}"
    )
    return select_nodes(matching, *columns).withColumnRenamed("node_id", "brewery_id")


def breweries(
    elements: DataFrame, *columns: str, rules: Iterable[str] = tags.BREWERY_RULES
) -> DataFrame:
    """Return the deduplicated rows of `select_breweries`."""
    return select_breweries(elements, *columns, rules=rules).distinct()


def select_admin_relations(
    elements: DataFrame, levels: Iterable[int] = (tags.CITY_LEVEL,)
) -> DataFrame:
    """Return administrative areas at `levels`, without deduplicating: relation_id, admin_level, name, members."""
    return (
        elements.filter("type = 'relation' AND tags['boundary'] = 'administrative'")
        .selectExpr(
            "id AS relation_id",
            f"{tags.ADMIN_LEVEL} AS admin_level",
            f"{tags.NAME} AS name",
            "members",
        )
        .filter(f"admin_level IN ({', '.join(map(str, levels))})")
    )


def cities(elements: DataFrame) -> DataFrame:
    """Return the distinct cities (relation_id, name), including those without a border."""
    return select_admin_relations(elements).select("relation_id", "name").distinct()


def members(relations: DataFrame, member_type: str, id_column: str) -> DataFrame:
    """Explode `members` into distinct rows of `member_type`, with member_pos (index among all members) and the id."""
    passthrough_cols = [name for name in relations.columns if name != "members"]
    return (
        relations.selectExpr(
            *passthrough_cols, "posexplode(members) AS (member_pos, member)"
        )
        .filter(f"member.type = '{member_type}'")
        .selectExpr(*passthrough_cols, "member_pos", f"member.ref AS {id_column}")
        .distinct()
    )


def find_broken_references(elements: DataFrame) -> DataFrame:
    """Return the references in ways and relations whose target is missing or is a node without a position.

    Referenced and existing ids are compared in a single aggregation over a few columns, so heavily referenced or
    duplicated ids are combined map-side. Only the few invalid ids are then joined back to their owners.
    """
    owner_cols = ("type AS owner_type", "id AS owner_id")
    references = (
        elements.filter("type = 'way'")
        .selectExpr(
            *owner_cols,
            "posexplode(nds.ref) AS (pos, target_id)",
            "'node' AS target_type",
        )
        .unionByName(
            elements.filter("type = 'relation'")
            .selectExpr(*owner_cols, "posexplode(members) AS (pos, member)")
            .selectExpr(
                "owner_type",
                "owner_id",
                "pos",
                "member.ref AS target_id",
                "member.type AS target_type",
            )
        )
    )
    missing, no_position, valid = range(3)
    with small_tasks(elements):
        invalid_targets = save(
            elements.selectExpr(
                "type",
                "id",
                f"if(type <> 'node' OR {HAS_POSITION}, {valid}, {no_position}) AS state",
            )
            .union(references.selectExpr("target_type", "target_id", str(missing)))
            .groupBy("type", "id")
            .agg(expr("max(state) AS state"))
            .filter(f"state < {valid}")
            .selectExpr(
                "type",
                "id",
                f"if(state = {missing}, 'missing', 'no_position') AS reason",
            )
        )
    return (
        references.join(
            invalid_targets.for_join(),
            expr("target_type <=> type AND target_id <=> id"),
        )
        .select("owner_type", "owner_id", "pos", "target_type", "target_id", "reason")
        .distinct()
    )
