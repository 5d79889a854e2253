"""Check that every named query with reference SQL returns the same rows as DuckDB."""

import importlib
import importlib.util

import pytest

from brewatlas.plans.catalog import get_named_queries
from tests import odd_rows
from tests.support import assert_matches_sql, open_database, write_tables

QUERIES = get_named_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_matches_sql_on_generated_and_edge_case_rows(spark, data_dir, database, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), database, get_reference_sql(name), min_rows=1
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_brewery_cities",
        "city_rings_simplified",
        "city_rings_by_angle",
        "unresolved_references",
        *(
            name
            for name, query in QUERIES.items()
            if query.__module__.endswith("containment") and get_reference_sql(name)
        ),
    ],
)
def test_matches_sql_with_small_blocks_and_broadcasts_disabled(
    spark, tmp_path, as_if_large, name
):
    input_dir = write_tables(tmp_path, odd_rows.tables())
    assert_matches_sql(
        QUERIES[name](spark, input_dir),
        open_database(input_dir),
        get_reference_sql(name),
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_brewery_cities",
        "brewery_rule_counts",
        "simplify_angle_tradeoff",
        "cell_resolution_accuracy",
        "city_inference_comparison",
        "city_lookup_load",
        "marker_scale_history",
        "stream_city_count_updates",
        "stream_live_map",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    input_dir = write_tables(tmp_path, {})
    assert_matches_sql(
        QUERIES[name](spark, input_dir),
        open_database(input_dir),
        get_reference_sql(name),
    )
