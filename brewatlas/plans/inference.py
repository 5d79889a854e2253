"""Queries that predict the city of breweries without a city tag and evaluate the predictions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from brewatlas.functions.text import normalize_text
from brewatlas.operators.areas import Areas
from brewatlas.operators.elements import breweries
from brewatlas.operators.inference import (
    HAS_LABEL,
    LABEL,
    by_centroid,
    by_neighbours,
    get_labelled_locations,
    sample_locations,
)
from brewatlas.operators.nearest import find_nearest_points
from brewatlas.sources.tables import read_map
from brewatlas.workspace import save

DEFAULT_SHARE = 0.2
DEFAULT_SEED = 42

# About 1/FOLDS of the labelled locations are held out as the test set.
FOLDS = 5

log = logging.getLogger(__name__)


def knn_brewery_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled brewery's city by a plurality vote of its five nearest labelled nodes."""
    elements = read_map(spark, data_dir)
    return by_neighbours(
        _get_unlabeled_breweries(elements),
        "brewery_id",
        get_labelled_locations(elements),
    ).drop("x", "y")


def knn_brewery_city_sampled(
    spark: SparkSession,
    data_dir: str,
    share: float = DEFAULT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each unlabelled brewery's city from the nearest of a random sample of labelled nodes, to reduce cost."""
    elements = read_map(spark, data_dir)
    unlabelled = _get_unlabeled_breweries(elements)
    sample = sample_locations(get_labelled_locations(elements), share, seed)
    return unlabelled.join(
        find_nearest_points(unlabelled, "brewery_id", sample, "node_id"),
        "brewery_id",
        "left",
    ).selectExpr("brewery_id", "node_id AS neighbour_id", "label AS city")


def nearest_centroid_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled brewery to the city whose labelled nodes have the nearest centroid."""
    elements = read_map(spark, data_dir)
    return by_centroid(
        _get_unlabeled_breweries(elements),
        "brewery_id",
        get_labelled_locations(elements),
    ).drop("x", "y")


def city_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the city for a 20% holdout of the labelled nodes from the remaining nodes, and log the accuracy.

    The model uses the label of the nearest training node (k=1). With a larger k, nodes in small villages would be
    outvoted by those in the neighbouring town.
    """
    labelled = save(get_labelled_locations(read_map(spark, data_dir))).frame
    test_set = labelled.filter(f"node_id % {FOLDS} = 0").selectExpr(
        "node_id AS tested_id", "x", "y", "label AS own_label"
    )
    training_set = labelled.filter(f"node_id % {FOLDS} <> 0")
    predictions = save(
        by_neighbours(test_set, "tested_id", training_set, k=1).selectExpr(
            "tested_id AS node_id", "own_label AS label", "city AS predicted"
        ),
        accuracy="nvl(avg(int(label <=> predicted)), 0)",
    )
    log.info(
        "accuracy on %d held-out nodes: %.4f",
        predictions.rows,
        predictions.metrics["accuracy"],
    )
    return predictions.frame


def city_inference_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of k-NN, nearest-centroid and point-in-polygon predictions on labelled breweries."""
    elements = read_map(spark, data_dir)
    test_set = save(breweries(elements.filter(HAS_LABEL), f"{LABEL} AS own_label"))
    test_ids = test_set.for_join().selectExpr("brewery_id AS node_id")
    training_set = save(
        get_labelled_locations(elements).join(test_ids, "node_id", "left_anti")
    ).frame
    areas = Areas.of_map(elements)
    boundary_matches = areas.with_labels(
        areas.first_around(test_set, "brewery_id", "own_label")
    )
    predictions = (
        by_neighbours(test_set.frame, "brewery_id", training_set)
        .selectExpr("'neighbours' AS method", "own_label", "city")
        .union(
            by_centroid(test_set.frame, "brewery_id", training_set).selectExpr(
                "'centroid'", "own_label", "city"
            )
        )
        .union(
            boundary_matches.selectExpr(
                "'boundary'", "own_label", normalize_text("name")
            )
        )
    )
    metric_exprs = [
        f"""struct(
            '{method}' AS method,
            {test_set.rows}L AS tested,
            count_if(method = '{method}' AND city IS NOT NULL) AS answered,
            count_if(method = '{method}' AND city = own_label) AS correct)"""
        for method in ("neighbours", "centroid", "boundary")
    ]
    return predictions.selectExpr(
        f"array({', '.join(metric_exprs)}) AS reports"
    ).selectExpr("inline(reports)")


def _get_unlabeled_breweries(elements: DataFrame) -> DataFrame:
    return save(breweries(elements.filter(f"NOT {HAS_LABEL}"))).frame
