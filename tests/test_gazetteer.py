import json
import math
from collections import Counter

import pytest

from brewatlas.errors import InputError
from brewatlas.jobs.loads import load_gazetteer
from brewatlas.plans.gazetteer import city_weights_load, weighted_city_sample
from brewatlas.plans.gazetteer_sql import CITY_WEIGHTS_LOAD
from brewatlas.sources.geojson import read_features
from brewatlas.sources.styles import read_styles
from tests.support import feature, collect_rows, write_tables


def make_feature_collection(*features: str) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "features": list(map(json.loads, features))},
        indent=2,
    )


def test_lookup_keeps_last_feature_per_id_and_quarantines_invalid_features(
    spark, tmp_path
):
    features = [feature("7", "Old"), feature(8), feature("007", "Nëw")]
    (tmp_path / "cities.geojson").write_text(make_feature_collection(*features))

    (row,) = load_gazetteer(
        spark, f"{tmp_path}/cities.geojson", f"{tmp_path}/out"
    ).collect()

    assert row[:6] == (7, 3, "Nëw", 5000, 2.5, 1.5)
    assert json.loads(row.feature) == json.loads(features[2])
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/unusable").select("feature_no")
    ) == [(2,)]
    with pytest.raises(InputError, match="feature 2"):
        load_gazetteer(
            spark, f"{tmp_path}/cities.geojson", f"{tmp_path}/out", strict=True
        )


def test_rejects_directory_of_collections_without_feature_numbers(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.geojson").write_text(
            make_feature_collection(feature("7", name))
        )
    with pytest.raises(InputError, match="feature_numbers"):
        read_features(spark, str(tmp_path))


@pytest.mark.parametrize(
    "document",
    [
        feature("1"),
        '{"type":"FeatureCollection"}',
        f"[{make_feature_collection()}]",
        make_feature_collection(feature("1"))[:-9],
        "",
        "null",
    ],
    ids=["one feature", "no features", "array", "cut off", "empty file", "null"],
)
def test_rejects_invalid_feature_collections(spark, tmp_path, document):
    (tmp_path / "cities.geojson").write_text(document)
    with pytest.raises(InputError, match="FeatureCollection"):
        read_features(spark, f"{tmp_path}/cities.geojson")


def test_city_weights_load_from_geojson_and_exclude_small_cities(spark, tmp_path):
    features = [
        feature("1", population=2173),
        feature("2", population=2174),
        feature("3", population=2**62),
    ]
    (tmp_path / "city_features.geojson").write_text(make_feature_collection(*features))
    assert collect_rows(city_weights_load(spark, str(tmp_path))) == [
        (2, 2, "Town", 2174, 100_004)
    ]


def test_reads_style_lines_verbatim(spark, tmp_path):
    (tmp_path / "styles").write_bytes("Kölsch\r\n\nAle \nlast".encode())
    assert collect_rows(read_styles(spark, f"{tmp_path}/styles")) == [
        ("",),
        ("Ale ",),
        ("Kölsch",),
        ("last",),
    ]


def test_sample_follows_weights_and_is_deterministic_per_seed(
    spark, data_dir, database
):
    rows = collect_rows(weighted_city_sample(spark, data_dir))
    city_weights = dict(
        database.sql(CITY_WEIGHTS_LOAD).aggregate("city_id, sum(weight)").fetchall()
    )
    style_weights = dict(
        database.sql("SELECT style, 1 FROM beer_styles WHERE style <> ''").fetchall()
    )

    assert [row[0] for row in rows] == list(range(1, 100_001))
    for column_index, weights in ((1, city_weights), (2, style_weights)):
        observed = Counter(row[column_index] for row in rows)
        total_weight = sum(weights.values())
        assert set(observed) <= set(weights)
        for value, weight in weights.items():
            expected = len(rows) * weight / total_weight
            assert abs(observed[value] - expected) <= 6 * math.sqrt(expected) + 6
    largest_city = max(city_weights, key=city_weights.get)
    assert {style for _, city, style in rows if city == largest_city} == set(
        style_weights
    )
    assert collect_rows(weighted_city_sample(spark, data_dir, draws=50)) == rows[:50]
    assert (
        collect_rows(weighted_city_sample(spark, data_dir, draws=50, seed=-1))
        != rows[:50]
    )


def test_sample_is_empty_without_styles(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"city_features": [(1, feature("1"))], "beer_styles": [("",)]}
    )
    assert weighted_city_sample(spark, input_dir).isEmpty()
