"""Parse the gazetteer's GeoJSON features (feature_no, feature) into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.coordinates import to_fractional_units
from brewatlas.functions.evaluation import once
from brewatlas.functions.jsonvalues import (
    integer_at,
    get_number,
    parse_with_sentinel,
    string_at,
    unwrap_if_complete,
)

# Cities at or below this weight are too small to generate check-ins.
MIN_WEIGHT = 100_000

LOOKUP_COLUMNS = ("city_id", "feature_no", "name", "population", "lat", "lon")


def parse_features(features: DataFrame) -> DataFrame:
    """Add city_id, name, population, lat and lon. Each is null if the value is missing or has the wrong type."""
    is_point = f"{string_at('value', 'geometry.type')} = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL"
    return (
        features.selectExpr(
            "feature_no", "feature", once(sealed=parse_with_sentinel("feature"))
        )
        .selectExpr(
            "feature_no", "feature", once(value=unwrap_if_complete("sealed", "feature"))
        )
        .selectExpr(
            "*",
            f"{string_at('value', 'properties.geoname_id')} AS id",
            f"{integer_at('value', 'properties.population')} AS population",
            f"{get_number('value', 'geometry.coordinates[0]')} AS lon",
            f"{get_number('value', 'geometry.coordinates[1]')} AS lat",
        )
        .selectExpr(
            "feature_no",
            "feature",
            r"try_cast(regexp_extract(id, '\\A0*([0-9]+)\\z') AS bigint) AS city_id",
            f"{string_at('value', 'properties.name')} AS name",
            "if(population >= 0, population, NULL) AS population",
            f"if({is_point}, lat, NULL) AS lat",
            f"if({is_point}, lon, NULL) AS lon",
        )
    )


def build_city_lookup(parsed_features: DataFrame) -> DataFrame:
    """Deduplicate features by non-null city_id, keeping the one with the highest feature_no."""
    attributes = ", ".join([*LOOKUP_COLUMNS[1:], "feature"])
    return (
        parsed_features.filter("city_id IS NOT NULL")
        .groupBy("city_id")
        .agg(expr(f"max_by(struct({attributes}), feature_no) AS last"))
        .selectExpr("city_id", "last.*")
    )


def get_city_locations(lookup: DataFrame) -> DataFrame:
    """Return city_id, population, x and y for the cities that have a position."""
    return lookup.filter("lat IS NOT NULL").selectExpr(
        "city_id",
        "population",
        f"{to_fractional_units('lon')} AS x",
        f"{to_fractional_units('lat')} AS y",
    )


def compute_city_weights(parsed_features: DataFrame) -> DataFrame:
    """Compute weight = population * floor(sqrt(population)), keeping features with an id and name above MIN_WEIGHT."""
    return parsed_features.selectExpr(
        "feature_no",
        "city_id",
        "name",
        "population",
        "try_multiply(population, floor(sqrt(population))) AS weight",
    ).filter(f"city_id IS NOT NULL AND name IS NOT NULL AND weight > {MIN_WEIGHT}")
