"""Test data builders and assertion helpers."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count, pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_SCHEMA = "relation_id bigint, x1 bigint, y1 bigint, x2 bigint, y2 bigint"
POINT_SCHEMA = "id bigint, x bigint, y bigint"

_MESSAGE_COLUMNS = {
    "log_offset": pa.int64(),
    "received_at": pa.timestamp("us", "UTC"),
    "msg_key": "str",
    "payload": "str",
}
TABLE_SCHEMAS = {
    "map_elements": {
        "id": pa.int64(),
        "type": "str",
        "tags": pa.map_(pa.string(), pa.string()),
        "lat": pa.decimal128(9, 7),
        "lon": pa.decimal128(10, 7),
        "nds": pa.list_(pa.struct({"ref": pa.int64()})),
        "members": pa.list_(
            pa.struct({"type": pa.string(), "ref": pa.int64(), "role": pa.string()})
        ),
    },
    "city_features": {"feature_no": pa.int64(), "feature": "str"},
    "beer_styles": {"style": "str"},
    "checkin_messages": _MESSAGE_COLUMNS,
    "checkin_history": {
        "timestamp_ms": pa.int64(),
        "city_id": pa.int64(),
        "city_name": "str",
        "style": "str",
    },
    "update_messages": _MESSAGE_COLUMNS,
}


@contextmanager
def configured(spark, settings: dict[str, str | None]):
    """Temporarily override the Spark session config. A value of None unsets the key."""

    def apply_settings(values):
        for name, value in values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_settings = {name: spark.conf.get(name, None) for name in settings}
    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(original_settings)


def to_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, rows, schema: str):
    return spark.createDataFrame(
        to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def write_tables(
    output_dir: Path, rows_by_table: dict, base: Path | None = None
) -> str:
    """Write each input table to `output_dir` as Parquet, with the rows from `base` first if it is given."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(columns)
        base_tables = (
            [pq.read_table(base / f"{name}.parquet", columns=schema.names).cast(schema)]
            if base
            else []
        )
        table = pa.concat_tables(
            [*base_tables, to_arrow_table(rows_by_table.get(name, []), schema)]
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point rounding can't change the order."""

    def sort_key(row):
        non_float_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, database, sql: str, min_rows: int = 0) -> None:
    rows = collect_rows(df)
    expected = database.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert len(rows) >= min_rows


def path_edges(key, *points) -> list[tuple]:
    """Return the edges between consecutive (x, y) points, with each edge's endpoints ordered by (y, x)."""
    endpoints = (
        sorted(pair, key=lambda point: point[::-1])
        for pair in pairwise(points)
        if pair[0] != pair[1]
    )
    return [(key, *a, *b) for a, b in endpoints]


def ring_edges(key, *points) -> list[tuple]:
    return path_edges(key, *points, points[0])


def square(west, south, size) -> list[tuple]:
    return [
        (west, south),
        (west + size, south),
        (west + size, south + size),
        (west, south + size),
    ]


def message(offset: int, received_at_ms: float, payload: str | None) -> tuple:
    return (
        offset,
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=received_at_ms),
        None,
        payload,
    )


def checkin(city_id, style="ale", timestamp=0, city_name="Town") -> str:
    fields = {
        "timestamp": timestamp,
        "city_id": city_id,
        "city_name": city_name,
        "style": style,
    }
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def update(city_id, count) -> str:
    return json.dumps({"city_id": city_id, "count": count}, separators=(",", ":"))


def feature(geoname_id, name="Town", population=5000, coordinates=(1.5, 2.5)) -> str:
    geometry = coordinates and {"type": "Point", "coordinates": coordinates}
    properties = {"geoname_id": geoname_id, "name": name, "population": population}
    return json.dumps(
        {"type": "Feature", "geometry": geometry, "properties": properties}
    )


class MapBuilder:
    """Build OSM element rows from coordinates in hundredths of a degree.

    Each element type has its own id sequence starting at 1, so ids are not unique across types.
    """

    def __init__(self):
        self.rows = []
        self._ids = {
            element_type: count(1) for element_type in ("node", "way", "relation")
        }

    def node(self, x=None, y=None, tags=None) -> int:
        lon, lat = (
            None if value is None else Decimal(str(value)) / 100 for value in (x, y)
        )
        return self._add("node", tags, lat, lon)

    def brewery(self, x, y, city=None) -> int:
        return self.node(
            x, y, {"craft": "brewery"} | ({} if city is None else {"addr:city": city})
        )

    def way(self, *vertices, tags=None) -> int:
        """Add a way. Each vertex is either a node id or an (x, y) tuple, which creates a new node."""
        refs = [
            self.node(*vertex) if isinstance(vertex, tuple) else vertex
            for vertex in vertices
        ]
        return self._add("way", tags, nds=[{"ref": ref} for ref in refs])

    def ring(self, points, tags=None) -> int:
        start_node_id = self.node(*points[0])
        return self.way(start_node_id, *points[1:], start_node_id, tags=tags)

    def relation(self, *members, tags=None) -> int:
        """Add a relation. Each member is either a way id or a (type, id) tuple."""
        typed_members = [
            member if isinstance(member, tuple) else ("way", member)
            for member in members
        ]
        return self._add(
            "relation",
            tags,
            members=[
                {"type": element_type, "ref": ref, "role": ""}
                for element_type, ref in typed_members
            ],
        )

    def city(self, name, *members, level="8") -> int:
        tags = {"boundary": "administrative", "admin_level": level} | (
            {} if name is None else {"name": name}
        )
        return self.relation(*members, tags=tags)

    def _add(
        self, element_type, tags, lat=None, lon=None, nds=None, members=None
    ) -> int:
        self.rows.append(
            (next(self._ids[element_type]), element_type, tags, lat, lon, nds, members)
        )
        return self.rows[-1][0]
