"""Fixed-point coordinate conversions.

Map coordinates have seven decimals, so the library stores them as bigint units of 1e-7 degrees, with `x` for longitude
and `y` for latitude. The product of an x and a y difference fits in 64 bits, which makes geometric predicates exact.
"""

UNITS_PER_DEGREE = 10_000_000
MAX_X = 180 * UNITS_PER_DEGREE
MAX_Y = 90 * UNITS_PER_DEGREE


def to_units(degrees: str) -> str:
    """Convert degrees to fixed-point units, rounding to the nearest integer."""
    return f"cast(rint(cast({degrees} AS double) * 1e7) AS bigint)"


def to_fractional_units(degrees: str) -> str:
    """Convert degrees of any precision to units as a double. Inputs with at most seven decimals give exact integers."""
    return f"if(rint({degrees} * 1e7) / 1e7 = {degrees}, rint({degrees} * 1e7), {degrees} * 1e7)"


def to_degrees(units: str) -> str:
    return f"(({units}) / 1e7)"


def to_decimal_lat(y: str) -> str:
    return f"cast(cast({y} AS decimal(10, 0)) * 0.0000001 AS decimal(9, 7))"


def to_decimal_lon(x: str) -> str:
    return f"cast(cast({x} AS decimal(10, 0)) * 0.0000001 AS decimal(10, 7))"


def to_text(units: str) -> str:
    """Format units as degrees with exactly seven decimals and no scientific notation."""
    integer_part = f"abs({units}) div {UNITS_PER_DEGREE}"
    fractional_part = f"abs({units}) % {UNITS_PER_DEGREE}"
    return f"concat(if({units} < 0, '-', ''), string({integer_part}), '.', lpad(string({fractional_part}), 7, '0'))"


def pack_position(x: str, y: str) -> str:
    """Pack a position into one bigint that sorts by latitude, then longitude."""
    return f"(shiftleft(bigint({y}), 32) + ({x}))"


# Select expressions that convert an edge's endpoints (x1, y1, x2, y2) to decimal degrees, as in the source map data.
DECIMAL_ENDPOINTS = (
    f"{to_decimal_lat('y1')} AS lat1",
    f"{to_decimal_lon('x1')} AS lon1",
    f"{to_decimal_lat('y2')} AS lat2",
    f"{to_decimal_lon('x2')} AS lon2",
)
