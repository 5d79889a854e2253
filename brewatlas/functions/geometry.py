"""Planar geometry expressions for a point (x, y) and a segment (x1, y1, x2, y2), in units of 1e-7 degrees."""

from brewatlas.functions.coordinates import pack_position

# Authalic radius: that of a sphere with the Earth's surface area.
EARTH_RADIUS_M = 6371007.18
EARTH_RADIUS_KM = 6371.00718

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
START = pack_position("x1", "y1")
END = pack_position("x2", "y2")

# Ray casting test: a west-to-east segment passes strictly south of the point. The west endpoint is inclusive and the
# east endpoint exclusive, so a point on a boundary belongs to exactly one of the two sides.
CROSSES_SOUTH_RAY = "x1 <= x AND x < x2 AND (y2 - y1) * (x - x1) < (y - y1) * (x2 - x1)"

# Shoelace formula, aggregated over the segments of a closed walk: exactly twice its area, positive if counter-clockwise.
DOUBLED_AREA = "sum(cast((x1 - x2) * (y1 + y2) AS decimal(28, 0)))"

# Aggregate over segments: true if every vertex has even degree. Equal endpoints cancel in the XOR checksum, which is
# combined map-side, so no vertices are shuffled. Four or more odd-degree vertices cancel with probability 2^-64.
IS_CLOSED = f"bit_xor(xxhash64({START}) ^ xxhash64({END})) = 0"


def length(dx: str, dy: str) -> str:
    """Return the Euclidean length of a vector."""
    return f"sqrt(double({dx}) * ({dx}) + double({dy}) * ({dy}))"


def side_of_segment(
    x: str, y: str, endpoints: tuple[str, ...] = ENDPOINT_COLUMNS
) -> str:
    """Return the cross product: positive if the point is left of the segment's line, negative if right, 0 if on it."""
    x1, y1, x2, y2 = endpoints
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def distance_to_segment(x: str = "x", y: str = "y") -> str:
    """Return the shortest distance from the point to the segment."""
    return f"""CASE
        WHEN double({x} - x1) * (x2 - x1) + double({y} - y1) * (y2 - y1) <= 0 THEN {length(f"{x} - x1", f"{y} - y1")}
        WHEN double({x} - x2) * (x1 - x2) + double({y} - y2) * (y1 - y2) <= 0 THEN {length(f"{x} - x2", f"{y} - y2")}
        ELSE abs({side_of_segment(x, y)}) / {length("x2 - x1", "y2 - y1")} END"""


def bend_angle_degrees(prev_point: str, next_point: str) -> str:
    """Return the angle (0 to 90) between the lines from the point to two neighbours, given as structs of x and y."""

    def bearing_to(neighbour: str) -> str:
        return f"if({neighbour}.y = y, 90D, degrees(atan(({neighbour}.x - x) / ({neighbour}.y - y))))"

    return f"(90 - abs(90 - abs({bearing_to(prev_point)} - {bearing_to(next_point)})))"


def great_circle_km() -> str:
    """Return the great-circle length of the segment, using the haversine formula."""
    haversine = (
        "pow(sin(radians((y2 - y1) / 2e7)), 2)"
        " + cos(radians(y1 / 1e7)) * cos(radians(y2 / 1e7)) * pow(sin(radians((x2 - x1) / 2e7)), 2)"
    )
    return f"(2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(1D, {haversine}))))"


def area_to_equator_km2() -> str:
    """Return the area between the segment and the equator (cylindrical equal-area projection), negative in the south."""
    mean_height = "(sin(radians(y1 / 1e7)) + sin(radians(y2 / 1e7))) / 2"
    return f"({EARTH_RADIUS_KM**2}D * radians(abs(x2 - x1) / 1e7) * {mean_height})"


def z_order(x: str, y: str) -> str:
    """Return a Z-order sort key that clusters nearby positions. Parsing binary as base 4 spaces bits for interleaving."""

    def spread_bits(bits: str) -> str:
        return f"bigint(conv(bin({bits}), 4, 10))"

    return f"({spread_bits(f'shiftright({x} + {2**31}, 1)')} + 2 * {spread_bits(f'shiftright({y} + {2**30}, 1)')})"
