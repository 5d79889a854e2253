"""Expressions for an equal-area hexagonal grid.

A position projects to X = R * lon, Y = R * sin(lat), and cell (q, r) with side s is centred at
X = sqrt(3) * s * (q + r / 2), Y = 1.5 * s * r. The expressions use doubled coordinates, `row` = r and `column` = 2q + r,
because the centres of one column lie on one meridian. A cell's row and column always have the same parity. A position
on longitude 0 that lies between two cells belongs to the eastern one.
"""

from brewatlas.errors import InputError
from brewatlas.functions.geometry import EARTH_RADIUS_M

DEFAULT_RESOLUTION = 7
MAX_RESOLUTION = 15

_RADIUS = f"{EARTH_RADIUS_M}D"
_AXIS_BITS = 29
_AXIS_OFFSET = 2**28


def validate_resolution(resolution: int) -> int:
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise InputError(
            f"resolution must be from 0 to {MAX_RESOLUTION}, not {resolution}"
        )
    return resolution


def side(resolution: int | str) -> str:
    """Return a cell's side length in metres. The sphere's area equals that of 2 + 120 * 7^resolution cells."""
    cell_area = f"4 * pi() * {_RADIUS} * {_RADIUS} / (2 + 120 * pow(7, {resolution}))"
    return f"sqrt(2 * ({cell_area}) / (3 * sqrt(3)))"


def to_fractional_column(x: str, resolution: int | str) -> str:
    """Convert a longitude in fixed-point units to a fractional grid column."""
    return f"({_RADIUS} * radians(({x}) / 1e7) / (sqrt(3) / 2 * {side(resolution)}))"


def to_fractional_row(y: str, resolution: int | str) -> str:
    """Convert a latitude in fixed-point units to a fractional grid row."""
    return f"({_RADIUS} * sin(radians(({y}) / 1e7)) / (1.5D * {side(resolution)}))"


def is_nearest_centre_odd(column: str, row: str) -> str:
    """Check whether the cell centre nearest to a fractional column and row has odd coordinates."""
    return f"(abs({column} - 2 * rint({column} / 2)) + 3 * abs({row} - 2 * rint({row} / 2)) > 2)"


def round_to_parity(value: str, is_odd: str) -> str:
    """Round to the nearest odd integer if `is_odd` is true, otherwise to the nearest even one."""
    return f"if({is_odd}, 2 * floor({value} / 2) + 1, 2 * bigint(rint({value} / 2)))"


def distance_in_cell_sides(column_delta: str, row_delta: str) -> str:
    """Convert a column and row offset to a distance in cell side lengths."""
    return f"sqrt(0.75D * pow({column_delta}, 2) + 2.25D * pow({row_delta}, 2))"


def cell_id(column: str, row: str, resolution: int | str) -> str:
    """Encode a cell id as resolution * 2^58 + (q + 2^28) * 2^29 + (r + 2^28)."""
    q = f"(({column}) - ({row})) div 2"
    return (
        f"(shiftleft(bigint({resolution}), {2 * _AXIS_BITS})"
        f" + shiftleft({q} + {_AXIS_OFFSET}, {_AXIS_BITS}) + ({row}) + {_AXIS_OFFSET})"
    )


def forward_neighbours(cell: str) -> str:
    """Return three of a cell's six neighbours, chosen so that each adjacent pair is generated exactly once."""
    offsets = [(1, 0), (0, 1), (1, -1)]
    return f"array({', '.join(f'{cell} + {(dq << _AXIS_BITS) + dr}' for dq, dr in offsets)})"


def centre_lon(cell: str, resolution: int | str) -> str:
    q = _decode_axis(f"shiftright({cell}, {_AXIS_BITS})")
    r = _decode_axis(cell)
    return f"degrees(sqrt(3) * {side(resolution)} * ({q} + {r} / 2) / {_RADIUS})"


def centre_lat(cell: str, resolution: int | str) -> str:
    """Return the latitude of the cell centre, clamped to the poles."""
    return f"degrees(asin(greatest(-1D, least(1D, 1.5D * {side(resolution)} * {_decode_axis(cell)} / {_RADIUS}))))"


def _decode_axis(bits: str) -> str:
    return f"(({bits} & {2**_AXIS_BITS - 1}) - {_AXIS_OFFSET})"
