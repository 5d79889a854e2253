"""Index points and areas on the standard H3 grid using column expressions.

A position is projected onto the nearest face of the icosahedron and snapped to that face's hexagon lattice. Repeatedly
dividing the lattice point down to resolution 0 yields the base cell, and the remainders are the digits of the cell id.
"""

from collections.abc import Iterable
from math import degrees

from pyspark.sql import DataFrame

from brewatlas.functions import icosahedron
from brewatlas.functions.coordinates import MAX_X, MAX_Y, UNITS_PER_DEGREE
from brewatlas.functions.evaluation import once
from brewatlas.functions.icosahedron import BASE_REACH, DIRECTION_DIGITS, OMEGA
from brewatlas.operators.areas import Areas
from brewatlas.operators.segments import labels
from brewatlas.workspace import estimate_num_partitions, save

_DIGITS = 15
_CELL_MODE = 1 << 59

# Number of probe points along each side of a patch.
_PATCH_SIDE = 64


def with_cell(points: DataFrame, resolution: int) -> DataFrame:
    """Add the H3 `cell` of each point (x, y)."""
    return _with_cell_id(_snap_to_lattice(points, resolution), resolution).selectExpr(
        *points.columns, "cell"
    )


def cells_inside(segments: DataFrame, resolution: int) -> DataFrame:
    """Return one row per closed area and H3 `cell` whose centre it contains. The last label column is the area key."""
    areas = Areas(segments, labels(segments)[-1], segments.select(labels(segments)))
    return areas.with_labels(polyfill(areas, resolution))


def polyfill(areas: Areas, resolution: int) -> DataFrame:
    """Return the key of each closed area with every H3 `cell` whose centre it contains.

    The areas' tiles are sampled densely enough to hit every cell centred in them, and those cell centres then go
    through a point-in-polygon lookup.
    """
    candidates = _generate_probe_points(areas.index.footprint(), resolution)
    # A lattice point beyond its face's edge only approximates the centre, so a second pass snaps it on the correct face.
    for _ in range(2):
        candidates = _with_position(
            _snap_to_lattice(candidates.select("x", "y"), resolution)
            .drop("x", "y")
            .distinct(),
            resolution,
        )
    return (
        _with_cell_id(areas.locate(candidates), resolution)
        .select(areas.key, "cell")
        .distinct()
    )


def _generate_probe_points(boxes: DataFrame, resolution: int) -> DataFrame:
    """Generate a square grid of points (x, y) that hits every cell centred in the boxes (west, south, east, north).

    One box can explode into any number of probes, which Spark cannot estimate from the input size. The probes are
    therefore counted first to choose the number of partitions, then repartitioned by square patch. This co-locates
    most of a cell's probes before any later shuffle.
    """
    step = degrees(0.4 / abs(icosahedron.lattice_factor(resolution))) * UNITS_PER_DEGREE

    def explode_patches(axis: str) -> str:
        return f"explode(sequence(floor(first_{axis} / {_PATCH_SIDE}), floor(last_{axis} / {_PATCH_SIDE})))"

    def explode_patch_probes(axis: str) -> str:
        start = f"patch_{axis} * {_PATCH_SIDE}"
        return f"explode(sequence(greatest(first_{axis}, {start}), least(last_{axis}, {start} + {_PATCH_SIDE - 1})))"

    grid_ranges = save(
        boxes.selectExpr(
            f"floor(greatest(west, -{MAX_X}) / {step}D) AS first_col",
            f"floor(least(east, {MAX_X}) / {step}D) AS last_col",
            f"floor(greatest(south, -{MAX_Y}) / {step}D) AS first_row",
            f"floor(least(north, {MAX_Y}) / {step}D) AS last_row",
        ).filter("first_col <= last_col AND first_row <= last_row"),
        probes="coalesce(sum((last_col - first_col + 1) * (last_row - first_row + 1)), 0)",
    )
    return (
        grid_ranges.frame.selectExpr("*", f"{explode_patches('col')} AS patch_col")
        .selectExpr("*", f"{explode_patches('row')} AS patch_row")
        .repartition(
            estimate_num_partitions(grid_ranges.metrics["probes"]),
            "patch_col",
            "patch_row",
        )
        .selectExpr("*", f"{explode_patch_probes('col')} AS col")
        .selectExpr("col", f"{explode_patch_probes('row')} AS row")
        .selectExpr(f"(col + 0.5D) * {step}D AS x", f"(row + 0.5D) * {step}D AS y")
    )


def _snap_to_lattice(points: DataFrame, resolution: int) -> DataFrame:
    """Add the nearest `face` and the nearest point (i, j) of its lattice."""
    centres, axes = icosahedron.frames()
    axes = axes * icosahedron.lattice_factor(resolution)
    j_axes = axes.imag / OMEGA.imag
    face_dot_products = ", ".join(
        " + ".join(f"{component}D * v{n}" for n, component in enumerate(centre))
        for centre in centres
    )

    def dot_product(vectors: Iterable) -> str:
        return " + ".join(
            f"{_lookup_by_face(components)} * v{n}"
            for n, components in enumerate(zip(*vectors))
        )

    # The floors of three oblique coordinates identify a small triangle, which lies entirely within one hexagon.
    return (
        points.selectExpr("*", "radians(x / 1e7) AS lam", "radians(y / 1e7) AS phi")
        .selectExpr(
            *points.columns,
            "cos(phi) * cos(lam) AS v0",
            "cos(phi) * sin(lam) AS v1",
            "sin(phi) AS v2",
        )
        .selectExpr("*", f"array({face_dot_products}) AS heights")
        .selectExpr(
            "*",
            once(
                height="array_max(heights)",
                face="int(array_position(heights, array_max(heights))) - 1",
            ),
        )
        .selectExpr(
            "*",
            f"({dot_product(axes.real + j_axes / 2)}) / height AS a",
            f"({dot_product(j_axes)}) / height AS b",
        )
        .selectExpr(
            "*",
            "floor(a + b) AS mid",
            "floor(2 * a - b) AS for_i",
            "floor(2 * b - a) AS for_j",
        )
        .selectExpr(
            *points.columns,
            "face",
            "floor((mid + for_i + 2) / 3) AS i",
            "floor((mid + for_j + 2) / 3) AS j",
        )
    )


def _with_position(lattice_points: DataFrame, resolution: int) -> DataFrame:
    """Add x and y of each lattice point (face, i, j)."""
    centres, axes = icosahedron.frames()
    steps = axes.conj() / icosahedron.lattice_factor(resolution)
    vector_exprs = [
        f"{_lookup_by_face(centre)} + i * {_lookup_by_face(step.real)} + j * {_lookup_by_face((step * OMEGA).real)} AS v{n}"
        for n, (centre, step) in enumerate(zip(centres.T, steps.T))
    ]
    position_expr = once(
        x="degrees(atan2(v1, v0)) * 1e7", y="degrees(atan2(v2, hypot(v0, v1))) * 1e7"
    )
    return lattice_points.selectExpr("*", *vector_exprs).selectExpr(
        *lattice_points.columns, position_expr
    )


def _with_cell_id(lattice_points: DataFrame, resolution: int) -> DataFrame:
    """Replace face, i and j with the `cell` id."""
    passthrough_cols = [
        name for name in lattice_points.columns if name not in ("face", "i", "j")
    ]
    df = lattice_points.selectExpr("*", "0L AS digits", "0L AS first_digit")
    for level in range(resolution, 0, -1):
        # Multiplying a point by the refinement's conjugate gives 7 * parent plus a remainder that determines its digit.
        conjugate = icosahedron.refinement(level).conjugate()
        p, q = icosahedron.lattice_coordinates(conjugate)
        digit_by_remainder = [0] * 7
        for rotation, digit in enumerate(DIRECTION_DIGITS):
            digit_by_remainder[
                icosahedron.lattice_coordinates((1 + OMEGA) ** rotation * conjugate)[0]
                % 7
            ] = digit
        scaled_i = f"({p} * i + {-q} * j)"
        scaled_j = f"({q} * i + {p - q} * j)"
        digit = _lookup_constant(digit_by_remainder, f"pmod({scaled_i}, 7)")
        df = df.selectExpr(
            *passthrough_cols,
            "face",
            f"floor(({scaled_i} + 3) / 7) AS i",
            f"floor(({scaled_j} + 3) / 7) AS j",
            f"digits + shiftleft(bigint({digit}), {_digit_bit_offset(level)}) AS digits",
            f"if({digit} = 0, first_digit, {digit}) AS first_digit",
        )

    table_width = 2 * BASE_REACH + 1
    base_and_rotations = _lookup_constant(
        (6 * base + rotations for base, rotations in icosahedron.base_cell_table()),
        f"((face * {table_width} + i + {BASE_REACH}) * {table_width} + j + {BASE_REACH}) * 7 + first_digit",
    )
    rotated_digits = [
        (
            DIRECTION_DIGITS[(DIRECTION_DIGITS.index(digit) + rotations) % 6]
            if digit
            else 0
        )
        for rotations in range(6)
        for digit in range(7)
    ]
    bit_fields = [
        f"{_CELL_MODE + (resolution << 52) + (1 << _digit_bit_offset(resolution)) - 1}L",
        f"shiftleft(base div 6, {_digit_bit_offset(0)})",
        *(
            f"shiftleft(bigint({_lookup_constant(rotated_digits, f'base % 6 * 7 + (shiftright(digits, {shift}) & 7)')}), {shift})"
            for shift in map(_digit_bit_offset, range(1, resolution + 1))
        ),
    ]
    return df.selectExpr("*", once(base=base_and_rotations)).selectExpr(
        *passthrough_cols, once(cell=" + ".join(bit_fields))
    )


def _digit_bit_offset(level: int) -> int:
    """Return the bit offset of a level's 3-bit digit in a cell id. The bits of unused levels are all set."""
    return 3 * (_DIGITS - level)


def _lookup_by_face(values: Iterable[float]) -> str:
    return _lookup_constant(values, "face", "double")


def _lookup_constant(values: Iterable[float], index: str, sql_type: str = "int") -> str:
    """Build a SQL lookup into a constant array, encoded as one string so the optimizer has a single node to fold."""
    return f"cast(split('{' '.join(map(str, values))}', ' ') AS array<{sql_type}>)[int({index})]"
