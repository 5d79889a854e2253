"""A spatial tile index that turns the point-in-polygon test into an equi-join.

An area contains a point if an odd number of its segments pass south of it (ray casting). The index stores for each
tile the segments that intersect it, and replaces all segments further south with *floors*: synthetic horizontal
segments just below the tile that have the same parity at every longitude. Most of those segments cancel out, so a tile
in the interior of an area holds a single floor and a tile outside it holds no rows. A point therefore only needs to be
joined with the rows of its own tile.

Floors are ordinary segments, so a dense tile, such as one on a detailed coastline, is subdivided by applying the same
tiling step recursively.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.functions.coordinates import MAX_X, MAX_Y, pack_position
from brewatlas.functions.geometry import ENDPOINT_COLUMNS
from brewatlas.operators.ordering import toggles_to_intervals
from brewatlas.operators.segments import reverse_if
from brewatlas.workspace import CheckpointedFrame, save

# Tiles with more rows than this are subdivided, provided that the subtiles would have far fewer rows.
CROWDED_ROWS = 8192

# The bounding box of an index entry's tile.
OWN_BOX = (
    "tile_west AS west",
    "tile_south AS south",
    "tile_west + shiftleft(1L, x_bits) AS east",
    "tile_south + shiftleft(1L, y_bits) AS north",
)

_MAX_BITS = 30
_WORLD = (
    f"{-(2**31)}L AS west",
    f"{-(2**31)}L AS south",
    f"{2**31}L AS east",
    f"{2**31}L AS north",
)


def tile_bits_exprs(
    segment_count: str, total_width: str, total_height: str, cover_area: str
) -> dict[str, str]:
    """Return SQL for x_bits and y_bits, the log2 dimensions of the smallest tiles that keep the index linear in size.

    `total_width` and `total_height` are summed over `segment_count` segments, and `cover_area` is an upper bound on the
    area they enclose. Tiles start at twice the mean segment width and height, and are scaled up until
    `segment_count` / 2 tiles are enough to fill `cover_area`.
    """
    width = f"greatest(2D * {total_width} / {segment_count}, 1D)"
    height = f"greatest(2D * {total_height} / {segment_count}, 1D)"
    scale_factor = f"sqrt(greatest(2D * {cover_area} / {segment_count} / ({width} * {height}), 1D))"
    return {
        name: f"int(least(ceil(log2({size} * {scale_factor})), {_MAX_BITS}))"
        for name, size in (("x_bits", width), ("y_bits", height))
    }


class TileIndex:
    """A spatial index over the segments (area, x1, y1, x2, y2) of closed areas, with the given initial tile size.

    `entries` has the columns tile, area, x1, y1, x2, y2. `cuts` lists the tiles that were subdivided at each level.
    """

    def __init__(self, segments: DataFrame, x_bits: int, y_bits: int):
        self._sizes = (f"{x_bits} AS x_bits", f"{y_bits} AS y_bits")
        self._saved: CheckpointedFrame | None = None
        root_segments = reverse_if(segments, "x1 > x2").selectExpr(
            "*", *_WORLD, *self._sizes
        )
        self.entries = _assign_to_tiles(root_segments)
        self.cuts: list[CheckpointedFrame] = []
        if (
            not root_segments.groupBy(expr(_tile_id("x1", "y1")))
            .count()
            .filter(f"count > {CROWDED_ROWS}")
            .isEmpty()
        ):
            while (dense_tiles := save(_find_dense_tiles(self.saved().frame))).rows:
                self.cuts.append(dense_tiles)
                self.entries = _subdivide_tiles(self.entries, dense_tiles.for_join())
                self._saved = None

    def saved(self) -> CheckpointedFrame:
        """Return the entries, checkpointing them on first use. Not needed if the index is read only once."""
        if self._saved is None:
            self._saved = save(self.entries)
            self.entries = self._saved.frame
        return self._saved

    def with_tile(self, points: DataFrame) -> DataFrame:
        """Add the `tile` of each point (x, y), dropping points with out-of-range coordinates."""
        tile = expr(_tile_id("floor(x)", "floor(y)"))
        sized_points = points.filter(
            f"abs(x) <= {MAX_X} AND abs(y) <= {MAX_Y}"
        ).selectExpr("*", *self._sizes)
        for subdivided_tiles in self.cuts:
            sized_points = (
                sized_points.withColumn("tile", tile)
                .join(subdivided_tiles.for_join(), "tile", "left")
                .selectExpr(
                    *points.columns,
                    "nvl(part_x_bits, x_bits) AS x_bits",
                    "nvl(part_y_bits, y_bits) AS y_bits",
                )
            )
        return sized_points.withColumn("tile", tile).drop("x_bits", "y_bits")

    def footprint(self) -> DataFrame:
        """Return non-overlapping bounding boxes (west, south, east, north) that together cover all areas."""
        return self.saved().frame.selectExpr(*OWN_BOX).distinct()

    def bundle(self, points: DataFrame) -> DataFrame:
        """Aggregate points into representatives (x, y) that lie in the same areas, each with a `points` count.

        All points in a tile that no border intersects share one representative, so they are tested only once.
        """
        border_tiles = save(
            self.saved()
            .frame.selectExpr("*", *OWN_BOX)
            .filter("x1 > west OR x2 < east OR greatest(y1, y2) >= south")
            .selectExpr("tile", "true AS on_border")
            .distinct()
        )
        position = pack_position("x", "y")
        return (
            self.with_tile(points)
            .join(border_tiles.for_join(), "tile", "left")
            .groupBy("tile", expr(f"if(on_border, {position}, NULL) AS place"))
            .agg(
                *(expr(f"min_by({axis}, {position}) AS {axis}") for axis in "xy"),
                expr("count(1) AS points"),
            )
            .select("x", "y", "points")
        )


def _tile_id(x: str, y: str) -> str:
    """Return SQL for the id of the tile containing a position: the hash of its south-west corner.

    Hashing a single bigint is collision-free and mixes its bits.
    """
    return f"xxhash64({pack_position(_align_to_tile(x, 'x_bits'), _align_to_tile(y, 'y_bits'))})"


def _align_to_tile(value: str, bits: str) -> str:
    return f"shiftleft(shiftright({value}, {bits}), {bits})"


def _tile_range_expr(start: str, end: str, bits: str) -> str:
    """Return a SQL generator of west or south tile edges, from the tile-aligned `start` up to and including `end`."""
    return f"explode(if({start} <= {end}, sequence({start}, {end}, shiftleft(1L, {bits})), NULL))"


def _assign_to_tiles(segments: DataFrame) -> DataFrame:
    """Assign west-to-east segments to the tiles (x_bits, y_bits) within their bounds (west, south, east, north).

    Each segment is clipped into one piece per tile column. In the tiles north of a piece, parity flips east of each of
    its endpoints, and a floor from that longitude to the tile's east edge has the same effect. An even number of pieces
    end at any vertex inside a column, so their floors cancel out north of all of them: each piece only needs to emit
    these floors for the tiles it intersects. Only the remaining endpoints, mostly on column boundaries, are shuffled to
    be paired up.
    """

    def interpolate_y(x: str, y_if_vertical: str) -> str:
        return (
            f"if(x1 = x2, {y_if_vertical}, y1 + (y2 - y1) * ({x} - x1) div (x2 - x1))"
        )

    def is_interior(endpoint: int) -> str:
        return f"(tile_west < x{endpoint} AND x{endpoint} < tile_east AND south <= y{endpoint} AND y{endpoint} < north)"

    def floor_segment(x: str) -> str:
        return f"{x}, tile_south - 1, tile_west + shiftleft(1L, x_bits), tile_south - 1"

    # Pad the y range by one unit to allow for rounding in the integer division.
    tile_columns = _tile_range_expr(
        _align_to_tile("greatest(x1, west)", "x_bits"), "least(x2, east) - 1", "x_bits"
    )
    clipped_segments = (
        segments.selectExpr("*", f"{tile_columns} AS tile_west")
        .selectExpr(
            "*",
            "tile_west + shiftleft(1L, x_bits) AS tile_east",
            "greatest(x1, tile_west) AS from_x",
        )
        .selectExpr(
            "*",
            f"{interpolate_y('from_x', 'y1')} AS from_y",
            f"{interpolate_y('least(x2, tile_east)', 'y2')} AS to_y",
        )
        .selectExpr(
            "*",
            "greatest(least(from_y, to_y) - 1, south) AS lowest",
            "least(greatest(from_y, to_y) + 1, north - 1) AS highest",
        )
    )
    key_cols = ("area", "x_bits", "y_bits", "tile_west", "tile_south")
    endpoint_aliases = f"({', '.join(ENDPOINT_COLUMNS)})"

    local_floors = (
        floor_segment(
            f"if({is_interior(endpoint)} AND y{endpoint} < tile_south, x{endpoint}, NULL)"
        )
        for endpoint in (1, 2)
    )
    local_entries = (
        clipped_segments.selectExpr(
            "*",
            f"{_tile_range_expr(_align_to_tile('lowest', 'y_bits'), 'highest', 'y_bits')} AS tile_south",
        )
        .selectExpr(
            *key_cols,
            f"stack(3, {', '.join([*ENDPOINT_COLUMNS, *local_floors])}) AS {endpoint_aliases}",
        )
        .filter("x1 IS NOT NULL")
    )

    parity_toggles = clipped_segments.selectExpr(
        *key_cols[:-1],
        "north",
        f"greatest({_align_to_tile('highest', 'y_bits')} + shiftleft(1L, y_bits), south) AS above",
        f"stack(2, if({is_interior(1)}, NULL, from_x), if({is_interior(2)} OR x2 >= tile_east, NULL, x2)) AS x",
    ).filter("x IS NOT NULL AND above < north")
    floor_entries = (
        toggles_to_intervals(parity_toggles, "above")
        .selectExpr(
            "*",
            f"{_tile_range_expr('above', 'nvl(until, north) - 1', 'y_bits')} AS tile_south",
        )
        .selectExpr(*key_cols, f"stack(1, {floor_segment('x')}) AS {endpoint_aliases}")
    )
    return local_entries.union(floor_entries).selectExpr(
        f"{_tile_id('tile_west', 'tile_south')} AS tile", "*"
    )


def _find_dense_tiles(entries: DataFrame) -> DataFrame:
    """Return the tiles worth subdividing, with their subtile size: tile, part_x_bits, part_y_bits."""
    width, height = "pow(2, x_bits)", "pow(2, y_bits)"
    bits_exprs = tile_bits_exprs(
        "segments", "run", "rise", f"least(areas * {width}, run) * {height}"
    )
    return (
        entries.groupBy("tile", "x_bits", "y_bits")
        .agg(
            expr("count(1) AS segments"),
            expr("approx_count_distinct(area, 0.3) AS areas"),
            expr(f"sum(least(x2 - x1, {width})) AS run"),
            expr(f"sum(least(abs(y2 - y1), {height})) AS rise"),
        )
        .filter(f"segments > {CROWDED_ROWS}")
        .selectExpr(
            "*",
            *(
                f"least({name}, {sql}) AS part_{name}"
                for name, sql in bits_exprs.items()
            ),
        )
        .filter("part_x_bits + part_y_bits + 3 <= x_bits + y_bits")
        .selectExpr("tile", "part_x_bits", "part_y_bits")
    )


def _subdivide_tiles(entries: DataFrame, dense_tiles: DataFrame) -> DataFrame:
    """Replace the entries of dense tiles with the entries of their subtiles."""
    dense_entries = entries.join(dense_tiles, "tile").selectExpr(
        "area",
        *ENDPOINT_COLUMNS,
        *OWN_BOX,
        "part_x_bits AS x_bits",
        "part_y_bits AS y_bits",
    )
    return entries.join(dense_tiles, "tile", "left_anti").unionByName(
        _assign_to_tiles(dense_entries)
    )
