"""Polyline simplification: reduce the vertex count while staying within a distance tolerance of the original."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewatlas.functions.coordinates import UNITS_PER_DEGREE

DEFAULT_TOLERANCE_DEGREES = 0.0005

# Lines with similar vertex counts are processed together, in batches of about this many vertices.
_VERTICES_PER_BATCH = 2**15

_OUTPUT_COLUMNS = ["way_id", "pos", "node_id"]


def simplify_lines(
    lines: DataFrame, tolerance_degrees: float = DEFAULT_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each way's `vertices` and return the retained ones: way_id, pos, node_id.

    Both endpoints are retained, and every dropped vertex lies within the tolerance of the segment that replaces it.
    Each way is simplified once, regardless of which cities it borders, so neighbours still share a border. The result
    has the minimum number of vertices for the tolerance. The cost per vertex grows with the number of vertices that a
    single segment could replace at that position.
    """
    tolerance = tolerance_degrees * UNITS_PER_DEGREE * (1 - 1e-9)

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vertices"].value_lengths().to_numpy()
            size_order = np.argsort(sizes)
            group_breaks = np.diff(
                sizes[size_order].cumsum() // _VERTICES_PER_BATCH
            ) + np.diff(np.log2(sizes[size_order]).astype(int))
            for group in np.split(size_order, np.flatnonzero(group_breaks) + 1):
                vertices = batch["vertices"].take(group).flatten()
                points = (
                    vertices.field("x").to_numpy() + 1j * vertices.field("y").to_numpy()
                )
                way_ids = batch["way_id"].take(np.repeat(group, sizes[group]))
                rows = pa.record_batch(
                    [way_ids, vertices.field("pos"), vertices.field("node_id")],
                    _OUTPUT_COLUMNS,
                )
                yield rows.filter(_select_vertices(points, sizes[group], tolerance))

    return lines.select("way_id", "vertices").mapInArrow(
        simplify_batches, "way_id bigint, pos int, node_id bigint"
    )


def _select_vertices(
    points: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated lines: the shortest path over valid shortcuts (Imai-Iri)."""
    offsets = sizes.cumsum() - sizes
    padded = points[
        offsets[:, None] + np.minimum(np.arange(sizes.max()), sizes[:, None] - 1)
    ]
    predecessors = _find_shortcut_predecessors(padded, tolerance)
    keep_mask = np.zeros(len(points), dtype=bool)
    current_pos = sizes - 1
    while not keep_mask[offsets].all():
        keep_mask[offsets + current_pos] = True
        current_pos = predecessors[np.arange(len(sizes)), current_pos]
    return keep_mask


def _find_shortcut_predecessors(lines: np.ndarray, tolerance: float) -> np.ndarray:
    """Return, for each point of each row, the index of its predecessor on a path with the fewest shortcuts.

    A point is within tolerance of a segment if it is within tolerance of the rays from both endpoints. At each
    endpoint, every skipped point narrows the wedge of valid directions for that ray. Start points whose wedge is empty
    are pruned from the search.
    """
    path_lengths, predecessors = np.zeros((2, *lines.shape), dtype=np.int64)
    min_angle = np.full(lines.shape, -np.inf)
    max_angle = np.full(lines.shape, np.inf)
    heading = np.zeros_like(lines)
    min_start = 0
    for end in range(1, lines.shape[1]):
        starts = np.s_[:, end - 1 : min_start - 1 if min_start else None : -1]
        chord = lines[:, end, None] - lines[starts]
        distance = np.abs(chord)
        exceeds_tolerance = distance > tolerance
        half_angle = np.where(
            exceeds_tolerance,
            np.arcsin(tolerance / np.where(exceeds_tolerance, distance, np.inf)),
            np.inf,
        )

        heading[starts] = np.where(
            exceeds_tolerance & (heading[starts] == 0), chord, heading[starts]
        )
        angle = np.angle(chord * heading[starts].conj())
        min_angle[starts], max_angle[starts] = np.maximum(
            min_angle[starts], angle - half_angle
        ), np.minimum(max_angle[starts], angle + half_angle)
        valid = (
            (min_angle[starts] <= angle)
            & (angle <= max_angle[starts])
            & ((distance > 0) | (heading[starts] == 0))
        )

        angle = np.angle(
            chord
            * np.take_along_axis(
                chord, exceeds_tolerance.argmax(axis=1, keepdims=True), axis=1
            ).conj()
        )
        valid &= np.maximum.accumulate(angle - half_angle, axis=1) <= angle
        valid &= np.minimum.accumulate(angle + half_angle, axis=1) >= angle

        costs = np.where(valid, path_lengths[starts], end)
        path_lengths[:, end], predecessors[:, end] = costs.min(
            axis=1
        ) + 1, end - 1 - costs.argmin(axis=1)
        min_start += (
            (min_angle[:, min_start : end + 1] <= max_angle[:, min_start : end + 1])
            .any(axis=0)
            .argmax()
        )
    return predecessors
