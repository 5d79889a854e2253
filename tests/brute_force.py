"""Brute-force reference implementations of the operators in plain Python. An edge is (x1, y1, x2, y2)."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

EARTH_RADIUS_M = 6371007.18


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def contains(edges, x, y) -> bool:
    crossings = sum(
        y1 + Fraction(y2 - y1, x2 - x1) * (Fraction(x) - x1) < y
        for x1, y1, x2, y2 in edges
        if (x1 <= x) != (x2 <= x)
    )
    return crossings % 2 == 1


def distance_to_edge(edge, x, y) -> float:
    x1, y1, x2, y2 = edge
    length_sq = (x2 - x1) ** 2 + (y2 - y1) ** 2
    t = (
        min(1, max(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length_sq))
        if length_sq
        else 0
    )
    return math.hypot(x1 - x + t * (x2 - x1), y1 - y + t * (y2 - y1))


def bfs_depths(links, source) -> dict:
    adjacency = group_by_key(links)
    depths, queue = {source: 0}, [source]
    for vertex in queue:
        for (neighbour,) in adjacency[vertex]:
            if neighbour not in depths:
                depths[neighbour] = depths[vertex] + 1
                queue.append(neighbour)
    return depths


def components(links) -> dict:
    undirected_links = [*links, *((b, a) for a, b in links)]
    labels = {}
    for vertex in sorted({a for a, _ in undirected_links}):
        if vertex not in labels:
            labels |= dict.fromkeys(bfs_depths(undirected_links, vertex), vertex)
    return labels


def find_dangles_and_bridges(edges) -> dict:
    """Iteratively prune dangling edges, then find bridges by removing each remaining edge in turn."""
    core = set(edges)
    while True:
        degrees = Counter(vertex for edge in core for vertex in (edge[:2], edge[2:]))
        leaf_edges = {
            edge for edge in core if 1 in (degrees[edge[:2]], degrees[edge[2:]])
        }
        if not leaf_edges:
            break
        core -= leaf_edges
    edge_types = dict.fromkeys(set(edges) - core, "dangle")
    if any(degree % 2 for degree in degrees.values()):
        for edge in core:
            labels = components([(other[:2], other[2:]) for other in core - {edge}])
            if labels[edge[:2]] != labels[edge[2:]]:
                edge_types[edge] = "bridge"
    return edge_types


def stitch_rings(edges) -> list[tuple]:
    """Return (ring_no, pos, x, y) rows, or an empty list unless every vertex has degree 2."""
    neighbours = defaultdict(list)
    for x1, y1, x2, y2 in edges:
        neighbours[y1, x1].append((y2, x2))
        neighbours[y2, x2].append((y1, x1))
    if any(len(adjacent) != 2 for adjacent in neighbours.values()):
        return []
    rings, unvisited = [], set(neighbours)
    while unvisited:
        ring = [min(unvisited), min(neighbours[min(unvisited)])]
        while (
            next_point := next(
                point for point in neighbours[ring[-1]] if point != ring[-2]
            )
        ) != ring[0]:
            ring.append(next_point)
        if (
            sum(
                x1 * y2 - x2 * y1
                for (y1, x1), (y2, x2) in zip(ring, ring[1:] + ring[:1])
            )
            < 0
        ):
            ring[1:] = ring[:0:-1]
        rings.append(ring)
        unvisited -= set(ring)
    return [
        (ring_no, pos, x, y)
        for ring_no, ring in enumerate(rings, 1)
        for pos, (y, x) in enumerate(ring)
    ]


def min_vertex_count(points, tolerance) -> int:
    def is_within_tolerance(start, end):
        return all(
            distance_to_edge(points[start] + points[end], *point) <= tolerance
            for point in points[start + 1 : end]
        )

    min_counts = [1]
    for end in range(1, len(points)):
        min_counts.append(
            1
            + min(
                min_counts[start]
                for start in range(end)
                if is_within_tolerance(start, end)
            )
        )
    return min_counts[-1]


def build_count_log(checkins, window_ms) -> list[tuple]:
    """Return (city_id, at_ms, delta, count) rows for (city_id, at_ms) check-ins, ordered by city and time."""
    counts, log = Counter(), []
    changes = [(city, at_ms, 1) for city, at_ms in checkins] + [
        (city, at_ms + window_ms, -1) for city, at_ms in checkins
    ]
    for city, at_ms, delta in sorted(changes):
        counts[city] += delta
        log.append((city, at_ms, delta, counts[city]))
    return log


def hex_side_length(resolution) -> float:
    return math.sqrt(
        2
        * (4 * math.pi * EARTH_RADIUS_M**2 / (2 + 120 * 7**resolution))
        / (3 * math.sqrt(3))
    )


def project(x, y) -> tuple[float, float]:
    return EARTH_RADIUS_M * math.radians(x / 1e7), EARTH_RADIUS_M * math.sin(
        math.radians(y / 1e7)
    )


def unproject(east, north) -> tuple[float, float]:
    return (
        math.degrees(east / EARTH_RADIUS_M) * 1e7,
        math.degrees(math.asin(max(-1, min(1, north / EARTH_RADIUS_M)))) * 1e7,
    )


def find_nearby_cells(x, y, resolution, reach=1) -> dict[int, tuple[float, float]]:
    """Return the projected centres of the cells near a position, keyed by cell id."""
    side, (east, north) = hex_side_length(resolution), project(x, y)
    cells = {}
    for r in range(
        round(north / 1.5 / side) - reach, round(north / 1.5 / side) + reach + 1
    ):
        centre_q = round(east / math.sqrt(3) / side - r / 2)
        for q in range(centre_q - reach, centre_q + reach + 1):
            cell_id = resolution * 2**58 + (q + 2**28) * 2**29 + r + 2**28
            cells[cell_id] = (math.sqrt(3) * side * (q + r / 2), 1.5 * side * r)
    return cells


def find_nearest_cell(x, y, resolution) -> tuple[int, tuple[float, float]]:
    """Return the cell with the nearest centre, breaking ties in favour of the easternmost."""
    cells = find_nearby_cells(x, y, resolution).items()
    return min(cells, key=lambda cell: (math.dist(cell[1], project(x, y)), -cell[1][0]))
