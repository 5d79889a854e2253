import random
from itertools import pairwise

from brewatlas.operators import graphs
from tests import brute_force
from tests.support import frame, collect_rows

LINK_SCHEMA = "a bigint, b bigint"


def make_mixed_graph() -> list[tuple[int, int]]:
    """Build a graph with a long path of shuffled ids, a star, random edges, duplicate edges and self-loops."""
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(-150, 50), 200)))
    edges += [(1000, 1001 + leaf) for leaf in range(150)]
    edges += [
        (rng.randrange(2000, 2120), rng.randrange(2000, 2120)) for _ in range(110)
    ]
    return edges + edges[:20] + [(5000, 5000)]


def test_components_are_labelled_by_smallest_id(spark, any_size):
    labels_df = graphs.connected_components(
        frame(spark, make_mixed_graph(), LINK_SCHEMA)
    )
    assert collect_rows(labels_df) == sorted(
        brute_force.components(make_mixed_graph()).items()
    )


def test_spanning_forest_preserves_components_and_is_acyclic(spark, any_size):
    edges = make_mixed_graph()
    edges_df = frame(
        spark,
        [(edge_id, *edge) for edge_id, edge in enumerate(edges)],
        f"link bigint, {LINK_SCHEMA}",
    )
    forest = [
        edges[edge_id] for (edge_id,) in collect_rows(graphs.spanning_forest(edges_df))
    ]
    labels = brute_force.components([(a, b) for a, b in edges if a != b])
    assert brute_force.components(forest) == labels
    assert len(forest) == len(labels) - len(set(labels.values()))


def test_traces_cycles_with_arbitrary_ids(spark, any_size):
    ids = iter(random.Random(4).sample(range(-5000, 5000), 300))
    cycles = [[next(ids) for _ in range(size)] for size in (1, 1, 2, 3, 16, 17, 260)]
    successor = {a: b for cycle in cycles for a, b in pairwise([*cycle, cycle[0]])}
    edges_df = frame(
        spark,
        [(a, b, 1, a) for a, b in successor.items()],
        "id long, next long, pos long, total long",
    )

    traced_df = graphs.trace_cycles(edges_df, len(successor), ["pos", "total"]).select(
        "cycle", "pos", "id", "total"
    )

    steps_by_cycle = brute_force.group_by_key(collect_rows(traced_df))
    assert sorted(map(len, steps_by_cycle.values())) == sorted(map(len, cycles))
    for start, steps in steps_by_cycle.items():
        current, total = start, 0
        for pos, step in enumerate(steps):
            assert step == (pos, current, total)
            current, total = successor[current], total + current
        assert current == start


def test_shortest_paths_have_no_depth_limit(spark):
    edges = [*pairwise(range(40)), (39, 20), (3, 9), (5, 5), (3, 9)]
    expected = [
        (a, b, depth)
        for a in range(40)
        for b, depth in brute_force.bfs_depths(edges, a).items()
        if a != b
    ]
    assert collect_rows(
        graphs.shortest_paths(frame(spark, edges, LINK_SCHEMA))
    ) == sorted(expected)


def test_single_source_shortest_depths(spark):
    edges = [(0, 1), (1, 2), (2, 0), (0, 2), (2, 3), (9, 0)]
    assert collect_rows(
        graphs.shortest_depths_from(frame(spark, edges, LINK_SCHEMA), 0)
    ) == [(1, 1), (2, 1), (3, 2)]
