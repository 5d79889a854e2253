"""Graph algorithms on edge lists (links) between bigint ids.

They share one approach: range-partition the links by id into blocks of bounded size, contract each block in its own
task, and repeat on the links between blocks. A component of any size is thus distributed across tasks, and the number
of passes depends on how many links cross blocks, not on path length. Ids with good locality need the fewest passes.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.workspace import save

BLOCK_ROWS = 2**18


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `id` in the links (a, b) with its `component`, the smallest id connected to it."""
    distinct_links = save(
        links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    block_labels = _apply_per_block(
        distinct_links.frame,
        distinct_links.rows,
        ["a", "b"],
        _label_block_components,
        "id bigint, component bigint",
    )
    if distinct_links.rows <= BLOCK_ROWS:
        return block_labels
    block_labels = save(block_labels).frame
    min_labels = save(block_labels.groupBy("id").agg(expr("min(component) AS a"))).frame
    merged_labels = connected_components(
        block_labels.join(min_labels, "id")
        .filter("a <> component")
        .selectExpr("a", "component AS b")
    )
    return min_labels.join(
        save(merged_labels.withColumnRenamed("id", "a")).for_join(), "a", "left"
    ).selectExpr("id", "nvl(component, a) AS component")


def spanning_forest(links: DataFrame) -> DataFrame:
    """Return the `link` ids of a spanning forest (a maximal acyclic subset) of the links (link, a, b)."""
    distinct_links = save(
        links.filter("a <> b")
        .groupBy(expr("least(a, b) AS a"), expr("greatest(a, b) AS b"))
        .agg(expr("min(link) AS link"))
    )
    if distinct_links.rows <= BLOCK_ROWS:
        return _apply_per_block(
            distinct_links.frame,
            distinct_links.rows,
            ["a", "b"],
            _block_spanning_forest,
            "link bigint",
        )
    # Link each id to its smallest lower-numbered neighbour. Ids decrease along these links, so they can't form a cycle.
    parent_links = save(
        distinct_links.frame.groupBy("b").agg(
            expr("min(a) AS a"), expr("min_by(link, a) AS link")
        )
    ).frame
    components = save(connected_components(parent_links)).frame
    contracted = distinct_links.frame
    for endpoint in ("a", "b"):
        contracted = contracted.join(
            components.withColumnRenamed("id", endpoint), endpoint, "left"
        )
        contracted = contracted.withColumn(
            endpoint, expr(f"nvl(component, {endpoint})")
        ).drop("component")
    return parent_links.select("link").union(spanning_forest(contracted))


def trace_cycles(
    links: DataFrame,
    rows: int,
    amounts: Sequence[str],
    _depth: int = 0,
    *,
    blocked: bool = False,
) -> DataFrame:
    """Trace the cycles formed by links from `id` to `next`. Every id must be the `next` of exactly one link.

    `rows` is the number of links. Adds `cycle`, the id chosen as the start of the row's cycle. Each bigint column in
    `amounts` is replaced by its exclusive prefix sum along the cycle, so a column of ones becomes the row's index in
    the cycle. Set `blocked` if the links come from `partition_into_blocks`, so the first pass reuses their partitions.
    """
    # Range partitioning by id can keep adjacent paths in separate blocks. Recursive passes pseudorandomly partition by
    # id or next instead, which co-locates about one in four paths with its successor.
    partition_key = f"if(xxhash64(id, {_depth}) < 0, id, next)" if _depth else "id"
    added_fields = [
        "cycle bigint",
        "leaves_block boolean",
        *(f"{name}_through bigint" for name in amounts),
    ]
    schema = ", ".join([links.schema.toNullable().toDDL(), *added_fields])
    traced = save(
        _apply_per_block(
            links,
            rows,
            None if blocked else [partition_key],
            partial(_trace_block, amounts=amounts),
            schema,
        ),
        pieces="count_if(leaves_block)",
    )
    if not traced.metrics["pieces"]:
        return traced.frame.selectExpr(*links.columns, "cycle")
    contracted_paths = traced.frame.filter("leaves_block").selectExpr(
        "cycle AS id", "next", *(f"{name}_through AS {name}" for name in amounts)
    )
    path_offsets = trace_cycles(
        contracted_paths, traced.metrics["pieces"], amounts, _depth + 1
    ).selectExpr(
        "id AS cycle",
        "cycle AS whole_cycle",
        *(f"{name} AS {name}_before" for name in amounts),
    )
    return traced.frame.join(save(path_offsets).for_join(), "cycle", "left").selectExpr(
        *(
            f"{name} + nvl({name}_before, 0) AS {name}" if name in amounts else name
            for name in links.columns
        ),
        "nvl(whole_cycle, cycle) AS cycle",
    )


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return every pair (a, b), a <> b, connected by directed links, with the shortest path length as `depth`.

    Each pass doubles the fully explored depth by extending the longest known paths with all known paths.
    """
    paths = save(
        links.filter("a <> b").selectExpr("a", "b", "1 AS depth").distinct(),
        deepest="max(depth)",
    )
    explored_depth = 1
    while paths.metrics["deepest"] == explored_depth:
        extended_paths = (
            paths.frame.filter(f"depth = {explored_depth}")
            .selectExpr("a", "b AS via")
            .join(paths.frame.withColumnRenamed("a", "via"), "via")
            .filter("a <> b")
            .selectExpr("a", "b", f"depth + {explored_depth}")
        )
        paths = save(
            paths.frame.union(extended_paths)
            .groupBy("a", "b")
            .agg(expr("min(depth) AS depth")),
            deepest="max(depth)",
        )
        explored_depth *= 2
    return paths.frame


def shortest_depths_from(links: DataFrame, source: int) -> DataFrame:
    """Search directed links (a, b) breadth-first from `source`, returning each other reachable `id` and its `depth`."""
    links = links.filter(f"b <> {source}")
    frontier = save(
        links.filter(f"a = {source}").selectExpr("b AS id", "1 AS depth").distinct()
    )
    visited = frontier.frame
    while frontier.rows:
        neighbours = links.join(frontier.for_join(), expr("a = id")).selectExpr(
            "b AS id", "depth + 1 AS depth"
        )
        frontier = save(neighbours.distinct().join(visited, "id", "left_anti"))
        visited = visited.union(frontier.frame)
    return visited


def partition_into_blocks(
    links: DataFrame, rows: int, partition_exprs: Sequence[str]
) -> DataFrame:
    """Range-partition `rows` links into blocks of about BLOCK_ROWS. Links with equal `partition_exprs` share a block."""
    # Callers treat the result of a single block as final, so it must be exactly one partition. No ordering is needed.
    if rows <= BLOCK_ROWS:
        return links.repartition(1)
    return links.repartitionByRange(
        ceil(rows / BLOCK_ROWS), *map(expr, partition_exprs)
    )


def _apply_per_block(
    links: DataFrame,
    rows: int,
    partition_exprs: Sequence[str] | None,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `work` to blocks of about BLOCK_ROWS links, or to the existing partitions if `partition_exprs` is None."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            yield from work(pa.Table.from_batches(block).combine_chunks()).to_batches()

    return (
        links
        if partition_exprs is None
        else partition_into_blocks(links, rows, partition_exprs)
    ).mapInArrow(process_partition, schema)


def _label_block_components(links: pa.Table) -> pa.Table:
    ids, roots, _ = _union_find(links)
    return pa.table({"id": ids, "component": ids[roots]})


def _block_spanning_forest(links: pa.Table) -> pa.Table:
    """Return the block's spanning forest. Links are sorted first so that task retries are deterministic."""
    links = links.sort_by("link")
    return links.select(["link"]).filter(_union_find(links)[2])


def _union_find(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a vectorized union-find. Return the block's ids, their root indices and a mask of links that merged trees."""
    ids, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    is_tree_link = np.zeros(len(links), dtype=bool)
    while (unmerged := np.flatnonzero(roots[endpoints[0]] != roots[endpoints[1]])).size:
        low, high = np.sort(roots[endpoints[:, unmerged]], axis=0)
        sort_order = np.argsort(low, kind="stable")
        selected = sort_order[np.unique(high[sort_order], return_index=True)[1]]
        roots[high[selected]] = low[selected]
        is_tree_link[unmerged[selected]] = True
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return ids, roots, is_tree_link


def _trace_block(links: pa.Table, amounts: Sequence[str]) -> pa.Table:
    """Chain the block's links into paths and cycles by pointer jumping, with prefix sums of `amounts` along each."""
    links = links.sort_by("id")
    ids = links["id"].to_numpy()
    next_ids = links["next"].to_numpy()
    row_idx = np.arange(len(ids))
    next_idx = np.searchsorted(ids, next_ids).clip(max=len(ids) - 1)
    next_in_block = ids[next_idx] == next_ids
    prev_idx = row_idx.copy()
    prev_idx[next_idx[next_in_block]] = row_idx[next_in_block]

    # Break each cycle at its smallest row. Path starts are marked -1 so that open paths are left intact.
    min_idx = np.where(prev_idx == row_idx, -1, row_idx)
    jump_idx = prev_idx
    while (min_idx[jump_idx] < min_idx).any():
        min_idx = np.minimum(min_idx, min_idx[jump_idx])
        jump_idx = jump_idx[jump_idx]
    prev_idx = np.where(min_idx == row_idx, row_idx, prev_idx)

    values = np.stack([links[name].to_numpy() for name in amounts])
    prefix_sums = np.where(prev_idx == row_idx, 0, values[:, prev_idx])
    while (prev_idx != prev_idx[prev_idx]).any():
        prefix_sums, prev_idx = (
            prefix_sums + prefix_sums[:, prev_idx],
            prev_idx[prev_idx],
        )

    columns = dict(zip(links.column_names, links.columns)) | dict(
        zip(amounts, prefix_sums)
    )
    inclusive_sums = {
        f"{name}_through": total for name, total in zip(amounts, prefix_sums + values)
    }
    return pa.table(
        columns
        | {"cycle": ids[prev_idx], "leaves_block": ~next_in_block}
        | inclusive_sums
    )
