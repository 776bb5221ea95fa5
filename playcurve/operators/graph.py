"""Compute connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcurve.operators.balance import lookup_join


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each non-isolated ``vertex`` to a ``target`` at most two hops away.

    Each vertex selects its lowest-hash neighbour. The target is that neighbour or the neighbour's
    own selection, whichever has the lower hash. A star collapses in one iteration, and a path
    shrinks by about half.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)")
    min_neighbour = F.expr(
        f"min(struct(xxhash64(neighbour, {seed}) AS hash, neighbour)).neighbour AS pick"
    )
    one_hop = directed_edges.groupBy("vertex").agg(min_neighbour)
    two_hops = lookup_join(
        one_hop, one_hop.toDF("pick", "next_pick"), ["pick"], "vertex"
    )
    has_lower_hash_sql = (
        f"(xxhash64(pick, {seed}), pick) < (xxhash64(next_pick, {seed}), next_pick)"
    )
    return two_hops.selectExpr(
        "vertex", f"if({has_lower_hash_sql}, pick, next_pick) AS target"
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, dropping self-loops and duplicate edges."""
    remapped = lookup_join(edges, targets.toDF("a", "x"), ["a"], salt_by="b")
    remapped = lookup_join(remapped, targets.toDF("b", "y"), ["b"], salt_by="a")
    return (
        remapped.filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def connected_components(
    edges: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label each non-isolated ``vertex`` in the edges ``(a, b)`` with its ``component``.

    The label is one of the component's vertices. Each iteration merges neighbours into a smaller
    graph, so iterations get progressively cheaper and their number is logarithmic in the size of
    the largest component. ``edges`` should be distinct and cheap to read. ``save`` must write a
    DataFrame to shared storage and read it back to truncate the lineage.
    """
    edges = edges.select("a", "b").filter("a <> b")
    merge_history = []
    while not edges.isEmpty():
        merge_history.append(save(_find_merge_targets(edges, seed=len(merge_history))))
        edges = save(_contract_edges(edges, merge_history[-1]))

    labels = merge_history.pop() if merge_history else edges
    for targets in reversed(merge_history):
        propagated = lookup_join(
            targets, labels.toDF("target", "final"), ["target"], "vertex", "left"
        )
        labels = save(
            propagated.selectExpr("vertex", "coalesce(final, target) AS target")
        )
    return labels.toDF("vertex", "component")
