"""Connected components and PageRank, implemented as iterative joins over an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from staytrace.runtime import materialize
from staytrace.scale.joins import lookup, union_by_name

STEPS_PER_SWEEP = 6
EXTRAPOLATION_SWEEPS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable over the undirected edges ``a``-``b``.

    The smallest node of each component is omitted. This is the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the
    number of edges never grows, and long chains need only a polylogarithmic number of iterations.
    """
    links = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    links = materialize(links.filter(col("node") != col("other")).distinct())
    while not _is_forest_of_stars(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links.withColumnRenamed("other", "component")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour. Edges point from larger to smaller nodes."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "other")
    joined = lookup(edges, min_neighbours, ["other"], "left")
    return joined.select(
        "node", coalesce("smallest", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    joined = lookup(edges, _smallest_neighbours(edges), ["node"])
    return joined.select(
        source.alias("node"), col("smallest").alias("other")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf (a single outgoing edge) or a root (only incoming edges)."""
    endpoints = union_by_name(
        edges.select("node", lit(1).alias("down")),
        edges.select(col("other").alias("node")),
    )
    degrees = endpoints.groupBy("node").agg(
        count("down").alias("down"), count("*").alias("links")
    )
    return degrees.filter((col("down") > 0) & (col("links") > 1)).isEmpty()


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and positive ``weight``.

    Scores sum to 1, with an L1 error of at most ``tolerance``. Teleportation is uniform, including from
    dangling nodes. The scores are therefore proportional to the solution of ``x = 1 + damping * P'x``, which
    needs no global sum between steps, so a sweep of several steps runs as one job. Each sweep starts
    from the linear combination of earlier sweeps that minimizes the residual (Anderson acceleration).
    """
    transitions = materialize(_transition_probabilities(nodes, edges, damping))
    # A sweep contracts the error by at least this factor, so its residual bounds the remaining error.
    contraction = damping**STEPS_PER_SWEEP
    state, history_size, prev_residual = (
        nodes.select("node", lit(1.0).alias("start")),
        0,
        np.inf,
    )
    while True:
        history_size = min(history_size + 1, EXTRAPOLATION_SWEEPS)
        state = materialize(_run_sweep(state, transitions, history_size))
        sweeps = [col(f"sweep_{age}") for age in range(history_size)]
        dot_products = array(
            *(F.sum(a.change * b.change) for a in sweeps for b in sweeps)
        )
        total, residual, gram = state.agg(
            F.sum(sweeps[0].mass), F.sum(F.abs(sweeps[0].change)), dot_products
        ).first()
        if (
            total is None
            or 2 * residual * contraction / (1 - contraction) <= tolerance * total
        ):
            return state.select(
                "node", (sweeps[0].mass / (total or 1.0)).alias("score")
            )
        if residual > contraction * prev_residual:
            # Extrapolation converged slower than plain iteration guarantees, so restart from the latest sweep.
            history_size, gram = 1, gram[:1]
        weights = _extrapolation_weights(np.reshape(gram, (history_size, history_size)))
        state = state.withColumn(
            "start", sum(weight * sweep.mass for weight, sweep in zip(weights, sweeps))
        )
        prev_residual = residual


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability (``share``) from each ``node`` to each ``target``."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probs = lookup(edges, totals, ["source"]).select(
        "source", "target", damping * col("weight") / col("leaving")
    )
    # Zero-weight self-loops keep every node in the table.
    return probs.toDF("node", "target", "share").union(
        nodes.select("node", "node", lit(0.0))
    )


def _run_sweep(
    state: DataFrame, transitions: DataFrame, history_size: int
) -> DataFrame:
    """Iterate from the masses in ``start``, storing the result as ``sweep_0`` and shifting earlier sweeps up by one."""
    updated_mass = (1 + F.sum(col("share") * col("mass"))).alias("mass")
    masses = state.select("node", col("start").alias("mass"))
    for _ in range(STEPS_PER_SWEEP):
        masses = (
            lookup(transitions, masses, ["node"])
            .groupBy(col("target").alias("node"))
            .agg(updated_mass)
        )
    latest_sweep = struct("mass", (col("mass") - col("start")).alias("change")).alias(
        "sweep_0"
    )
    prev_sweeps = [
        col(f"sweep_{age - 1}").alias(f"sweep_{age}") for age in range(1, history_size)
    ]
    return state.join(masses, "node").select("node", latest_sweep, *prev_sweeps)


def _extrapolation_weights(gram: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and give the minimum-norm combination of the vectors with this Gram matrix."""
    norms = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-12 * np.eye(len(gram)), 1 / norms
        )
        / norms
    )
    return (weights / weights.sum()).tolist()
