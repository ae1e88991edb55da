"""Union-find over an edge list, implemented with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from staytrace.llm.steps import MaterializedTable, store
from staytrace.scale.joins import lookup


def find_roots(edges: DataFrame) -> MaterializedTable:
    """Map each ``node`` of the ``a``-``b`` edges to its ``root``, the smallest node in its connected component.

    Roots themselves are omitted. Each iteration performs all unions at once by attaching every root to its
    smallest adjacent root, then compresses paths by pointer jumping. Every two iterations at least halve the
    number of roots that still have edges.
    """
    pending = store(_normalize_edges(edges))
    forest = pending.rows.limit(0).toDF("node", "root")
    while pending.count:
        roots = _compress_paths(
            pending.rows.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        forest = replace_with_roots(forest, "root", roots).union(
            roots.rows.select("node", "root")
        )
        pending = store(
            _normalize_edges(
                replace_with_roots(
                    replace_with_roots(pending.rows, "a", roots), "b", roots
                )
            )
        )
    return store(forest)


def replace_with_roots(
    df: DataFrame, column: str, forest: MaterializedTable
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    joined = lookup(
        df,
        forest.for_join().select("node", "root").toDF(column, "_root"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _compress_paths(initial_parents: DataFrame) -> MaterializedTable:
    """Replace each node's parent with its grandparent until every node points to a root."""
    parents = store(initial_parents)
    while True:
        grandparents = parents.for_join().select("node", "root").toDF("root", "above")
        joined = lookup(
            parents.rows.select("node", "root"), grandparents, ["root"], "left"
        )
        parents = store(
            joined.withColumn("root", coalesce("above", "root")), jumps=count("above")
        )
        if not parents.totals["jumps"]:
            return parents
