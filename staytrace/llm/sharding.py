"""Sharding by balanced label propagation (based on Ugander and Backstrom, 2013), using only DataFrame operations.

Connected nodes are initially assigned to random shards of equal size. In each pass, a node proposes a move to the
shard that holds most of its neighbours, and as many moves are accepted as the shard size limits allow. Isolated
nodes are assigned last to even out the remaining imbalance.

Nodes and proposed moves are processed in hash buckets (the ``lot`` column), whose count depends only on the number of
shards. Only per-bucket totals are collected, so the size limits hold exactly without a single-partition sort.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from staytrace.llm.steps import columns_except, store
from staytrace.scale.joins import lookup
from staytrace.scale.ranks import with_rank

TOLERANCE = 0.01
MAX_PASSES = 20
MAX_SHARDS = 1024

_BUCKETS_PER_SHARD = 256
_MOVE_BUCKETS = 1 << 15
# Stop after two consecutive passes that each reduce the edge cut by less than this fraction of all edges.
_IDLE_SHARE = 0.005


def shard_by_group(
    df: DataFrame,
    group_col: str,
    num_shards: int,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``df`` (``doc_id``, ``size``), co-locating rows with the same ``group_col`` value.

    Each group forms a star graph around its first row and is split only as far as the size limits require. Slots
    are numbered from 0 within each shard, ordered by id. Rows with a null group have no edges, and a null size counts
    as 0. Duplicate rows and null ids each get a slot, a row larger than a shard is not split, and empty input returns
    an empty result. Existing ``shard`` and ``slot`` columns are replaced; others pass through, so drop long texts first.
    """
    row_struct = struct(*columns_except(df, "shard", "slot")).alias("row")
    tie_break = monotonically_increasing_id().alias("tie_break")
    keyed_df = store(
        df.select(
            row_struct, "doc_id", col(group_col).alias("group"), "size", tie_break
        )
    ).rows
    # Using ranks as node ids makes the shard assignment independent of the input partitioning.
    nodes = store(
        with_rank(
            keyed_df, [], ["doc_id", "group", "size", "tie_break"]
        ).withColumnRenamed("rank", "node")
    )
    hubs = nodes.rows.groupBy("group").agg(
        F.min("node").alias("b"), count("*").alias("members")
    )
    edges = lookup(nodes.rows, hubs.filter(col("members") > 1), ["group"]).select(
        col("node").alias("a"), "b"
    )
    assignments = propagate_shards(
        nodes.rows.select("node", "size"), edges, num_shards, tolerance, max_passes
    )
    ranked_df = with_rank(
        store(nodes.rows.join(assignments, "node").select("row", "node", "shard")).rows,
        ["shard"],
        ["node"],
    )
    return ranked_df.select("row.*", "shard", (col("rank") - 1).alias("slot"))


def propagate_shards(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Partition ``nodes`` (unique ``node``, ``size``) into shards while cutting few ``edges`` (``a``, ``b``).

    Returns ``node`` and ``shard``. No move takes a shard more than ``tolerance`` above the mean size, and every pass
    that moves a node reduces the edge cut. Duplicate edges count once; self-loops and edges to unknown nodes are ignored.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    both_directions = inline(
        array(
            *(
                struct(col(src).alias("node"), col(dst).alias("other"))
                for src, dst in ("ab", "ba")
            )
        )
    )
    adjacency = store(
        edges.filter(col("a") != col("b")).select(both_directions).distinct()
    )
    degrees = adjacency.rows.groupBy("node").agg(count("*").alias("degree"))
    node_sizes = nodes.select(
        "node", coalesce(col("size").cast("long"), lit(0)).alias("size")
    )
    is_isolated = col("degree").isNull()
    graph = store(
        node_sizes.join(degrees, "node", "left"),
        all=F.sum("size"),
        loose=F.sum(when(is_isolated, col("size"))),
    )
    mean_load = (graph.totals["all"] or 0) / num_shards
    load_limits = (
        mean_load * (1 - tolerance) - (graph.totals["loose"] or 0),
        mean_load * (1 + tolerance),
    )

    loads = [0] * num_shards
    assignments = store(_assign_shards_greedily(graph.rows.filter(~is_isolated), loads))
    stalled_passes = 0
    for pass_index in range(max_passes):
        moves = store(
            _propose_moves(
                assignments.for_join(), adjacency.rows, num_shards, pass_index
            )
        )
        if not moves.count:
            break
        sum_exprs = F.sum("size").alias("size"), F.sum("gain").alias("gain")
        buckets = moves.rows.groupBy("lot", "shard", "target").agg(*sum_exprs).collect()
        accepted_ids = _select_balanced_moves(buckets, loads, *load_limits)
        is_accepted = (
            _lookup_constant(
                [
                    int(bucket_id in accepted_ids)
                    for bucket_id in range(max(accepted_ids, default=0) + 1)
                ],
                col("lot"),
            )
            == 1
        )
        with_targets_df = assignments.rows.join(
            moves.for_join().filter(is_accepted).select("node", "target"),
            "node",
            "left",
        )
        assignments = store(
            with_targets_df.withColumn("shard", coalesce("target", "shard")).drop(
                "target"
            )
        )
        cut_reduction = sum(
            bucket.gain for bucket in buckets if bucket.lot in accepted_ids
        )
        stalled_passes = (
            stalled_passes + 1
            if cut_reduction < _IDLE_SHARE * adjacency.count / 2
            else 0
        )
        if stalled_passes == 2:
            break
    return assignments.rows.unionByName(
        _assign_shards_greedily(graph.rows.filter(is_isolated), loads)
    ).select("node", "shard")


def _lookup_constant(values: Sequence[int], index: Column) -> Column:
    """Index into a constant list. Passing it to Spark as one string is much faster than one literal per value."""
    return get(
        split(lit(",".join(map(str, values))), ",").cast("array<int>"),
        index.cast("int"),
    )


def _assign_shards_greedily(nodes: DataFrame, loads: list[int]) -> DataFrame:
    """Add ``shard`` by assigning hash buckets, largest first, to the least-loaded shard. Updates ``loads`` in place."""
    shard_by_bucket = [0] * (_BUCKETS_PER_SHARD * len(loads))
    bucket = pmod(xxhash64("node"), lit(len(shard_by_bucket)))
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for bucket_id, size in sorted(
        nodes.groupBy(bucket).agg(F.sum("size")).collect(),
        key=lambda row: (-row[1], row[0]),
    ):
        shard_by_bucket[bucket_id] = shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
    return nodes.withColumn("shard", _lookup_constant(shard_by_bucket, bucket))


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, num_shards: int, pass_index: int
) -> DataFrame:
    """Propose node moves that reduce the edge cut by at least ``gain``, regardless of which other moves are accepted."""
    neighbours = lookup(
        edges,
        assignments.select(col("node").alias("other"), col("shard").alias("target")),
        ["other"],
    )
    neighbour_counts = lookup(
        neighbours.groupBy("node", "target").count(), assignments, ["node"]
    )
    is_current_shard = col("target") == col("shard")
    tie_break = pmod(
        F.hash("node", lit(pass_index)) % num_shards + col("target"), num_shards
    )
    target_score = when(~is_current_shard, col("count") * num_shards + tie_break)
    gain = F.max(when(~is_current_shard, col("count"))) - F.sum(
        when(is_current_shard, col("count")).otherwise(0)
    )
    best_moves = neighbour_counts.groupBy(*assignments.columns).agg(
        max_by("target", target_score).alias("target"), gain.alias("gain")
    )
    # Neighbours that move simultaneously could swap shards. Priority goes to the lower-degree node, or to the
    # higher-degree node on alternate passes, and each node's gain excludes what higher-priority moves could cost it.
    priority = struct(
        (col("degree") * (-1) ** pass_index).alias("links"),
        xxhash64("node", lit(pass_index)).alias("draw"),
    )
    proposals = store(best_moves.filter(col("gain") > 0).withColumn("turn", priority))
    neighbour_proposals = proposals.for_join().select(
        col("node").alias("other"), struct("shard", "target", "turn").alias("their")
    )
    conflicts = lookup(
        lookup(edges, proposals.for_join(), ["node"]), neighbour_proposals, ["other"]
    )
    conflicts = conflicts.filter(col("their.turn") < col("turn"))
    penalty = count_if(col("their.shard") == col("target")) + count_if(
        col("their.target") == col("shard")
    )
    with_penalties_df = proposals.rows.join(
        conflicts.groupBy("node").agg(penalty.alias("lost")), "node", "left"
    )
    buckets_per_pair = max(_MOVE_BUCKETS // num_shards**2, 1)
    bucket = (col("shard") * num_shards + col("target")) * buckets_per_pair + pmod(
        "turn.draw", lit(buckets_per_pair)
    )
    gain = col("gain") - coalesce("lost", lit(0))
    return with_penalties_df.filter(gain > 0).select(
        "node", "size", "shard", "target", gain.alias("gain"), bucket.alias("lot")
    )


def _select_balanced_moves(
    buckets: Sequence[Row], loads: list[int], min_load: float, max_load: float
) -> set[int]:
    """Return the ids of the buckets whose moves are accepted. Updates ``loads`` in place.

    All buckets start out accepted, so that moves in opposite directions offset each other. While a shard is
    further outside its load limits than before, the contributing bucket with the lowest gain per byte is rejected.
    """
    limits = [(min(min_load, load), max(max_load, load)) for load in loads]
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    for bucket in sorted(
        buckets, key=lambda bucket: (bucket.size / bucket.gain, bucket.lot)
    ):
        incoming[bucket.target].append(bucket)
        outgoing[bucket.shard].append(bucket)
        loads[bucket.target] += bucket.size
        loads[bucket.shard] -= bucket.size
    accepted_ids = {bucket.lot for bucket in buckets}
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        lower_bound, upper_bound = limits[shard]
        while not lower_bound <= loads[shard] <= upper_bound:
            bucket = (incoming if loads[shard] > upper_bound else outgoing)[shard].pop()
            if bucket.lot in accepted_ids:
                accepted_ids.remove(bucket.lot)
                loads[bucket.target] -= bucket.size
                loads[bucket.shard] += bucket.size
                pending_shards += [bucket.shard, bucket.target]
    return accepted_ids
