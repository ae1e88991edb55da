"""Exact top-k item co-occurrence over baskets of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    greatest,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from staytrace.runtime import materialize
from staytrace.scale.joins import lookup, union_by_name, with_group_totals
from staytrace.scale.ranks import top_per_group
from staytrace.scale.similarity import set_digest

SMALL_BASKET_THRESHOLD = 48
ITEMS_PER_BLOCK = 1024
BLOCK_MEMBERSHIPS = 2**20
TILE_MEMBERSHIPS = 2**22


def top_cooccurring_items(
    members: DataFrame,
    count: int,
    small_basket_threshold: int = SMALL_BASKET_THRESHOLD,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the ``count`` items that share the most baskets with each ``item``.

    ``members`` has distinct rows of ``basket``, ``item`` and the basket's ``area``. The area is only a
    partitioning hint that co-locates items likely to share baskets. The result has ``item``, ``place``,
    ``companion``, ``shared`` and ``overlap``, the Jaccard index of the two items' baskets.
    Ties are broken by descending overlap, then ascending companion.

    Small baskets are exploded into pairs, producing a bounded number of rows per member. Large baskets
    use tiled matrix multiplication instead, and each tile emits at most ``count`` rows per item.
    """
    members = materialize(
        with_group_totals(members, ["basket"], basket_size=F.count("*"))
    )
    item_counts = members.groupBy("item").agg(F.count("*").alias("baskets"))
    is_small = col("basket_size") <= small_basket_threshold

    pairs = _small_basket_pairs(members.where(is_small & (col("basket_size") > 1)))
    if not (large := members.where(~is_small)).isEmpty():
        pairs = materialize(pairs)
        redundant_items = materialize(
            _find_redundant_items(large, pairs, item_counts, count)
        )
        pruned_members = lookup(large, redundant_items, ["item"], "left_anti")
        assignments = materialize(
            _assign_blocks(pruned_members, item_counts, items_per_block)
        )
        top_pairs = materialize(
            _rank_pairs(
                _top_pairs_per_tile(large, pairs, assignments, count),
                item_counts,
                count,
            )
        )
        copied_pairs = lookup(
            redundant_items,
            top_pairs.withColumnRenamed("item", "stand_in"),
            ["stand_in"],
        )
        # Pairs omitted by the tiles may be undercounted here, but ``count`` other pairs already outrank them.
        pairs = (
            union_by_name(pairs, top_pairs, copied_pairs)
            .groupBy("item", "companion")
            .agg(F.max("shared").alias("shared"))
        )

    jaccard = col("shared") / (
        col("baskets") + col("companion_baskets") - col("shared")
    )
    ranked = _rank_pairs(pairs, item_counts, count).join(item_counts, "item")
    return ranked.select(
        "item", "place", "companion", "shared", jaccard.alias("overlap")
    )


def _rank_pairs(pairs: DataFrame, item_counts: DataFrame, count: int) -> DataFrame:
    """Return the top pairs per item. For equal shared counts, the rarer companion has the higher Jaccard index."""
    pairs = lookup(
        pairs, item_counts.toDF("companion", "companion_baskets"), ["companion"]
    )
    return top_per_group(
        pairs, ["item"], [desc("shared"), "companion_baskets", "companion"], count
    )


def _small_basket_pairs(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .select(explode("items").alias("item"), "items")
        .select("item", explode("items").alias("companion"))
        .where(col("item") != col("companion"))
        .groupBy("item", "companion")
        .agg(F.count("*").alias("shared"))
    )


def _find_redundant_items(
    large: DataFrame, small_pairs: DataFrame, item_counts: DataFrame, count: int
) -> DataFrame:
    """Find items that can skip tiling and reuse the companions of a representative item (``stand_in``).

    Items that belong to the same large baskets, and co-occur with no large-basket item elsewhere, are
    equivalent apart from tie-breaking. Keeping ``count + 1`` of them is enough, regardless of basket size.
    """
    pairs_with_large_items = lookup(
        small_pairs,
        large.select(col("item").alias("companion")).distinct(),
        ["companion"],
    )
    signatures = (
        large.groupBy("item")
        .agg(set_digest("basket").alias("kind"))
        .join(item_counts, "item")
    )
    signatures = materialize(
        signatures.join(
            pairs_with_large_items.select("item").distinct(), "item", "left_anti"
        )
    )
    cutoff_items = top_per_group(
        signatures, ["kind"], ["baskets", "item"], count + 1
    ).where(col("place") > count)
    representatives = cutoff_items.select(
        "kind", struct("baskets", "item").alias("last")
    )
    redundant_items = lookup(signatures, representatives, ["kind"]).where(
        struct("baskets", "item") > col("last")
    )
    return redundant_items.select("item", col("last.item").alias("stand_in"))


def _assign_blocks(
    large: DataFrame, item_counts: DataFrame, items_per_block: int
) -> DataFrame:
    """Assign each item a ``block`` in its most frequent area and an index (``slot``) within that block.

    Lower slots rank first in ties. ``load`` is the block's total number of basket memberships.
    """
    primary_areas = (
        large.groupBy("item", "area")
        .count()
        .groupBy("item")
        .agg(
            F.max(struct("count", "area")).area.alias("area"),
            F.sum("count").alias("memberships"),
        )
    )
    num_blocks = ceil(
        greatest(
            F.count("*") / items_per_block, F.sum("memberships") / BLOCK_MEMBERSHIPS
        )
    )
    block_id = concat_ws("/", "area", pmod(xxhash64("item"), "blocks"))
    slot = row_number().over(Window.partitionBy("block").orderBy("baskets", "item")) - 1
    assignments = (
        with_group_totals(primary_areas, ["area"], blocks=num_blocks)
        .withColumn("block", block_id)
        .join(item_counts, "item")
    )
    block_load = F.sum("memberships").over(Window.partitionBy("block"))
    return assignments.select(
        "item", "block", slot.alias("slot"), block_load.alias("load")
    )


def _top_pairs_per_tile(
    large: DataFrame, small_pairs: DataFrame, assignments: DataFrame, count: int
) -> DataFrame:
    """Return each item's top companions and their total counts per tile (a pair of blocks sharing a large basket).

    Tiles with hot items are salted by basket across tasks, and their partial counts are summed before ranking.
    """

    def count_cooccurrences(
        baskets: pd.DataFrame, num_rows: int = 0, num_cols: int = 0
    ) -> np.ndarray:
        def build_incidence_matrix(slots: pd.Series, size: int) -> np.ndarray:
            matrix = np.zeros((len(slots), size), np.float32)
            matrix[
                np.repeat(np.arange(len(slots)), slots.map(len)),
                np.concatenate(slots.to_list()),
            ] = 1
            return matrix

        num_rows = np.concatenate([[num_rows - 1], *baskets.slots]).max() + 1
        num_cols = np.concatenate([[num_cols - 1], *baskets.their_slots]).max() + 1
        counts = np.zeros((num_rows, num_cols), np.int64)
        for _, chunk in baskets.groupby(np.arange(len(baskets)) // 4096):
            counts += (
                build_incidence_matrix(chunk.slots, num_rows).T
                @ build_incidence_matrix(chunk.their_slots, num_cols)
            ).astype(np.int64)
        return counts

    def compute_partial_counts(
        key: tuple[str, str, int], baskets: pd.DataFrame
    ) -> pd.DataFrame:
        counts = count_cooccurrences(baskets)
        rows, columns = np.nonzero(counts)
        pairs = pd.DataFrame(
            {"slot": rows, "their_slot": columns, "shared": counts[rows, columns]}
        )
        return pairs.assign(block=key[0], their_block=key[1])

    def select_top_pairs(
        key: tuple[str, str], baskets: pd.DataFrame, pairs: pd.DataFrame
    ) -> pd.DataFrame:
        counts = count_cooccurrences(
            baskets,
            max(pairs.slot, default=0) + 1,
            max(pairs.their_slot, default=0) + 1,
        )
        counts[pairs.slot, pairs.their_slot] += pairs.shared
        num_rows, num_cols = counts.shape
        if key[0] == key[1]:
            np.fill_diagonal(counts, 0)
        k = min(count, num_cols)
        columns = np.argpartition(
            np.arange(num_cols) - counts * num_cols, k - 1, axis=1
        )[:, :k].ravel()
        rows = np.repeat(np.arange(num_rows), k)
        top_k = pd.DataFrame(
            {"slot": rows, "their_slot": columns, "shared": counts[rows, columns]}
        )
        return top_k[top_k.shared > 0].assign(block=key[0], their_block=key[1])

    tile_keys = ["block", "their_block"]
    cell_keys = ["slot", "their_slot"]
    schema = "slot int, their_slot int, shared bigint, block string, their_block string"
    assigned_members = lookup(large, assignments, ["item"])
    basket_blocks = assigned_members.groupBy("basket", "block", "load").agg(
        collect_list("slot").alias("slots")
    )
    tiles = lookup(
        basket_blocks,
        basket_blocks.toDF("basket", "their_block", "their_load", "their_slots"),
        ["basket"],
    )
    num_salts = ceil((col("load") + col("their_load")) / TILE_MEMBERSHIPS)
    has_skewed_tiles = not assignments.where(
        2 * col("load") > TILE_MEMBERSHIPS
    ).isEmpty()

    assignments, companion_assignments = assignments.drop("load"), assignments.drop(
        "load"
    ).toDF("companion", "their_block", "their_slot")
    pair_counts = lookup(
        lookup(small_pairs, assignments, ["item"]), companion_assignments, ["companion"]
    ).drop("item", "companion")
    if has_skewed_tiles:
        salted_tiles = (
            tiles.where(num_salts > 1)
            .withColumn("part", pmod(xxhash64("basket"), num_salts))
            .drop("basket")
        )
        partial_counts = salted_tiles.groupBy(*tile_keys, "part").applyInPandas(
            compute_partial_counts, schema
        )
        pair_counts = (
            union_by_name(pair_counts, partial_counts)
            .groupBy(*tile_keys, *cell_keys)
            .agg(F.sum("shared").alias("shared"))
        )
    unsalted_tiles = tiles.where(num_salts == 1).drop("basket").groupBy(*tile_keys)
    top_pairs = unsalted_tiles.cogroup(
        materialize(pair_counts).groupBy(*tile_keys)
    ).applyInPandas(select_top_pairs, schema)
    item_pairs = lookup(
        lookup(top_pairs, assignments, ["block", "slot"]),
        companion_assignments,
        ["their_block", "their_slot"],
    )
    return item_pairs.select("item", "companion", "shared")
