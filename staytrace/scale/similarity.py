"""All-pairs Jaccard similarity join, using prefix filtering followed by exact verification."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from staytrace.runtime import materialize
from staytrace.scale.joins import lookup, with_group_totals

TILE_MEMBERS = 256
BLOCK_MEMBERSHIPS = 2**20
# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


def set_digest(column: str) -> Column:
    """Return an aggregate that fingerprints a group's set of distinct values by its size and a 128-bit hash."""
    hashes = [bit_xor(xxhash64(lit(seed), column)) for seed in (1, 2)]
    return concat_ws(":", count("*"), *hashes)


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs with Jaccard similarity of at least ``threshold``, given distinct ``owner``, ``item`` rows.

    Returns ``owner_a`` < ``owner_b`` with exact values for ``shared`` and ``similarity``. Identical sets are
    deduplicated before the search and verification, with the smallest owner as their representative.
    """
    members = materialize(members.select("owner", "item"))
    owners = members.groupBy("owner").agg(
        count("*").alias("size"), set_digest("item").alias("content")
    )
    owners = with_group_totals(
        owners.filter(col("size") >= min_size), ["content"], leader=F.min("owner")
    )
    owners = materialize(owners.drop("content"))
    representatives = lookup(
        members, owners.filter(col("owner") == col("leader")).drop("leader"), ["owner"]
    )

    similar_pairs = _verify_pairs(
        _find_candidate_pairs(representatives, threshold), threshold
    )
    for side in "ab":
        owner_mapping = owners.select(
            col("leader").alias(side), col("owner").alias(f"owner_{side}")
        )
        similar_pairs = lookup(similar_pairs, owner_mapping, [side])
    identical_pairs = _pairs_within_buckets(
        owners.select("size", "owner", col("leader").alias("bucket"))
    ).select(
        col("a.owner").alias("owner_a"),
        col("b.owner").alias("owner_b"),
        col("a.size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    ordered_owners = {
        "owner_a": least("owner_a", "owner_b"),
        "owner_b": greatest("owner_a", "owner_b"),
    }
    return identical_pairs.unionByName(
        similar_pairs.select(*identical_pairs.columns)
    ).withColumns(ordered_owners)


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``a``-``b`` that meet the threshold up to rounding, with ``shared`` count and summed ``sizes``.

    Sets of similar size are grouped into blocks of about ``BLOCK_MEMBERSHIPS`` items in total. Each pair of blocks
    that passes the size filter is searched by one task. A set is therefore shuffled once per block it is compared
    with rather than once per set, and pairs below the threshold are discarded within the task.
    """
    members = materialize(members)
    shared_items = members.groupBy("item").count().filter(col("count") > 1)
    item_ids = materialize(
        shared_items.select("item", monotonically_increasing_id().alias("code"))
    )
    sets = (
        lookup(members, item_ids, ["item"])
        .groupBy("owner", "size")
        .agg(collect_list("code").alias("codes"))
    )
    sets = materialize(sets.withColumn("magnitude", floor(log2("size"))))
    size_buckets = sets.groupBy("magnitude").agg(
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        ceil(F.sum("size") / BLOCK_MEMBERSHIPS).alias("blocks"),
    )
    # Safe to broadcast: there is at most one row per power of two.
    size_buckets = broadcast(materialize(size_buckets))
    size = col("size")
    other_buckets = size_buckets.toDF("other", "least", "most", "other_blocks")
    size_filter = (col("most") + _ROUNDING_TOLERANCE >= threshold * size) & (
        size + _ROUNDING_TOLERANCE >= threshold * col("least")
    )
    replicated = sets.join(
        size_buckets.select("magnitude", "blocks"), "magnitude"
    ).join(other_buckets, size_filter)
    replicated = replicated.withColumn(
        "number", explode(sequence(lit(0), col("other_blocks") - 1))
    )
    block = concat_ws("/", "magnitude", pmod(xxhash64("owner"), "blocks"))
    other_block = concat_ws("/", "other", "number")
    tile = {
        "first": least(block, other_block),
        "second": greatest(block, other_block),
        "in_second": block > other_block,
    }
    tiled = replicated.withColumns(tile).select(*tile, "owner", "size", "codes")
    owner_type = members.schema["owner"].dataType.simpleString()
    schema = f"a {owner_type}, b {owner_type}, sizes bigint, shared bigint"
    return tiled.groupBy("first", "second").applyInArrow(
        _make_tile_search(threshold), schema
    )


def _make_tile_search(threshold: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Build a prefix-filtering search for similar pairs between two blocks or within one (Xiao et al., 2008).

    Each set's items are sorted by ascending frequency. Similar sets overlap enough that their prefixes must share an
    item, so only those sets are compared. Frequent items sort last and so generate no candidates.
    """
    min_overlap_ratio = threshold / (1 + threshold)

    def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )

    def build_index(
        keys: np.ndarray, set_ids: np.ndarray, num_keys: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        counts = np.bincount(keys, minlength=num_keys)
        postings = set_ids[np.argsort(keys)]
        starts = np.cumsum(counts) - counts
        return lambda query_keys: postings[
            concat_ranges(starts[query_keys], counts[query_keys])
        ]

    def search_tile(block_pair, sets):
        sets = sets.sort_by("size")
        item_lists = sets["codes"].combine_chunks()
        sizes = sets["size"].to_numpy().astype(np.int64)
        lengths = item_lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        set_ids = np.repeat(np.arange(len(sets)), lengths)
        _, items, frequencies = np.unique(
            item_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        items = items[np.lexsort((items, frequencies[items], set_ids))]
        # Each item has one inverted index key per block, and a set probes the keys of the block it is compared with.
        keys = 2 * items + sets["in_second"].to_numpy()[set_ids]
        num_keys = 2 * len(frequencies)
        probe_keys = keys ^ (block_pair[0] != block_pair[1])
        posting_counts = np.bincount(keys, minlength=num_keys)
        # Upper bound on the fraction of a set that can overlap from each item onward.
        overlap_bound = (
            (starts + lengths)[set_ids] - np.arange(len(items)) + _ROUNDING_TOLERANCE
        ) / sizes[set_ids]
        in_prefix = overlap_bound >= 2 * min_overlap_ratio
        full_index = build_index(keys, set_ids, num_keys)
        prefix_index = build_index(keys[in_prefix], set_ids[in_prefix], num_keys)

        matches = [np.empty((3, 0), np.int64)]
        in_query = np.zeros(num_keys, bool)
        for set_id, item_slice in enumerate(map(slice, starts, starts + lengths)):
            query_keys = probe_keys[item_slice]
            candidates = prefix_index(
                query_keys[overlap_bound[item_slice] >= threshold]
            )
            candidates = np.unique(
                candidates[
                    (candidates < set_id)
                    & (
                        lengths[candidates] + _ROUNDING_TOLERANCE
                        >= threshold * sizes[set_id]
                    )
                ]
            )
            if not len(candidates):
                continue
            # Count overlaps by scanning this set's posting lists or the candidates' items, whichever is smaller.
            if (
                posting_counts[query_keys].sum()
                < (item_counts := lengths[candidates]).sum()
            ):
                overlap = np.bincount(full_index(query_keys))[candidates]
            else:
                in_query[query_keys] = True
                overlap = np.add.reduceat(
                    in_query[keys[concat_ranges(starts[candidates], item_counts)]],
                    np.cumsum(item_counts) - item_counts,
                )
                in_query[query_keys] = False
            is_similar = overlap + _ROUNDING_TOLERANCE >= min_overlap_ratio * (
                sizes[candidates] + sizes[set_id]
            )
            matches.append(
                np.stack([candidates, np.full_like(candidates, set_id), overlap])[
                    :, is_similar
                ]
            )
        (a, b, overlap), owners = np.hstack(matches), sets["owner"]
        return pa.table(
            {
                "a": owners.take(a),
                "b": owners.take(b),
                "sizes": sizes[a] + sizes[b],
                "shared": overlap,
            }
        )

    return search_tile


def _pairs_within_buckets(owners: DataFrame) -> DataFrame:
    """Return all row pairs ``a`` < ``b`` within each ``bucket``, as structs of their other columns.

    A large bucket is split into tiles of about ``TILE_MEMBERS`` rows, and each pair of tiles gets its own
    join key, so that the bucket is distributed across the cluster.
    """
    pairable_owners = with_group_totals(owners, ["bucket"], crowd=count("*")).filter(
        col("crowd") > 1
    )
    tiles = (
        pairable_owners.withColumn("tiles", ceil(col("crowd") / TILE_MEMBERS))
        .groupBy("bucket", "tiles", pmod(xxhash64("owner"), "tiles").alias("tile"))
        .agg(collect_list(struct(*owners.drop("bucket").columns)).alias("owners"))
        .select(
            "bucket",
            "tile",
            explode(sequence(lit(0), col("tiles") - 1)).alias("other"),
            "owners",
        )
    )
    tile_pairs = tiles.join(
        tiles.toDF("bucket", "other", "tile", "others"), ["bucket", "tile", "other"]
    )
    pairs = tile_pairs.select(explode("owners").alias("a"), "others").select(
        "a", explode("others").alias("b")
    )
    return pairs.filter(col("a") < col("b"))


def _verify_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` and keep the pairs that meet the threshold."""
    scored = pairs.withColumn(
        "similarity", col("shared") / (col("sizes") - col("shared"))
    )
    return scored.filter(col("similarity") >= threshold)
