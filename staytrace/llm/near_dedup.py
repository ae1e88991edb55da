"""Near-duplicate document detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Group documents with identical shingles into one *set* and compute its MinHash signature.
2. Build several independent trees, each starting with all sets. A node samples two signature positions and
   routes each set to one child per position, keyed by the MinHash value there. A similar pair therefore shares
   at least one path with a known probability, so the target recall determines the number of trees.
3. In small nodes, compare all sets by sketch, then verify the candidate clusters against the full sets.
4. Stop splitting large nodes with high mean similarity (*dense* nodes), since branching would only replicate them.
   Resolve these dense groups (the ``crowd`` column) exactly: first against a pivot set, then in tiles (block pairs).
5. Emit only spanning edges from each task, never all pairs, and compute connected components with union-find.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from staytrace.llm.arrays import flatten, lengths_to_offsets, unflatten
from staytrace.llm.corpus import select_one_row_per_key, row_key, exclude_rows_by_key
from staytrace.llm.shingle_sets import (
    SIGNATURE_LENGTH,
    meets_jaccard_threshold,
    cluster_by_exact_jaccard,
    compute_fingerprints,
    compute_minhash_signatures,
    shingle_sets,
    cluster_by_sketch,
)
from staytrace.llm.steps import (
    MaterializedTable,
    add_columns,
    broadcast_if_small,
    map_groups,
    get_shuffle_partitions,
    store,
)
from staytrace.llm.union_find import find_roots, replace_with_roots
from staytrace.scale.joins import lookup, union_by_name

_BRANCHING_FACTOR = 2
# Above roughly this mean similarity, a node's large children contain more sets in total than the node itself.
_DENSE_NODE_SIMILARITY = 0.3
_PROBES = 16
# Larger blocks reduce set replication. Smaller blocks are used while they give otherwise idle tasks a tile.
_SETS_PER_BLOCK = (32, 512)


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Settings for the chosen-path similarity join.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    ``leaf_size`` and ``block_shingles`` limit the number of sets and shingles that a task compares at once.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    recall: float = 0.9999
    leaf_size: int = 256
    block_shingles: int = 1 << 20

    def plan(self) -> tuple[int, int]:
        """Return the number of trees and the minimum number of matching sketch positions that achieve ``recall``."""
        similarity = self.similarity_percent / 100
        max_miss_rate = 1 - self.recall
        length = SIGNATURE_LENGTH
        agreements = np.arange(length + 1)
        binomial_coeffs = np.array([comb(length, count) for count in agreements], float)
        probabilities = (
            binomial_coeffs
            * similarity**agreements
            * (1 - similarity) ** (length - agreements)
        )
        min_agreement = int(
            np.searchsorted(np.cumsum(probabilities), max_miss_rate / 3)
        )
        # Extinction probability: a tree with branching factor 2 and unbounded depth separates the pair on every path.
        extinction = (
            np.minimum((length - agreements) / np.maximum(agreements, 1), 1) ** 2
        )
        extinction[:min_agreement] = 1
        for num_trees in range(1, 65):
            if probabilities @ extinction**num_trees <= max_miss_rate:
                return num_trees, min_agreement
        raise ValueError(
            f"a recall of {self.recall} is out of reach at {self.similarity_percent}% similarity"
        )


def near_duplicate_components(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row of ``doc_id`` and ``text``.

    Documents match if their word shingle sets, after ASCII lowercasing, meet the Jaccard threshold.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals the row's id.
    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles and matches nothing.
    Rows that share an id are each evaluated on their own text, duplicate rows get the same result, and null ids
    sort last. Text is never truncated. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, settings).select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        col("row_key.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep one unchanged row with the smallest id per component (:func:`near_duplicate_components`), even if rows repeat."""
    is_representative = (col("row_key") == col("leader")).alias("leads")
    key_counts = (
        _assign_components(docs, settings).groupBy("row_key", is_representative).count()
    )
    duplicate_keys = store(
        key_counts.filter(~col("leads") | (col("count") > 1)),
        repeated=count_if("leads"),
    )
    unique_docs = exclude_rows_by_key(docs, row_key(docs, "text"), duplicate_keys.rows)
    if not duplicate_keys.totals["repeated"]:
        return unique_docs
    return unique_docs.union(
        select_one_row_per_key(
            docs, row_key(docs, "text"), duplicate_keys.rows.filter("leads")
        )
    )


def _assign_components(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Return each row's ``row_key``, shingle set ``size``, and the key of its component's representative (``leader``)."""
    texts = docs.select(row_key(docs, "text").alias("row_key"), "text")
    schema = "size long, fingerprint binary, signature binary, sketch binary"
    signatures = store(
        add_columns(
            texts, partial(_compute_signatures, settings.shingle_words), schema, "text"
        ).drop("text")
    )
    sort_key = struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    set_attributes = [
        first(name).alias(name) for name in ("size", "signature", "sketch")
    ]
    sets = store(
        signatures.rows.filter(col("size") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            *set_attributes,
        )
        .withColumn("set", monotonically_increasing_id())
    )
    roots = find_roots(_find_similarity_edges(texts, sets.rows, settings))
    with_roots = replace_with_roots(
        sets.rows.select("fingerprint", "first", "copies", "set"), "set", roots
    )
    components = with_roots.groupBy("set").agg(
        F.min("first").row_key.alias("leader"), F.sum("copies").alias("rows")
    )
    duplicate_components = store(
        components.filter(col("rows") > 1), members=F.sum("rows")
    )
    representatives = lookup(
        with_roots, duplicate_components.for_join(), ["set"]
    ).select("fingerprint", "leader")
    joined = lookup(
        signatures.rows,
        broadcast_if_small(
            representatives, duplicate_components.totals["members"] or 0
        ),
        ["fingerprint"],
        "left",
    )
    assignments = store(
        joined.select("row_key", "size", coalesce("leader", "row_key").alias("leader"))
    )
    signatures.discard()
    sets.discard()
    return assignments.rows


def _compute_signatures(width: int, texts: pa.Array) -> list:
    shingles, offsets = shingle_sets(texts, width)
    signatures = compute_minhash_signatures(shingles, offsets)
    signature_offsets = np.arange(len(offsets)) * SIGNATURE_LENGTH
    sketches = unflatten(signatures.astype(np.uint8), signature_offsets)
    return [
        np.diff(offsets),
        compute_fingerprints(shingles, offsets),
        unflatten(signatures, signature_offsets),
        sketches,
    ]


def _find_similarity_edges(
    texts: DataFrame, sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that yield the same connected components as all similar pairs."""
    num_trees, min_agreement = settings.plan()
    leaves, dense_nodes = _build_lsh_forest(sets, num_trees, settings.leaf_size)
    leaf_sketches = lookup(sets.select("set", "size", "sketch"), leaves, ["set"])
    candidates = map_groups(
        leaf_sketches,
        "node",
        partial(_find_candidate_clusters, min_agreement),
        "sets array<long>, shingles long",
    )
    candidates = store(candidates.distinct().withColumn("node", xxhash64("sets"))).rows
    clusters = candidates.withColumn("least", get("sets", 0)).withColumn(
        "set", explode("sets")
    )

    # The same sets recur across trees. Merge overlapping clusters into families to fetch and compare them only once.
    families = _merge_overlapping([clusters, *dense_nodes], "family")
    candidate_sets = store(
        lookup(
            sets.select("first.row_key", "set", "size", "copies"),
            families.for_join(),
            ["set"],
        )
    )
    texts = lookup(texts, candidate_sets.for_join(), ["row_key"]).dropDuplicates(
        ["set"]
    )
    shingled = add_columns(
        texts,
        partial(_build_shingle_arrays, settings.shingle_words),
        "shingles array<long>",
        "text",
    )
    full_sets = store(shingled.drop("row_key", "text"))
    family_sizes = candidate_sets.rows.groupBy("family").agg(
        F.sum(_block_fraction(settings, settings.leaf_size / 2)).alias("blocks")
    )
    large_families = store(family_sizes.filter(col("blocks") > 2))

    small_family_sets = lookup(
        full_sets.rows, large_families.for_join(), ["family"], "left_anti"
    )
    groups = [small_family_sets.select(col("family").alias("node"), "set", "shingles")]
    edges = []
    if large_families.count:
        members = lookup(
            full_sets.rows, large_families.for_join(), ["family"], "left_semi"
        )
        oversized_clusters = clusters.filter(
            col("shingles") > 2 * settings.block_shingles
        )
        dense_groups = _merge_overlapping(
            [oversized_clusters, *dense_nodes], "crowd"
        ).for_join()
        pivot_edges, tiles = _split_crowds(
            lookup(members, dense_groups, ["set"]), settings
        )
        uncovered = lookup(
            _filter_uncovered_clusters(clusters, dense_groups),
            members.select("set", "shingles"),
            ["set"],
        )
        groups = [*groups, tiles, uncovered]
        edges = [pivot_edges]
    verify = partial(_verify_candidates, settings.similarity_percent)
    verified_edges = store(
        union_by_name(
            map_groups(union_by_name(*groups), "node", verify, "a long, b long"), *edges
        )
    )
    full_sets.discard()
    return verified_edges.rows


def _build_lsh_forest(
    sets: DataFrame, num_trees: int, leaf_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return ``node`` and ``set`` for all leaves, and each level's dense nodes with their minimum set id (``least``)."""
    frontier = sets.withColumn(
        "node", explode(sequence(lit(1), lit(num_trees).cast("long")))
    )
    branch = explode(sequence(lit(1), lit(_BRANCHING_FACTOR)))
    position = pmod(xxhash64("node", "branch"), lit(SIGNATURE_LENGTH)).cast("int")
    child = xxhash64("node", "branch", _signature_token(position)).alias("node")
    is_large = col("members") > leaf_size
    leaves, dense_levels, total_rows = [], [], 0
    while True:
        children = store(frontier.withColumn("branch", branch).select(child, "set"))
        nodes = children.rows.groupBy("node").agg(
            F.count("*").alias("members"), F.min("set").alias("least")
        )
        nodes = store(nodes.filter(col("members") > 1), large=count_if(is_large))
        level = store(children.rows.join(nodes.for_join(), "node"))
        children.discard()
        leaves.append(level.rows.filter(~is_large).select("node", "set"))
        total_rows += level.count
        if not nodes.totals["large"]:
            break
        large_node_sets = lookup(
            sets.select("set", "signature"), level.for_join().filter(is_large), ["set"]
        )
        dense_nodes = store(_find_dense_nodes(large_node_sets))
        dense_levels.append(level.rows.join(dense_nodes.for_join(), "node"))
        if dense_nodes.count == nodes.totals["large"]:
            break
        frontier = large_node_sets.join(dense_nodes.for_join(), "node", "left_anti")
    return broadcast_if_small(union_by_name(*leaves), total_rows), dense_levels


def _signature_token(position: Column) -> Column:
    return substring("signature", 4 * position + 1, 4)


def _find_dense_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes with high mean similarity. A small sample suffices, since this only selects the join strategy."""
    sample = members.filter(pmod(xxhash64("node", "set"), col("members")) < _PROBES)
    positions = sample.withColumn(
        "place", explode(sequence(lit(0), lit(SIGNATURE_LENGTH - 1)))
    )
    token_counts = positions.groupBy(
        "node", "place", F.hash(_signature_token(col("place")))
    ).count()
    matching_pairs = F.sum(col("count") * (col("count") - 1))
    sample_size = F.sum("count") / SIGNATURE_LENGTH
    similarity = try_divide(
        matching_pairs, SIGNATURE_LENGTH * sample_size * (sample_size - 1)
    ).alias("similarity")
    return (
        token_counts.groupBy("node")
        .agg(similarity)
        .filter(col("similarity") >= _DENSE_NODE_SIMILARITY)
        .select("node")
    )


def _find_candidate_clusters(
    min_agreement: int, leaves: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Return the sorted set ids and total shingle count of each cluster of two or more sets with similar sketches."""
    labels = cluster_by_sketch(
        flatten(leaves["sketch"])[0].reshape(-1, SIGNATURE_LENGTH),
        offsets,
        min_agreement,
    )
    ids = leaves["set"].to_numpy()
    sizes = np.bincount(labels)
    order = np.lexsort((ids, labels))
    clusters = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes[sizes > 1]), ids[order[sizes[labels[order]] > 1]]
    )
    shingle_counts = np.bincount(labels, leaves["size"].to_numpy()).astype(np.int64)
    return pa.record_batch({"sets": clusters, "shingles": shingle_counts[sizes > 1]})


def _build_shingle_arrays(width: int, texts: pa.Array) -> list[pa.Array]:
    shingles, offsets = shingle_sets(texts, width)
    return [pa.ListArray.from_arrays(offsets, shingles)]


def _verify_candidates(
    percent: int, groups: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    shingles = groups["shingles"].values.to_numpy()
    bounds = groups["shingles"].offsets.to_numpy().astype(np.int64)
    labels = [
        start
        + cluster_by_exact_jaccard(
            shingles[bounds[start] : bounds[end]], bounds[start : end + 1], percent
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    ids = groups["set"].to_numpy()
    root_ids = ids[np.concatenate(labels)]
    return pa.record_batch({"a": ids[ids != root_ids], "b": root_ids[ids != root_ids]})


def _merge_overlapping(nodes: list[DataFrame], name: str) -> MaterializedTable:
    """Merge overlapping nodes and return each ``set`` with its merged group's minimum set id in the column ``name``."""
    forest = find_roots(
        union_by_name(*(df.select("set", "least") for df in nodes)).toDF("a", "b")
    ).rows
    return store(
        forest.union(forest.select("root", "root").distinct()).toDF("set", name)
    )


def _block_fraction(settings: SimilarityJoinSettings, sets_per_block: float) -> Column:
    """Return the fraction of a block that a set occupies. A task compares about two blocks at once."""
    return greatest(col("size") / settings.block_shingles, lit(1 / sets_per_block))


def _filter_uncovered_clusters(
    clusters: DataFrame, dense_groups: DataFrame
) -> DataFrame:
    """Return the clusters not contained in a single dense group. None has more sets than a leaf."""
    group_id = coalesce("crowd", "set")
    cluster_window = Window.partitionBy("node")
    spans_groups = F.min(group_id).over(cluster_window) < F.max(group_id).over(
        cluster_window
    )
    flagged = lookup(clusters, dense_groups, ["set"], "left").withColumn(
        "is_spread", spans_groups
    )
    return store(flagged.filter("is_spread").select("node", "set")).rows


def _split_crowds(
    members: DataFrame, settings: SimilarityJoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the edges to each dense group's pivot, and tiles that pair its unmatched sets with all its other sets.

    A set with too many shingles unique within its group cannot match any other set and is pruned before tiling. Two
    sets differ by at least their unique shingles, so they can match only if their *slack* values sum to zero or more.
    This bound prunes any number of documents generated from the same template.
    """
    shingles = members.select("crowd", "set", explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("crowd", "shingle").agg(
        F.min("set").alias("set"), F.count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter(col("holders") == 1)
        .groupBy("set")
        .agg(F.count("*").alias("own"))
    )
    shared_count = col("size") - coalesce("own", lit(0))
    percent = settings.similarity_percent
    slack = (100 + percent) * shared_count - 2 * percent * col("size")
    candidates = store(
        lookup(members, unique_counts, ["set"], "left").filter(
            100 * shared_count >= percent * col("size")
        )
    )
    sets_per_block = float(
        np.clip(
            candidates.count / get_shuffle_partitions(members.sparkSession),
            *_SETS_PER_BLOCK,
        )
    )
    pivot_score = struct(shared_count / col("size"), "copies", "size", "set")
    pivot = max_by(struct("set", "size", "shingles"), pivot_score).alias("centre")
    pivots = candidates.rows.groupBy("crowd").agg(
        pivot, F.max(slack).alias("most_slack")
    )
    with_pivots = lookup(candidates.rows, pivots, ["crowd"]).filter(
        slack + col("most_slack") >= 0
    )
    intersection_size = size(array_intersect("shingles", "centre.shingles")).cast(
        "long"
    )
    matches_pivot = meets_jaccard_threshold(
        intersection_size, col("size"), col("centre.size"), percent
    )
    block_fraction = _block_fraction(settings, sets_per_block).alias("fill")
    edge_target = when(matches_pivot, col("centre.set")).alias("b")
    compared = store(
        with_pivots.select("crowd", "set", "shingles", block_fraction, edge_target)
    )

    # Unmatched sets go in the first blocks. Each of these blocks forms a tile with itself and with every other block.
    is_unmatched = col("b").isNull()
    set_hash = xxhash64("set")
    unmatched_blocks = col("outer")
    matched_blocks = col("inner")
    count_exprs = [
        ceil(F.sum(when(condition, col("fill"))))
        for condition in (is_unmatched, ~is_unmatched)
    ]
    block_counts = store(
        compared.rows.groupBy("crowd").agg(*count_exprs).toDF("crowd", "outer", "inner")
    ).for_join()
    block = when(is_unmatched, pmod(set_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(set_hash, matched_blocks)
    )
    partner_block = explode(
        sequence(
            lit(0),
            unmatched_blocks + when(is_unmatched, matched_blocks).otherwise(0) - 1,
        )
    )
    paired = lookup(
        compared.rows, block_counts.filter(unmatched_blocks > 0), ["crowd"]
    ).withColumn("partner", partner_block)
    tile = xxhash64("crowd", least(block, "partner"), greatest(block, "partner")).alias(
        "node"
    )
    edges = compared.rows.filter(~is_unmatched).select(col("set").alias("a"), "b")
    return edges, paired.select(tile, "set", "shingles")
