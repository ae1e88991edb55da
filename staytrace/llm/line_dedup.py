"""Corpus-wide exact and near-duplicate line removal, using only DataFrame operations.

1. Compute a MinHash signature over each distinct line's character shingles and split it into LSH bands.
   Lines that match in a band share a *bucket*.
2. Compare each line with its bucket's pivot (the most representative line) by exact Jaccard similarity, and merge
   matches with union-find. This resolves nearly all buckets, regardless of size, with one comparison per line.
3. In unresolved buckets, pair the lines outside the largest component with the rest and prune the pairs using
   bounds that have no false negatives. Verify the remaining pairs by exact Jaccard similarity.
4. Keep the first line of each connected component.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    encode,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from staytrace.llm.arrays import WHITESPACE
from staytrace.llm.corpus import row_key
from staytrace.llm.steps import MaterializedTable, columns_except, store
from staytrace.llm.union_find import find_roots, replace_with_roots
from staytrace.scale.joins import lookup
from staytrace.scale.projection import compute_once

_FINGERPRINT_COLUMNS = ["high", "low"]
_CHARACTER_BYTES = 4
_CODE_UNIT_BYTES = 2
# Hash this many shingles per row to amortize the cost of generating and aggregating the row.
_SHINGLES_PER_ROW = 32
_PARITY_WORDS = 16
_STRIPE_LINES = 512


@dataclass(frozen=True)
class LineDedupSettings:
    """MinHash LSH settings. By default, lines share a bucket with probability 99.7% at 80% similarity and 99.997% at 90%."""

    shingle_characters: int = 10
    similarity_percent: int = 80
    bands: int = 8
    hashes_per_band: int = 3


def drop_similar_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Deduplicate the lines of ``text`` across the corpus, and add ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and numbered from 0. Two lines match if their character shingle sets meet the Jaccard
    threshold; a line shorter than a shingle counts as one shingle. Only the first line of each connected component is
    kept, ordered by ``doc_id`` (nulls last) and then by line number. Blank lines are never removed.

    Null text stays null and has no lines. Rows with the same id and text are treated as one document and get the same
    result. Existing columns with the output names are overwritten; others are preserved. Empty input returns no rows.
    """
    occurrences = _extract_line_occurrences(docs)
    lines = store(
        _assign_lsh_buckets(occurrences, settings).withColumn(
            "line", monotonically_increasing_id()
        )
    )
    members = store(_get_bucket_members(lines.rows, settings))

    # Only lines that are duplicated or share a bucket matter from here on, and only the latter need their text.
    candidates = store(
        members.rows.groupBy("line").agg(F.sum("size").alias("company"))
    ).for_join()
    is_candidate = col("company").isNotNull().alias("is_candidate")
    relevant_lines = lines.rows.join(candidates, "line", "left").filter(
        is_candidate | (col("copies") > 1)
    )
    relevant_lines = store(
        relevant_lines.select(*_FINGERPRINT_COLUMNS, "line", is_candidate)
    )
    lines.discard()
    matched = lookup(occurrences, relevant_lines.for_join(), _FINGERPRINT_COLUMNS)
    matched = store(
        matched.select(
            "row_key",
            "number",
            "line",
            when(col("is_candidate"), col("text")).alias("text"),
        )
    )
    texts = store(
        matched.rows.filter(col("text").isNotNull()).select("line", "text").distinct()
    )

    components = replace_with_roots(
        matched.rows.drop("text"),
        "line",
        _cluster_similar_lines(members.rows, candidates, texts.rows, settings),
    )
    sort_key = struct(
        col("row_key.doc_id").isNull().alias("lacks_id"), "row_key", "number"
    )
    with_first = components.join(
        store(
            components.groupBy("line").agg(F.min(sort_key).alias("first"))
        ).for_join(),
        "line",
    )
    removals = (
        with_first.filter(sort_key != col("first"))
        .groupBy("row_key")
        .agg(collect_set("number").alias("numbers"))
    )
    removals = store(removals, lines=F.sum(size("numbers")))
    matched.discard()
    texts.discard()
    return _remove_lines(docs, removals)


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a 128-bit fingerprint."""
    keyed = compute_once(
        docs.select("doc_id", "text"), {"row_key": row_key(docs, "text")}
    )
    lines = keyed.select(
        "row_key", posexplode(split("text", "\n")).alias("number", "text")
    )
    fingerprint_cols = {
        name: xxhash64(lit(seed), "text")
        for seed, name in enumerate(_FINGERPRINT_COLUMNS)
    }
    return lines.filter(ltrim("text", lit(WHITESPACE)) != "").withColumns(
        fingerprint_cols
    )


def _encode_fixed_width(text: Column | str) -> Column:
    """Encode as UTF-32 for constant-time shingle access. Spark would scan a string from the start."""
    return encode(text, "UTF-32")


def _last_shingle_start(encoded: Column | str, width: int) -> Column:
    return greatest(octet_length(encoded) - width + 1, lit(1))


def _shingle_hash(encoded: Column | str, start: Column, width: int) -> Column:
    return xxhash64(substring(encoded, start, width))


def _shingle_hashes(text_col: str, settings: LineDedupSettings) -> Column:
    """Return the 64-bit hashes of a line's shingles, including duplicates."""
    width = _CHARACTER_BYTES * settings.shingle_characters

    def hash_shingles(encoded: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(encoded, width), lit(_CHARACTER_BYTES)
        )
        return transform(starts, lambda start: _shingle_hash(encoded, start, width))

    # Pass the bytes as a lambda argument, because Spark would copy a binary column for every shingle.
    return transform(array(_encode_fixed_width(text_col)), hash_shingles)[0]


def _band_names(settings: LineDedupSettings) -> list[str]:
    return [f"band_{band}" for band in range(settings.bands)]


def _assign_lsh_buckets(
    occurrences: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return each distinct line's occurrence count (``copies``) and its LSH bucket in each band.

    Signatures are computed over UTF-16, which halves the bytes to hash. A character above U+FFFF therefore counts
    as two during candidate generation, but not during verification.
    """
    width = _CODE_UNIT_BYTES * settings.shingle_characters
    encoded = occurrences.select(
        *_FINGERPRINT_COLUMNS, encode("text", "UTF-16LE").alias("units")
    )
    encoded = encoded.withColumn("last", _last_shingle_start("units", width))
    starts = sequence(lit(1), "last", lit(_CODE_UNIT_BYTES * _SHINGLES_PER_ROW))
    positions = [
        least(col("start") + _CODE_UNIT_BYTES * step, "last")
        for step in range(_SHINGLES_PER_ROW)
    ]
    shingles = {
        f"shingle_{step}": _shingle_hash("units", position, width)
        for step, position in enumerate(positions)
    }
    hashed = encoded.withColumn("start", explode(starts)).withColumns(shingles)
    rng = random.Random(0)

    def min_hash(hash_index: int) -> Column:
        # Shingle hashes are already random, so a bit shift and a random XOR mask give a new permutation.
        shift = 10 * (hash_index % 4)
        mask = rng.getrandbits(64) - 2**63
        permuted = ", ".join(
            f"shiftleft({name}, {shift}) ^ {mask}L" for name in shingles
        )
        return expr(f"min(int(shiftright(least({permuted}), 32)))")

    band_size = settings.hashes_per_band
    buckets = [
        xxhash64(*(min_hash(band * band_size + i) for i in range(band_size)))
        for band in range(settings.bands)
    ]
    occurrence_count = count_if(col("start") == 1)
    return (
        hashed.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(occurrence_count, *buckets)
        .toDF(*_FINGERPRINT_COLUMNS, "copies", *_band_names(settings))
    )


def _get_bucket_members(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``bucket``, its ``size``, ``line`` and ``copies`` for buckets with more than one line."""
    entries = lines.select(
        explode(array(*_band_names(settings))).alias("bucket"), "line", "copies"
    )
    shared_buckets = store(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return entries.join(shared_buckets.for_join(), "bucket")


def _cluster_similar_lines(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    settings: LineDedupSettings,
) -> MaterializedTable:
    """Build the union-find forest of all similar lines that share a bucket."""
    # The variants closest to the original line fall in the largest bucket of every band, so prefer them as pivots.
    pivot_score = struct("company", "copies", "line")
    pivots = store(
        members.join(candidates, "line")
        .groupBy("bucket")
        .agg(F.max(pivot_score).line.alias("b"))
    )
    non_pivots = members.join(pivots.for_join(), "bucket").filter(
        col("line") != col("b")
    )
    forest = find_roots(
        _filter_similar_pairs(
            non_pivots.select(col("line").alias("a"), "b"), texts, settings
        )
    )
    # Skip the pivots, which have already been compared with every line in their bucket.
    extra_edges = store(
        _filter_similar_pairs(
            _find_remaining_candidate_pairs(
                non_pivots.drop("b"), texts, forest, settings
            ),
            texts,
            settings,
        )
    )
    return (
        find_roots(extra_edges.rows.union(forest.rows)) if extra_edges.count else forest
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    pairs = pairs.distinct()
    for side in "ab":
        pairs = lookup(pairs, texts.toDF(side, f"text_{side}"), [side])
    hashed = pairs.select(
        "a",
        "b",
        *(
            _shingle_hashes(f"text_{side}", settings).alias(f"of_{side}")
            for side in "ab"
        ),
    )
    intersection_size, union_size = (
        size(set_op("of_a", "of_b")).cast("long")
        for set_op in (array_intersect, array_union)
    )
    scored = hashed.withColumn(
        "margin", 100 * intersection_size - settings.similarity_percent * union_size
    )
    return (
        compute_once(scored, {"similar": col("margin") >= 0})
        .filter("similar")
        .select("a", "b")
    )


def _find_remaining_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    forest: MaterializedTable,
    settings: LineDedupSettings,
) -> DataFrame:
    """Return the pairs that share a bucket, are not yet connected and may be similar.

    Each shingle flips one bit of its line's parity bitmap. Shared shingles cancel out under XOR, so the Hamming
    distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    with_roots = replace_with_roots(
        members.filter(col("size") > 2).withColumn("root", col("line")), "root", forest
    )
    components_by_bucket = (
        with_roots.groupBy("bucket", "root").count().groupBy("bucket")
    )
    bucket_stats = components_by_bucket.agg(
        F.max(struct("count", "root")).root.alias("main"), count("*").alias("parts")
    )
    unresolved = store(
        with_roots.join(
            store(bucket_stats.filter(col("parts") > 1)).for_join(), "bucket"
        )
    )

    shingles = _explode_shingles(unresolved.for_join(), texts, settings)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned("shingle", 58).cast("int")
    )
    words = shingles.groupBy(
        "line", col("shingle").bitwiseAND(_PARITY_WORDS - 1).alias("word")
    )
    words = words.agg(count("*").alias("shingles"), bit_xor(bit).alias("bits"))
    word_bits = [
        when(col("word") == n, col("bits")).otherwise(0) for n in range(_PARITY_WORDS)
    ]
    parities = [bit_xor(bits).alias(f"parity_{n}") for n, bits in enumerate(word_bits)]
    bitmaps = words.groupBy("line").agg(F.sum("shingles").alias("shingles"), *parities)
    line_features = store(
        _mark_distinctive(
            bitmaps.join(unresolved.for_join(), "line"), unresolved, texts, settings
        )
    )

    a = col("a")
    b = col("b")
    percent = settings.similarity_percent
    hamming_distance = reduce(
        add,
        (
            bit_count(a[f"parity_{n}"].bitwiseXOR(b[f"parity_{n}"]))
            for n in range(_PARITY_WORDS)
        ),
    )
    needs_comparison = (a.root != b.root) & ((b.root == b.main) | (a.line < b.line))
    may_be_similar = (100 + percent) * hamming_distance <= (100 - percent) * (
        a.shingles + b.shingles
    )
    return (
        _self_join_salted_buckets(line_features.rows)
        .filter(needs_comparison & may_be_similar)
        .select(a.line.alias("a"), b.line.alias("b"))
    )


def _explode_shingles(
    line_ids: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    selected_texts = texts.join(line_ids, "line", "left_semi")
    return selected_texts.select(
        "line",
        explode(array_distinct(_shingle_hashes("text", settings))).alias("shingle"),
    )


def _mark_distinctive(
    line_features: DataFrame,
    unresolved: MaterializedTable,
    texts: DataFrame,
    settings: LineDedupSettings,
) -> DataFrame:
    """Add ``is_distinctive``, flagging lines in large buckets with too many unique shingles to match each other.

    This is typical of templated lines, any number of which can share a bucket without being similar.
    """
    is_large = col("size") > _STRIPE_LINES
    percent = settings.similarity_percent
    shingles = _explode_shingles(
        unresolved.for_join().filter(is_large), texts, settings
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("line").alias("line"), count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter(col("holders") == 1)
        .groupBy("line")
        .agg(count("*").alias("own"))
    )
    exceeds_unique_limit = (100 + percent) * coalesce("own", lit(0)) > (
        100 - percent
    ) * col("shingles")
    return (
        line_features.join(unique_counts, "line", "left")
        .withColumn("is_distinctive", is_large & exceeds_unique_limit)
        .drop("own")
    )


def _self_join_salted_buckets(line_features: DataFrame) -> DataFrame:
    """Pair each line ``a`` outside its bucket's largest component with the bucket's lines ``b``, unless both are distinctive.

    The join key is salted with ``stripe`` to spread a bucket across tasks. The highest salts are reserved for distinctive lines.
    """
    is_distinctive = col("is_distinctive")
    plain_salts = col("plain")
    distinctive_salts = col("distinctive")
    count_exprs = [
        ceil(count_if(condition) / _STRIPE_LINES)
        for condition in (~is_distinctive, is_distinctive)
    ]
    salt_counts = store(
        line_features.groupBy("bucket")
        .agg(*count_exprs)
        .toDF("bucket", "plain", "distinctive")
    )
    with_salt_counts = lookup(
        line_features, salt_counts.for_join().filter(plain_salts > 0), ["bucket"]
    )
    line_hash = xxhash64("line")
    salt = when(
        is_distinctive, plain_salts + pmod(line_hash, distinctive_salts)
    ).otherwise(pmod(line_hash, plain_salts))
    probe_salts = explode(
        sequence(
            lit(0),
            plain_salts + when(is_distinctive, 0).otherwise(distinctive_salts) - 1,
        )
    )
    left = with_salt_counts.filter(col("root") != col("main"))
    left = left.select("bucket", struct("*").alias("a"), probe_salts.alias("stripe"))
    right = with_salt_counts.select(
        "bucket", struct("*").alias("b"), salt.alias("stripe")
    )
    return left.join(right, ["bucket", "stripe"])


def _remove_lines(docs: DataFrame, removals: MaterializedTable) -> DataFrame:
    row = struct(*columns_except(docs, "n_lines", "removed_lines")).alias("row")
    keyed = docs.select(row, row_key(docs, "text").alias("row_key"))
    with_removals = lookup(
        keyed, removals.for_join(removals.totals["lines"]), ["row_key"], "left"
    )
    with_removals = compute_once(with_removals, {"lines": split("row.text", "\n")})
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "numbers"
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    text = when(col("numbers").isNull(), col("row.text")).otherwise(deduplicated_text)
    return with_removals.withColumn("row", col("row").withField("text", text)).select(
        "row.*",
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(sort_array("numbers"), array()).alias("removed_lines"),
    )
