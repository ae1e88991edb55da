"""Exact deduplication by Grace hashing.

Records are spilled to shared storage and partitioned into buckets by content hash. A bucket that is
too large for memory is spilled again and repartitioned with a new hash, until all fit. Each bucket is
then deduplicated with an open-addressing table that compares full contents, so a hash collision can
slow the job but never merge two different texts.

Hash partitioning cannot split one very large duplicate group. Such a skewed group is salted into
subgroups, and the records kept from each subgroup are deduplicated recursively.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from staytrace.llm.arrays import WHITESPACE
from staytrace.llm.corpus import text_or_empty
from staytrace.llm.steps import (
    MaterializedTable,
    columns_except,
    prepare_workers,
    get_shuffle_partitions,
    store,
)

BUCKET_BYTES = 32 << 20
DEDUP_RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")

_RECORD_OVERHEAD = 256
_MIN_BUCKET_BYTES = 256 << 10
# Salted subgroups average at least this many records, so each recursive pass is smaller than the last.
_RECORDS_PER_PART = 4


class ContentHashTable:
    """An open-addressing hash table with linear probing that maps each distinct content to its first record."""

    def __init__(self, records: int) -> None:
        self._slots: list[tuple[int, bytes, int] | None] = [None] * (2 * records + 1)

    def first_with(self, code: int, content: bytes, record: int) -> int:
        """Return the first record inserted with this content, inserting ``record`` if the content is new."""
        slot = code % len(self._slots)
        while (entry := self._slots[slot]) is not None:
            if entry[0] == code and entry[1] == content:
                return entry[2]
            slot = (slot + 1) % len(self._slots)
        self._slots[slot] = (code, content, record)
        return record


def mark_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to a DataFrame with ``doc_id`` and ``text``.

    Texts are compared and hashed with ASCII whitespace removed and null treated as empty. Exactly one row
    per duplicate group is ``kept``: the one with the most characters, then the smallest id, nulls last.
    Remaining ties are broken arbitrarily, and identical rows each count toward ``group_size``.
    Existing output columns are overwritten, and empty input gives empty output.

    A task holds at most ``bucket_bytes`` of text, or a few records if they are larger than that.
    """
    results_df = _compute_dedup_results(
        docs.select(*columns_except(docs, *DEDUP_RESULT_COLUMNS)), bucket_bytes
    )
    return results_df.select("row.*", *DEDUP_RESULT_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the input rows that :func:`mark_exact_duplicates` marks as ``kept``, unchanged."""
    return _compute_dedup_results(docs, bucket_bytes).filter("kept").select("row.*")


def _content_code(digest: Column) -> Column:
    return xxhash64(digest)


def _compute_dedup_results(docs: DataFrame, bucket_bytes: int) -> DataFrame:
    prepare_workers(docs.sparkSession)
    records = docs.select(
        struct("*").alias("row"),
        monotonically_increasing_id().alias("record"),
        sha2(regexp_replace(text_or_empty(), f"[{WHITESPACE}]+", ""), 256).alias(
            "text_sha256"
        ),
        (octet_length(text_or_empty()).cast("long") + _RECORD_OVERHEAD).alias("bytes"),
        lit(1).cast("long").alias("group_size"),
    )
    results_df = _deduplicate(
        records.withColumn("code", _content_code(col("text_sha256"))), bucket_bytes
    )
    return results_df.withColumn("kept", col("record") == col("keep_record"))


def _deduplicate(
    records: DataFrame, bucket_bytes: int, previous_count: int | None = None
) -> DataFrame:
    """Annotate each record with its duplicate group's ``keep_record``, ``keep_id`` and total ``group_size``."""
    spill = store(records, bytes=F.sum("bytes"))
    total_bytes = spill.totals["bytes"] or 0
    bytes_per_partition = max(
        total_bytes // get_shuffle_partitions(records.sparkSession), _MIN_BUCKET_BYTES
    )
    capacity = min(bucket_bytes, bytes_per_partition)
    # If the last pass removed nothing, the records are hash collisions, and salting again would recurse forever.
    skewed_hashes = store(
        _find_skewed_hashes(spill.rows, capacity).filter(
            lit(spill.count != previous_count)
        )
    )
    joined_df = spill.rows.join(skewed_hashes.for_join(), "code", "left")
    salted_df = joined_df.withColumn(
        "key", xxhash64("code", pmod(xxhash64("record"), col("parts")))
    )
    bucketed_df = _partition(salted_df, total_bytes, capacity)
    schema_df = bucketed_df.select(
        "*", col("record").alias("keep_record"), col("row.doc_id").alias("keep_id")
    )

    def deduplicate_buckets(df: DataFrame) -> DataFrame:
        results_df = df.groupBy("bucket").applyInArrow(
            _deduplicate_bucket, schema_df.schema
        )
        return results_df.select(*records.columns, "keep_record", "keep_id")

    unskewed_df = deduplicate_buckets(bucketed_df.filter(col("parts").isNull()))
    if not skewed_hashes.count:
        return unskewed_df
    subgroups_df = store(
        deduplicate_buckets(bucketed_df.filter(col("parts").isNotNull()))
    ).rows
    survivors_df = subgroups_df.filter(col("record") == col("keep_record")).select(
        *records.columns
    )
    resolved_df = _deduplicate(survivors_df, bucket_bytes, spill.count)
    resolved_df = resolved_df.select(
        col("record").alias("survivor"), "keep_record", "keep_id", "group_size"
    )
    members_df = subgroups_df.withColumnRenamed("keep_record", "survivor").drop(
        "keep_id", "group_size"
    )
    return unskewed_df.unionByName(
        members_df.join(resolved_df, "survivor").drop("survivor")
    )


def _find_skewed_hashes(records: DataFrame, capacity: int) -> DataFrame:
    """Return the hash codes whose records would fill over half a bucket, with their number of salts as ``parts``."""
    num_salts = least(
        ceil(2 * F.sum("bytes") / capacity), floor(count("*") / _RECORDS_PER_PART)
    )
    return (
        records.groupBy("code").agg(num_salts.alias("parts")).filter(col("parts") > 1)
    )


def _partition(records: DataFrame, total: int, capacity: int) -> DataFrame:
    """Assign a ``bucket`` by ``key``, splitting buckets until each fits in ``capacity`` or has a single key."""
    completed_dfs = []
    pending_df = records.withColumn(
        "bucket", pmod("key", lit(4 * total // capacity + 1))
    )
    while (oversized := _find_oversized_buckets(pending_df, capacity)).count:
        completed_dfs.append(
            pending_df.join(oversized.for_join(), "bucket", "left_anti")
        )
        subbucket = pmod(xxhash64("key", lit(len(completed_dfs))), col("fanout"))
        split_df = pending_df.join(oversized.for_join(), "bucket").withColumn(
            "bucket", xxhash64("bucket", subbucket)
        )
        pending_df = store(split_df.drop("fanout")).rows
    return reduce(DataFrame.unionByName, completed_dfs, pending_df)


def _find_oversized_buckets(records: DataFrame, capacity: int) -> MaterializedTable:
    sizes = records.groupBy("bucket").agg(
        F.sum("bytes").alias("bytes"), (F.min("key") < F.max("key")).alias("mixed")
    )
    oversized_df = sizes.filter((col("bytes") > capacity) & col("mixed"))
    return store(
        oversized_df.select(
            "bucket", ceil(16 * col("bytes") / capacity).alias("fanout")
        )
    )


def _deduplicate_bucket(bucket: pa.Table) -> pa.Table:
    """Resolve duplicate groups in one bucket. Records are inserted in priority order, so each group keeps its first."""
    texts, ids = (
        pc.struct_field(bucket["row"], name).combine_chunks()
        for name in ("text", "doc_id")
    )
    texts = texts.fill_null("")
    sort_keys = pa.table(
        {"characters": pc.utf8_length(texts), "id": ids, "record": bucket["record"]}
    )
    order = pc.sort_indices(
        sort_keys,
        [("characters", "descending"), ("id", "ascending"), ("record", "ascending")],
    )
    hashes = bucket["code"].to_pylist()
    raw_texts = texts.cast(pa.large_binary())
    whitespace = WHITESPACE.encode()
    hash_table = ContentHashTable(len(hashes))
    keep_idx = np.empty(len(hashes), np.int64)
    for idx in order.to_pylist():
        keep_idx[idx] = hash_table.first_with(
            hashes[idx], raw_texts[idx].as_py().translate(None, whitespace), idx
        )
    group_sizes = np.zeros(len(hashes), np.int64)
    np.add.at(group_sizes, keep_idx, bucket["group_size"].to_numpy())
    result_columns = {
        "group_size": group_sizes[keep_idx],
        "keep_record": bucket["record"].take(keep_idx),
    }
    return pa.table(
        {
            **dict(zip(bucket.column_names, bucket.columns)),
            **result_columns,
            "keep_id": ids.take(keep_idx),
        }
    )
