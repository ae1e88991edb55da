"""Entry points that run each corpus job on the tables in a directory, called as ``job(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html). Large outputs such as token ids are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, unhex

from staytrace.llm.bpe import Vocabulary, encode_documents
from staytrace.llm.corpus import read_table, text_or_empty
from staytrace.llm.exact_dedup import DEDUP_RESULT_COLUMNS, mark_exact_duplicates
from staytrace.llm.language_id import identify_languages, train_language_model
from staytrace.llm.line_dedup import drop_similar_lines
from staytrace.llm.near_dedup import near_duplicate_components
from staytrace.llm.packing import chunk_documents, pack_chunks, tokenize
from staytrace.llm.quality_classifier import classify_quality
from staytrace.llm.quality_rules import evaluate_quality
from staytrace.llm.sharding import shard_by_group
from staytrace.llm.token_ids import vocabulary_file
from staytrace.llm.warc import read_warc, write_warc
from staytrace.runtime import scratch_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its perplexity, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = Vocabulary.from_rank_file(vocabulary_file(MULTILINGUAL_RANKS))
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = chunk_documents(
        tokenize(docs, vocabulary_file(TRAINING_TOKENIZER), END_OF_DOCUMENT)
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`packing_layout` for all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), train_language_model(docs.filter(~col("held_out")))
    ).drop("text")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs).select("doc_id", *DEDUP_RESULT_COLUMNS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = shard_by_group(docs, "digest", SHARDS)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near duplicates."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The table has no URLs, so ``source`` is the host and ``lang`` the path."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return classify_quality(docs, labels, host=col("source"), path=col("lang"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in scratch space, read them back, and return each record's metadata."""
    archive_dir = (scratch_folder(spark, "crawl") / "archives").path
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
