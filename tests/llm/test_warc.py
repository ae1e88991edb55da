import gzip
import io
import random

import pytest
from pyspark.errors import PythonException

from staytrace.llm import queries
from staytrace.llm.warc import read_warc, write_warc
from staytrace.llm.warc_format import (
    GZIP_MAGIC,
    Archive,
    CorruptRecord,
    compress_record,
)
from tests.compare import assert_dataframes_equal
from tests.llm.support import (
    to_multiset,
    run_reference_sql,
    create_dataframe,
    prose,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def member(block, level=0):
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data, split_bytes):
    archive = Archive(io.BytesIO(data), len(data))
    ranges = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    return [
        getattr(record, "block", record)
        for start, end in ranges
        for record in archive.records_in(start, end)
    ]


@pytest.mark.parametrize("size", [1, 2, 37, 1000, 10**6])
def test_each_record_is_read_once_at_any_split_size(size):
    # Uncompressed payloads containing the gzip magic, a plain gzip file or a nested archive mimic record boundaries.
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        member(b"inner") * 3,
        b"\r\n\r\nWARC/1.1\r\n",
        b"last",
    ]
    assert read_in_ranges(b"".join(map(member, blocks)), size) == blocks


def test_large_archive_nested_in_payload_is_not_read_as_records():
    rng = random.Random(0)
    blocks = [
        b"first",
        b"".join(member(rng.randbytes(5000)) for _ in range(50)),
        b"last",
    ]
    assert read_in_ranges(b"".join(map(member, blocks)), 9001) == blocks


@pytest.mark.parametrize("size", [7001, 50_000, 10**7])
def test_reports_corrupt_records_once_and_reads_valid_records(size):
    rng = random.Random(0)
    blocks = [rng.randbytes(9000) for _ in range(40)]
    members = [member(block, 6) for block in blocks]
    # Deliberate corruption: overwrite bytes inside one record and truncate the last record.
    members[15], members[-1] = (
        members[15][:500] + b"spoilt" + members[15][506:],
        members[-1][:-20],
    )
    expected = list(blocks)
    for index in (15, 39):
        expected[index] = CorruptRecord(sum(map(len, members[:index])))
    assert read_in_ranges(b"".join(members), size) == expected


def test_round_trip_matches_reference_sql(spark, typical):
    pages = spark.read.parquet(f"{typical}/pages.parquet")
    assert_dataframes_equal(
        queries.warc_round_trip(spark, typical),
        run_reference_sql("warc_round_trip", pages=pages),
    )


def test_edge_case_rows_round_trip_with_small_splits(spark, tmp_path, no_broadcasts):
    rows = [
        (n, f"http://a.example/{n}", "hot" if n % 3 == 0 else prose(n))
        for n in range(60)
    ]
    rows += [
        (60, None, None),
        (61, "http://a.example/x y\r\nWARC-Type: z", ""),
        (62, "http://é.example", "é\x00\r\n"),
    ]
    rows += [
        (None, "u", "hot"),
        (None, "u", "alone"),
        rows[57],
        rows[0],
        (-(2**63), "", prose(1, 200_000)),
    ]
    pages = create_dataframe(spark, rows, PAGE_SCHEMA)
    output_dir = tmp_path / "a crawl [100%]"
    files = write_warc(with_conflicting_columns(pages), str(output_dir))
    assert sum(file.records for file in files.collect()) == len(rows)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.glob("*.warc.gz")
    )

    records = read_warc(spark, str(output_dir), split_bytes=700)
    expected = run_reference_sql("warc_round_trip", pages=pages)
    assert_dataframes_equal(records.select(*expected.column_names), expected)
    records_by_id = {record.page_id: record for record in records.collect()}
    assert [records_by_id[n].url for n in (60, 61)] == [
        None,
        "http://a.example/x%20y%0D%0AWARC-Type:%20z",
    ]
    assert [records_by_id[n].payload for n in (0, 57, 62)] == [
        None,
        b"hot",
        "é\x00\r\n".encode(),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_dataframe(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    write_warc(pages, str(tmp_path / "crawl"), min_revisit_bytes=3)
    records = read_warc(spark, str(tmp_path / "crawl"))
    assert to_multiset(records.select("page_id", "refers_to")) == to_multiset(
        [(1, None), (2, None), (3, 4), (4, None)]
    )


def test_corrupt_record_fails_job_unless_skipping_is_enabled(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut")[:-3])
    with pytest.raises(PythonException, match="no valid WARC record"):
        read_warc(spark, str(tmp_path)).collect()
    records = read_warc(spark, str(tmp_path), skip_damage=True)
    assert to_multiset(records.select("record_type", "payload")) == to_multiset(
        [("resource", b"whole"), ("damaged", None)]
    )


def test_handles_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "crawl")
    assert (
        write_warc(create_dataframe(spark, [], PAGE_SCHEMA), output_dir).collect()
        == read_warc(spark, output_dir).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(create_dataframe(spark, [], PAGE_SCHEMA), output_dir)
