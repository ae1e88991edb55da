"""Test physical plans for expected scans, shuffles and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    md5,
    replace,
    spark_partition_id,
    udf,
    when,
)

from staytrace import runtime
from staytrace.operators import messages
from staytrace.operators.correlate import route_responses
from staytrace.operators.extract import select_fields
from staytrace.plans import etl, exports
from staytrace.plans.ingest import MessageStore
from staytrace.quality import quarantine, routing
from staytrace.scale.ranks import top_per_group
from staytrace.sources import text
from staytrace.sources.archive import frontend_logs
from tests import builders


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize("export", [exports.single_requests, exports.multi_requests])
def test_request_exports_prune_columns_and_push_down_filters(spark, messy, export):
    plan = get_final_plan(export(frontend_logs(spark, messy)))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert re.search(
        r"PushedFilters: \[.*StringContains\(line,<name>OTA_HotelAvailRQ</name>\)", plan
    )


def test_filter_does_not_duplicate_field_extraction(spark, messy):
    offices_df = select_fields(frontend_logs(spark, messy), "office_id")
    filtered_df = offices_df.filter("office_id > 'A' AND office_id < 'Z'")
    assert get_final_plan(filtered_df).count("OFFICEID") == get_final_plan(
        offices_df
    ).count("OFFICEID")


def make_skewed_searches(spark, hot_key):
    """Build logs with 15,000 responses, where a third share `hot_key` and another third have no request."""
    bucket = col("id") % 3
    unique_id = md5(col("id").cast("string"))
    response = builders.response("HLPAR001", rooms=[builders.room()])
    lines = when(bucket == 2, lit([response])).otherwise(
        lit([builders.request("HLPAR001"), response])
    )
    key = when(bucket == 0, hot_key).otherwise(concat(unique_id, lit(":1-1")))
    line = replace(replace("line", lit("D1:1-1"), key), lit("PAR100"), unique_id)
    logs_df = spark.range(15_000, numPartitions=8).withColumn("line", explode(lines))
    return runtime.materialize(logs_df.select(line.alias("line")))


@pytest.mark.parametrize(
    "job", [exports.room_offers, exports.hotel_offers, routing.orphan_room_recovery]
)
def test_hot_key_triggers_skew_join(spark, settings, job):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        job(make_skewed_searches(spark, "HOT:1-1"))
    )


def test_responses_missing_join_key_are_evenly_partitioned_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    logs_df = make_skewed_searches(spark, "broken")
    routed_df = route_responses(
        exports.room_lists(logs_df), messages.request_lines(logs_df)
    )
    partition_sizes = [
        row["count"]
        for row in routed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 15_000 and max(partition_sizes) < 1.25 * 15_000 / 8


@pytest.mark.parametrize(
    "job", [routing.truncation_rates, routing.daily_run_drift, routing.search_exchanges]
)
def test_counts_per_key_need_one_scan_and_no_join(spark, messy, job):
    plan = get_final_plan(job(frontend_logs(spark, messy)))
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, prefix, output: etl.run_etl(
            spark, prefix, output, None, folders=[etl.ROOM_OFFERS]
        ),
        lambda spark, prefix, output: etl.run_etl(
            spark, prefix, output, None, folders=[etl.HOTEL_OFFERS]
        ),
        lambda spark, prefix, output: quarantine.quarantine_messages(
            text.scan_logs(spark, prefix), output
        ),
        lambda spark, prefix, output: MessageStore(spark, output).load(prefix),
    ],
    ids=["room offers", "hotel offers", "quarantine", "ingest"],
)
def test_raw_logs_are_decompressed_once_and_never_cached(
    spark, tmp_path, monkeypatch, job
):
    lines = [
        builders.request("HLPAR001"),
        builders.response("HLPAR001", rooms=[builders.room()]),
    ]
    builders.write_gzip(tmp_path / "logs/a.gz", lines)
    lines_read = spark.sparkContext.accumulator(0)
    read_lines = text.read_lines
    dataframe_cls = type(spark.range(0))
    original_persist = dataframe_cls.persist

    def count_line(line):
        lines_read.add(1)
        return line

    def checked_persist(df):
        assert "line" not in df.columns
        return original_persist(df)

    count_udf = udf(count_line, "string", useArrow=False).asNondeterministic()
    monkeypatch.setattr(
        text,
        "read_lines",
        lambda *args: read_lines(*args).withColumn("line", count_udf("line")),
    )
    monkeypatch.setattr(dataframe_cls, "persist", checked_persist)
    job(spark, f"{tmp_path}/logs/", str(tmp_path / "output"))
    assert lines_read.value == len(lines)


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") % 2)
    after_shuffle, _, before_shuffle = get_final_plan(
        top_per_group(df, ["key"], ["id"], 3)
    ).partition("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Window [" in after_shuffle


@pytest.fixture(scope="module")
def stored_messages(spark, messy):
    return runtime.materialize(
        messages.parse_messages(frontend_logs(spark, messy)).drop("line")
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = runtime.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(cluster, "table")
