"""End-to-end CLI tests, from file ingestion to batch queries and streaming jobs."""

import gzip

import pytest

from staytrace import cli
from staytrace.plans import warehouse
from staytrace.sources.archive import frontend_logs
from staytrace.streaming.exports import ReservationStream
from tests import builders
from tests.compare import sorted_rows

BLOB_PATH_OVERRIDE_ARGS = ("--blob-path", "office_id=image.originator.agency")


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_archive_feeds_queries_and_streams(spark, run, tmp_path):
    archive_dir = tmp_path / "archive"
    job_dir = tmp_path / "job"
    archive_logs_args = ("archive", "frontend_logs", tmp_path / "*.gz", archive_dir)
    dump_landing_args = ("--dump-landing", archive_dir / "reservation_blobs.parquet")
    stream_args = (
        "stream",
        "reservations",
        archive_dir / "frontend_logs.parquet",
        job_dir,
        *dump_landing_args,
    )

    (tmp_path / "dump.txt").write_text(builders.blob())
    builders.write_gzip(tmp_path / "monday.gz", [builders.request("HLPAR001"), ""])
    assert (
        run("archive", "reservation_blobs", tmp_path / "dump.txt", archive_dir)
        == "archived 1 new files\n"
    )
    assert run(*archive_logs_args) == "archived 1 new files\n"
    run(*stream_args)
    assert ReservationStream(spark, str(job_dir)).result().isEmpty()

    builders.write_gzip(tmp_path / "tuesday.gz", [builders.booking_line()])
    assert [run(*archive_logs_args), run(*archive_logs_args)] == [
        "archived 1 new files\n",
        "archived 0 new files\n",
    ]
    rows = sorted(frontend_logs(spark, str(archive_dir)).collect())
    assert [row.line for row in rows] == [
        builders.request("HLPAR001"),
        "",
        builders.booking_line(),
    ]
    assert "LON200" in run(*stream_args)

    run("query", "booking_reconciliation", archive_dir, "--output", tmp_path / "result")
    assert sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("HL", "1000000001", 1, 1, "matched")
    ]


def test_load_writes_tables_and_applies_blob_path_override(spark, run, tmp_path):
    response = builders.response("HLPAR001", rooms=[builders.room()])
    builders.write_gzip(
        tmp_path / "logs/a.gz",
        [builders.request("HLPAR001"), response, "HBTLCR", "other traffic"],
    )
    dump_lines = [
        builders.blob(office="FIRST"),
        builders.blob(office="LA,ST"),
        "cut short",
    ]
    (tmp_path / "dump.txt").write_text(
        "\n".join(dump_lines).replace("office_id", "agency")
    )
    load_args = (
        "load",
        f"{tmp_path}/logs/",
        tmp_path / "out",
        tmp_path / "dump.txt",
        *BLOB_PATH_OVERRIDE_ARGS,
    )
    assert "current_reservations|1|1|1|" in run(*load_args).replace(" ", "")

    def read_table(name, *columns):
        return sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / name)).select(*columns)
        )

    assert {path.name for path in (tmp_path / "out").iterdir() if path.is_dir()} == set(
        warehouse.TABLES
    )
    assert read_table("clean_blobs", "office_id") == [("FIRST",)]
    assert read_table("current_reservations", "office_id") == [("LA,ST",)]
    assert read_table("rejected_blobs", "reason") == [
        ("comma_in_value",),
        ("unparsable",),
    ]
    assert read_table("rejected_messages", "line") == [("HBTLCR",)]
    with pytest.raises(SystemExit, match="1"):
        run(*load_args)


def test_jobs_retain_tables_and_apply_blob_path_override(spark, run, tmp_path):
    lines = [
        builders.booking_line(),
        *(builders.request(key=f"K{i}:1-1") for i in range(100)),
    ]
    archive_dir = builders.write_archive(
        tmp_path / "archive",
        lines,
        [builders.blob().replace("office_id", "agency"), "{"],
    )
    for name in ("blob_quarantine", "conversation_sample", "reservations"):
        run(
            "query",
            name,
            archive_dir,
            "--keep",
            tmp_path / name,
            *BLOB_PATH_OVERRIDE_ARGS,
        )
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "blob_quarantine/clean")).select("office_id")
    ) == [("LON200",)]
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "blob_quarantine/quarantine")).select("line")
    ) == [("{",)]
    sampled = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("conversation_sample/logs/*.gz")
    )
    assert set() < set(sampled.decode().splitlines()) < set(lines)
    exported = "".join(
        file.read_text() for file in tmp_path.glob("reservations/df_reserv/part-*")
    )
    assert (
        exported
        == "D1,HL,PAR,001,LON200,A1K.RAC,A1K,RAC,WEB_1,WS,HTL,01AA/SU,2024-03-01 12:00:00\n"
    )

    for table in ("frontend_logs", "reservation_blobs"):
        spark.read.parquet(f"{archive_dir}/{table}.parquet").write.parquet(
            str(tmp_path / table)
        )
    logs_dir = tmp_path / "frontend_logs"
    dump_dir = tmp_path / "reservation_blobs"
    assert "LON200" in run(
        "stream",
        "reservation-state",
        dump_dir,
        tmp_path / "state",
        *BLOB_PATH_OVERRIDE_ARGS,
    )
    assert "LON200" in run(
        "stream",
        "reservations",
        logs_dir,
        tmp_path / "matches",
        "--dump-landing",
        dump_dir,
        *BLOB_PATH_OVERRIDE_ARGS,
    )
    assert "LON200" not in run("query", "flat_blobs", archive_dir)


def test_list_describes_the_jobs(run):
    assert "channel_funnel" in run("list")


@pytest.mark.parametrize(
    "arguments",
    [
        ("query", "no_such_job", "folder"),
        ("query", "channel_funnel", "folder", "--test-from", "2024-03-04"),
        ("query", "channel_funnel", "folder", "--keep", "tables"),
        ("diff", "no-old-run", "no-new-run"),
        ("stream", "reservations", "landing", "job"),
        ("export", "logs/", "out"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments):
    with pytest.raises(SystemExit, match="1"):
        run(*arguments)
    assert capsys.readouterr().err.startswith("staytrace: ")
