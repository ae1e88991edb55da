"""Command-line interface: ``python -m staytrace COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staytrace import catalog
from staytrace.operators.blobs import BLOB_PATHS, PATHS_SETTING
from staytrace.plans import etl, warehouse
from staytrace.plans.ingest import MessageStore
from staytrace.runtime import setting
from staytrace.session import build_session
from staytrace.sources import archive
from staytrace.sources.text import find_files
from staytrace.streaming.exports import (
    OfferStream,
    RequestStream,
    ReservationStream,
    RoomOfferStream,
    StateStream,
)
from staytrace.streaming.monitors import (
    AvailabilityStream,
    ChannelWindowStream,
    UnansweredStream,
    VisitStream,
)
from staytrace.streaming.runner import blob_stream, log_stream

STREAMS = {
    "requests": RequestStream,
    "room-offers": RoomOfferStream,
    "offers": OfferStream,
    "reservations": ReservationStream,
    "reservation-state": StateStream,
    "channel-windows": ChannelWindowStream,
    "visits": VisitStream,
    "unanswered": UnansweredStream,
    "availability": AvailabilityStream,
}


@contextmanager
def _spark_session(args: argparse.Namespace) -> Iterator[SparkSession]:
    """Yield a Spark session configured with the command's ``--blob-path`` overrides."""
    spark = build_session(args.master)
    paths = ",".join(getattr(args, "blob_path", []))
    with setting(spark, PATHS_SETTING, paths) if paths else nullcontext():
        yield spark


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _export(args: argparse.Namespace) -> None:
    with _spark_session(args) as spark:
        written = etl.run_etl(
            spark,
            args.log_prefix,
            args.output_dir,
            args.dump_path,
            folders=args.only or etl.FOLDERS,
            single_file=not args.many_files,
            resume=args.resume,
            skip_hidden=args.skip_hidden,
        )
    print(f"wrote {', '.join(written) or 'nothing'}")


def _diff(args: argparse.Namespace) -> None:
    with _spark_session(args) as spark:
        _write_or_show(
            etl.run_differences(spark, args.old_dir, args.new_dir), args.output
        )


def _load(args: argparse.Namespace) -> None:
    with _spark_session(args) as spark:
        warehouse.load_warehouse(
            spark,
            args.log_prefix,
            args.output_dir,
            args.dump_path,
            skip_hidden=args.skip_hidden,
        )
        _write_or_show(warehouse.table_summary(spark, args.output_dir))


def _ingest(args: argparse.Namespace) -> None:
    with _spark_session(args) as spark:
        print(
            f"loaded {MessageStore(spark, args.store).load(args.log_prefix, args.skip_hidden)} new files"
        )


def _archive(args: argparse.Namespace) -> None:
    with _spark_session(args) as spark:
        files = find_files(spark, args.pattern, args.skip_hidden)
        print(
            f"archived {archive.archive_files(spark, files, args.data_dir, args.table)} new files"
        )


def _list(args: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(query)}"
            for name, query in catalog.queries().items()
        )
    )


def _query(args: argparse.Namespace) -> None:
    query = catalog.queries().get(args.name)
    if query is None:
        raise ValueError(f"no job is named {args.name!r}; see 'staytrace list'")
    flags = {"test_from": "--test-from", "output_dir": "--keep"}
    options = {name: value for name in flags if (value := getattr(args, name))}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no {flags[min(unsupported)]}")
    with _spark_session(args) as spark:
        _write_or_show(query(spark, args.data_dir, **options), args.output)


def _stream(args: argparse.Namespace) -> None:
    job_class = STREAMS[args.name]
    if (job_class is ReservationStream) != bool(args.dump_landing):
        raise ValueError(
            "--dump-landing goes with the reservations stream, and only with it"
        )
    with _spark_session(args) as spark:
        job = job_class(spark, args.path)
        read_stream = blob_stream if job_class is StateStream else log_stream
        dump_streams = (
            [blob_stream(spark, args.dump_landing)] if args.dump_landing else []
        )
        job.start(
            read_stream(spark, args.landing), *dump_streams, interval=args.every
        ).awaitTermination()
        _write_or_show(job.result())


def _validate_blob_path(text: str) -> str:
    column, _, path = text.partition("=")
    if column not in BLOB_PATHS or not path:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=JSON.PATH with a column out of {', '.join(BLOB_PATHS)}"
        )
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staytrace", description="Spark jobs over hotel search and booking logs."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    files, dump, output = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    files.add_argument(
        "--skip-hidden",
        action="store_true",
        help="leave out files named _* or .* instead of failing",
    )
    dump.add_argument(
        "--blob-path",
        action="append",
        default=[],
        type=_validate_blob_path,
        metavar="COLUMN=JSON.PATH",
    )
    output.add_argument(
        "--output", help="write the result as Parquet instead of showing its first rows"
    )

    export = commands.add_parser(
        "export", parents=[files, dump], help="write the five text exports"
    )
    export.add_argument(
        "log_prefix", help="reads LOG_PREFIX*.gz, so end a folder with a slash"
    )
    export.add_argument("output_dir")
    export.add_argument("dump_path", nargs="?", help=f"needed for {etl.RESERVATIONS}")
    export.add_argument(
        "--only",
        action="append",
        choices=etl.FOLDERS,
        help="write just this folder; repeatable",
    )
    export.add_argument(
        "--many-files", action="store_true", help="write each folder in parallel"
    )
    export.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )
    export.set_defaults(run=_export)

    diff = commands.add_parser(
        "diff", parents=[output], help="compare the exports of two runs line by line"
    )
    diff.add_argument("old_dir")
    diff.add_argument("new_dir")
    diff.set_defaults(run=_diff)

    load = commands.add_parser(
        "load",
        parents=[files, dump],
        help="write the analysts' tables and their quarantines",
    )
    load.add_argument("log_prefix")
    load.add_argument("output_dir")
    load.add_argument("dump_path")
    load.set_defaults(run=_load)

    ingest = commands.add_parser(
        "ingest",
        parents=[files],
        help="load new log files into the stored message table",
    )
    ingest.add_argument("log_prefix")
    ingest.add_argument("store")
    ingest.set_defaults(run=_ingest)

    archive_cmd = commands.add_parser(
        "archive", parents=[files], help="add new text files to a table of the archive"
    )
    archive_cmd.add_argument("table", choices=archive.SCHEMAS)
    archive_cmd.add_argument("pattern", help="a glob of plain or gzipped text files")
    archive_cmd.add_argument("data_dir")
    archive_cmd.set_defaults(run=_archive)

    commands.add_parser("list", help="list the jobs that 'query' can run").set_defaults(
        run=_list
    )

    query = commands.add_parser(
        "query",
        parents=[dump, output],
        help="run a job over a folder of archive tables",
    )
    query.add_argument("name")
    query.add_argument("data_dir")
    query.add_argument(
        "--keep",
        dest="output_dir",
        help="for loads: a new folder in which their tables stay",
    )
    query.add_argument(
        "--test-from",
        type=date.fromisoformat,
        help="for models: the first day not to learn from",
    )
    query.set_defaults(run=_query)

    stream = commands.add_parser(
        "stream", parents=[dump], help="run a streaming job over arriving Parquet files"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "landing", help="where log files arrive, or dump files for reservation-state"
    )
    stream.add_argument("path", help="where the job keeps its tables and its progress")
    stream.add_argument("--dump-landing", help="where dump files arrive")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else stop when caught up",
    )
    stream.set_defaults(run=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it rejects its arguments, print an error message and exit with status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"staytrace: {error}\n")
