"""End-to-end tests for the batch ETL job, from gzipped input files to text output. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from staytrace import cli
from staytrace.plans import etl, exports
from staytrace.sources import text
from tests import builders
from tests.compare import sorted_rows

TIME = "2016/07/26 14:46:01.552"
ENVELOPE = builders.log_envelope().partition("] ")[2]
RQ = builders.SERVICE.format("RQ")
RS = builders.SERVICE.format("RS")
SPAN = builders.SPAN
ASK_1 = '<HotelRef HotelCode="HLPAR001"/>'
ASK_2 = '<HotelRef HotelCode="MCNCE002"/>'
HOTEL_1, HOTEL_2 = (
    f"<Info {builders.hotel_attributes(hotel)}/>" for hotel in ("HLPAR001", "MCNCE002")
)
STAY_1 = f"<HotelStay>{HOTEL_1}</HotelStay>"
STAY_2 = f"<HotelStay>{HOTEL_2}</HotelStay>"
OPEN = builders.room()
SHUT = '<RoomStay AvailabilityStatus="ClosedOut"></RoomStay>'

LOG_LINES = [
    # Single-hotel search: the repeated room is deduplicated, the closed room kept and the truncated room dropped.
    f'{TIME} Len=512 [PFX: FE:D1:1-1] {ENVELOPE}{RQ}{ASK_1}<GuestCount Count="2"/>',
    f"{TIME} [PFX: FE:D1:1-1] {ENVELOPE}{RS}{HOTEL_1}{SPAN}<RoomStays>{OPEN}{OPEN}{SHUT}<RoomStay Avail",
    # Multi-hotel search whose request is logged twice.
    f"{TIME} [PFX: FE:D2:1-1] {ENVELOPE}{RQ}{ASK_1}{ASK_2}",
    f"{TIME} [PFX: FE:D2:1-1] {ENVELOPE}{RQ}{ASK_1}{ASK_2}",
    f"{TIME} [PFX: FE:D2:1-1] {ENVELOPE}{RS}{SPAN}<HotelStays>{STAY_1}{STAY_2}</HotelStays>",
    # Messages with no join key match each other, and a room at the very end of a line is dropped.
    f'[PFX: FE] <COUNTRY VALUE=""/>{RQ}{ASK_1}',
    f"{TIME} {ENVELOPE}{RS}{HOTEL_1}{SPAN}<RoomStays>{OPEN}{SHUT}",
    # An unmatched response is classified as multi-hotel, and the space after its last hotel yields an extra row.
    f"{TIME} [PFX: FE:D1:2-1] {ENVELOPE}{RS}{SPAN}<HotelStays>{STAY_2} </HotelStays>",
    # A truncated hotel list yields no rows.
    f"{TIME} [PFX: FE:D3:1-1] {ENVELOPE}{RS}{SPAN}<HotelStays>{STAY_1}<HotelSt",
    # These two lines are deduplicated into one booking event.
    f"{TIME} [PFX: FE:D1:3-1] {ENVELOPE}HBTLCR'RCI+HL:1000000001:2'",
    f"{TIME} [PFX: FE:D1:4-1] {ENVELOPE}HBTLCR'RCI+HL:1000000001:2'",
    # A line that is both a booking and a request, followed by a request for another service.
    f"{TIME} [PFX: FE:D4] {ENVELOPE}HBTLCR <name>OTA_HotelAvailRQ</name>",
    f"{TIME} [PFX: FE:D5:1-1] {ENVELOPE}<name>OTA_HotelAvailRQ</name>{ASK_1}",
]
DUMP_LINES = [
    builders.blob(),
    builders.blob(hotel="MCNCE002", office="", code="B2T").replace(
        "rate_plan", "other"
    ),
    builders.blob(kind="sell"),
    builders.blob(number="1000000009"),
    builders.blob()[:90],
]

MARKET = "PAR100,ACME,FR"
DATES = "2024-03-09,Sat,2024-03-11,Mon"
TAIL = "2016-07-26 14:46:01"
CHANNEL = "WEB_1,WS,HTL,01AA/SU"
EXPECTED = {
    "singleAvailRQ": [
        f"D1,1-1,2,{MARKET},{CHANNEL},{TAIL},isSingleRQ",
        "noDCXid,NoSeqNbFound,-1,noOfficeIdFound,noOrganizationFound,,noSAPNameFound,noSAPTypeFound,"
        "noSAPProductFound,noSignValueFound,1970-01-01 12:00:00,isSingleRQ",
    ],
    "multiAvailRQ": [
        f"D2,1-1,-1,{MARKET},{CHANNEL},{TAIL},isNotSingleRQ",
        f"D2,1-1,-1,{MARKET},{CHANNEL},{TAIL},isNotSingleRQ",
        f"not0_1_3,NoSeqNbFound,-1,{MARKET},{CHANNEL},{TAIL},isNotSingleRQ",
    ],
    "singleAvailRS": [
        f"D1,1-1,{MARKET},PAR,HLPAR001,HL,{DATES},{CHANNEL},A1K.RAC,A1K ,A1K,RAC,{TAIL}",
        f"D1,1-1,{MARKET},PAR,HLPAR001,HL,{DATES},{CHANNEL},"
        f"noBookingCodeFound,noRoomTypeFound,noRoomTypeFound,noRateCodeFound,{TAIL}",
        f"noDCXid,NoSeqNbFound,{MARKET},PAR,HLPAR001,HL,{DATES},{CHANNEL},A1K.RAC,A1K ,A1K,RAC,{TAIL}",
    ],
    "multiSingleRS": [
        f"D1,2-1,{MARKET},NCE,MCNCE002,MC,{DATES},{CHANNEL},{TAIL}",
        f"D1,2-1,{MARKET},noCityCodeFound,noPropertyIdFound,noChainCodeFound,{DATES},{CHANNEL},{TAIL}",
        f"D2,1-1,{MARKET},NCE,MCNCE002,MC,{DATES},{CHANNEL},{TAIL}",
        f"D2,1-1,{MARKET},PAR,HLPAR001,HL,{DATES},{CHANNEL},{TAIL}",
    ],
    "df_reserv": [
        f"D1,HL,NCE,002,,B2T.RAC,B2T,null,{CHANNEL},{TAIL}",
        f"D1,HL,PAR,001,LON200,A1K.RAC,A1K,RAC,{CHANNEL},{TAIL}",
    ],
}


@pytest.fixture
def arguments(tmp_path):
    """Write the inputs, plus files that the log prefix must exclude, and return the job's three arguments."""
    builders.write_gzip(tmp_path / "logs/fe-1.gz", LOG_LINES[::2])
    builders.write_gzip(tmp_path / "logs/fe-2.gz", LOG_LINES[1::2])
    builders.write_gzip(tmp_path / "logs/other.gz", LOG_LINES)
    builders.write_gzip(tmp_path / "logs/fe-folder.gz/inner.gz", LOG_LINES)
    (tmp_path / "logs/fe-3.txt").write_text("\n".join(LOG_LINES))
    (tmp_path / "dump.txt").write_text("\n".join(DUMP_LINES))
    return [f"{tmp_path}/logs/fe-", f"{tmp_path}/out", f"{tmp_path}/dump.txt"]


def read_output_lines(output_dir):
    def read_lines(folder):
        return [
            line
            for part in Path(output_dir, folder).glob("part-*")
            for line in part.read_text().splitlines()
        ]

    return {folder: sorted(read_lines(folder)) for folder in etl.FOLDERS}


def get_modification_times(folder):
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*")}


def test_writes_one_file_per_folder_with_the_expected_lines(spark, arguments):
    assert etl.run_etl(spark, *arguments) == list(etl.FOLDERS)
    assert read_output_lines(arguments[1]) == EXPECTED
    assert len(list(Path(arguments[1]).glob("*/part-*"))) == 5


def test_fails_before_writing_when_output_folder_exists(spark, arguments):
    Path(arguments[1], etl.RESERVATIONS).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        etl.run_etl(spark, *arguments)
    assert [folder.name for folder in Path(arguments[1]).iterdir()] == [
        etl.RESERVATIONS
    ]


def test_fails_when_prefix_matches_no_files(spark, arguments):
    with pytest.raises(FileNotFoundError):
        etl.run_etl(spark, arguments[0] + "typo", *arguments[1:])


def test_resume_completes_failed_run(spark, arguments, monkeypatch):
    output_dir = Path(arguments[1])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk on fire"):
        for export in ("room_offers", "hotel_offers", "reservations"):
            patch.setattr(
                exports,
                export,
                lambda logs, *_: logs.select(raise_error("disk on fire").alias("x")),
            )
        etl.run_etl(spark, *arguments)
    (output_dir / etl.ROOM_OFFERS).mkdir(exist_ok=True)
    (output_dir / etl.ROOM_OFFERS / "part-00000.txt").write_text("D1,1-1,PAR1")
    assert etl.finished_folders(spark, str(output_dir)) == [
        etl.SINGLE_REQUESTS,
        etl.MULTI_REQUESTS,
    ]
    with pytest.raises(FileNotFoundError):
        etl.written_lines(spark, str(output_dir))

    completed_mtimes = get_modification_times(output_dir / etl.SINGLE_REQUESTS)
    assert etl.run_etl(spark, *arguments, resume=True) == [
        etl.ROOM_OFFERS,
        etl.HOTEL_OFFERS,
        etl.RESERVATIONS,
    ]
    assert read_output_lines(output_dir) == EXPECTED
    assert get_modification_times(output_dir / etl.SINGLE_REQUESTS) == completed_mtimes

    all_mtimes = get_modification_times(output_dir)
    assert etl.run_etl(spark, *arguments, resume=True) == []
    assert get_modification_times(output_dir) == all_mtimes
    with pytest.raises(ValueError, match="other inputs"):
        etl.run_etl(spark, arguments[0] + "1", *arguments[1:], resume=True)


@pytest.mark.parametrize("changed", ["logs/fe-1.gz", "logs/fe-new.gz", "dump.txt"])
def test_resume_rejects_changed_inputs(spark, arguments, tmp_path, changed):
    etl.run_etl(spark, *arguments, folders=[etl.SINGLE_REQUESTS])
    builders.write_gzip(tmp_path / changed, LOG_LINES)
    with pytest.raises(ValueError, match="other inputs"):
        etl.run_etl(spark, *arguments, resume=True)
    assert etl.finished_folders(spark, arguments[1]) == [etl.SINGLE_REQUESTS]


def test_diff_reports_changes_between_runs(spark, tmp_path):
    for run, parts in {
        "old": ["a\nb\nb\n", "gone\nsame\n"],
        "new": ["same\nb\nA\n", "a\n"],
    }.items():
        for folder in etl.FOLDERS:
            (tmp_path / run / folder).mkdir(parents=True)
            (tmp_path / run / folder / etl.FINISHED_MARKER).touch()
        for index, part in enumerate(parts):
            (tmp_path / run / etl.ROOM_OFFERS / f"part-{index}.txt").write_text(part)
    old_dir = str(tmp_path / "old")
    new_dir = str(tmp_path / "new")
    assert sorted_rows(etl.run_differences(spark, old_dir, new_dir)) == [
        (etl.ROOM_OFFERS, "A", 0, 1, "added"),
        (etl.ROOM_OFFERS, "b", 2, 1, "recounted"),
        (etl.ROOM_OFFERS, "gone", 1, 0, "removed"),
    ]
    assert etl.run_differences(spark, new_dir, new_dir).isEmpty()


def test_cli_reads_dump_with_custom_json_paths(spark, arguments, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    Path(arguments[2]).write_text("\n".join(DUMP_LINES).replace("office_id", "agency"))
    cli.main(
        [
            "export",
            *arguments,
            "--many-files",
            "--blob-path",
            "office_id=image.originator.agency",
        ]
    )
    assert read_output_lines(arguments[1]) == EXPECTED
    with pytest.raises(SystemExit, match="1"):
        cli.main(["export", *arguments])


def test_oversized_gzip_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "SMALLEST_SHARE", 1000)
    builders.write_gzip(tmp_path / "huge.gz", map(str, range(5000)))
    builders.write_gzip(tmp_path / "tiny.gz", ["", "x"])
    lines = text.read_files(spark, text.log_files(spark, f"{tmp_path}/"))
    partition_sizes = [
        row["count"] for row in lines.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5002 and max(partition_sizes) < 1500
    assert lines.select("line_id").distinct().count() == 5002


@pytest.mark.parametrize("smallest_share", [100, 10**9])
def test_line_ids_are_ordered_by_file_name_and_position(
    spark, tmp_path, monkeypatch, settings, smallest_share
):
    monkeypatch.setattr(text, "SMALLEST_SHARE", smallest_share)
    monkeypatch.setattr(text, "FILES_PER_SCAN", 2)
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    builders.write_gzip(tmp_path / "a.gz", map(str, range(5)))
    builders.write_gzip(tmp_path / "b é+%41.gz", map(str, range(5, 9000)))
    (tmp_path / "c.txt").write_text("\n".join(map(str, range(9000, 11_000))))
    builders.write_gzip(tmp_path / "d.gz", map(str, range(11_000, 11_050)))
    lines = sorted(
        text.read_files(
            spark, text.find_files(spark, f"{tmp_path}/*"), first_id=77
        ).collect()
    )
    assert [int(row.line) for row in lines] == list(range(11_050))
    assert lines[0].line_id >= 77 and len({row.line_id for row in lines}) == len(lines)


def test_rejects_hidden_files_and_unsupported_file_names(spark, tmp_path):
    for name in ("a.gz", "_b.gz", ".c.gz"):
        builders.write_gzip(tmp_path / name, [name])
    with pytest.raises(ValueError, match=r"/\.c\.gz, .*/_b\.gz"):
        text.scan_logs(spark, f"{tmp_path}/")
    assert sorted_rows(text.scan_logs(spark, f"{tmp_path}/", skip_hidden=True)) == [
        ("a.gz",)
    ]
    builders.write_gzip(tmp_path / "12:00.gz", [])
    with pytest.raises(ValueError, match="colon"):
        text.scan_logs(spark, f"{tmp_path}/")


def test_diff_does_not_shuffle_unchanged_lines(spark, tmp_path, shuffled_rows):
    for run in ("old", "new"):
        for folder in etl.FOLDERS:
            (tmp_path / run / folder).mkdir(parents=True)
            (tmp_path / run / folder / etl.FINISHED_MARKER).touch()
        (tmp_path / run / etl.ROOM_OFFERS / "part-0.txt").write_text(
            "".join(f"{n}\n" for n in range(5000))
        )
    (tmp_path / "old" / etl.SINGLE_REQUESTS / "part-0.txt").write_text("moved\n")
    (tmp_path / "new" / etl.MULTI_REQUESTS / "part-0.txt").write_text("moved\n")
    differences = etl.run_differences(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    )
    assert shuffled_rows(differences.collect) < 20
    assert sorted_rows(differences) == [
        (etl.MULTI_REQUESTS, "moved", 0, 1, "added"),
        (etl.SINGLE_REQUESTS, "moved", 1, 0, "removed"),
    ]


def test_deduplicates_offers_without_shuffling_every_row(spark, shuffled_rows):
    hotels = [f"HLPAR{number}" for number in range(300)]
    lines = [
        builders.response(*hotels[:200], hotels[0]),
        builders.response(*hotels[100:]),
    ] * 2
    lines += [
        builders.response(*hotel_codes, key="broken")
        for hotel_codes in (hotels[:2], hotels[1:3] * 2)
    ]
    offers = exports.hotel_offers(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    assert shuffled_rows(offers.collect) < 30
    expected = [("D1", hotel) for hotel in hotels] + [
        ("not0_1_3", hotel) for hotel in hotels[:3]
    ]
    assert sorted(sorted_rows(offers.select("dcx_id", "property_id"))) == sorted(
        expected
    )
