"""Tests for extracting fields, XML fragments and JSON values from hand-written synthetic input."""

from datetime import date, datetime

import pytest

from staytrace.operators import blobs, reports
from staytrace.operators.extract import select_fields
from staytrace.quality.census import blob_schema_census
from tests import builders

FIELD_CASES = [
    ("dcx_id", "no prefix", "noDCXid"),
    ("dcx_id", "[PFX: a]", "noDCXid"),
    ("dcx_id", "[PFX: a:b]", "not0_1_3"),
    ("dcx_id", "[PFX: a:b:c:]", "not0_1_3"),
    ("dcx_id", "[PFX: a_:x:y] [PFX: a:b:c]", "b"),
    ("seq_nb", "[PFX: a:b:]", ""),
    ("simple_info", "[PFX: ]", ""),
    ("office_id", '<OFFICEID VALUE="A_B"/><OFFICEID VALUE="C-1"/>', "C-1"),
    ("office_id", '<OFFICEID VALUE=""/><Service><OFFICEID VALUE="C-1"/>', ""),
    ("office_id", "<Service>" + "é" * 200_000 + '<OFFICEID VALUE="FAR"/>', "FAR"),
    ("sap_type", '<SAP SUBTYPE="X" TYPE="Y"/>', "X"),
    ("sap_type", '<SAP NAME="a.b" TYPE="Y"/>', "noSAPTypeFound"),
    ("sap_name", '<Other NAME="Z"/><SAP TYPE="Y"/>', "noSAPNameFound"),
    ("sign_value", '<SIGN VALUE="AA" />', "noSignValueFound"),
    ("guest_count", '<G Count="100"/>', "-1"),
    ("guest_count", '<R RoomCount="3"/><G Count="2"/>', "3"),
    ("generate_time", "2016/13/45 99:00:00", "2016-13-45 99:00:00"),
    ("generate_time", "", "1970-01-01 12:00:00"),
    ("checkin_date", 'Start="2016-07-30T12:00"', "noCheckinDateFound"),
    ("chain_code", 'ChainCode="6C"', "noChainCodeFound"),
    ("booking_chain_code", "RCI+6C:ABCD1234:2", "6C"),
    ("confirmation_number", "RCI+HL:1234567:2", "NoConfirmationNumberFound"),
    ("message_length", "x Len=512 y", 512),
    ("message_length", "Len= Len=5", None),
    ("message_length", "Len=2147483648", None),
    ("message_length", "none", 0),
    ("service_name", builders.SERVICE.format("RQ"), "OTA_HotelAvailRQ"),
    ("service_id", builders.SERVICE.format("RQ"), "OTA2011B_APD"),
    ("echo_token", builders.SERVICE.format("RQ"), "MultiSingle"),
    ("time", "2024/03/10 02:30:00", datetime(2024, 3, 10, 2, 30)),
    ("time", "0001/01/01\t00:00:00", datetime(1, 1, 1)),
    ("time", "2024/03/10 23:59:60", None),
    ("time", "1970/01/01 12:00:00", None),
    ("second", "1969/12/31 23:59:59", -1),
    ("checkin", 'Start="1582-10-10"', date(1582, 10, 10)),
    ("checkin", 'Start="1900-02-29"', None),
    ("nights", 'Start="2024-03-09" End="2025-03-09"', 365),
    ("nights", 'Start="2024-03-09" End="2025-03-10"', None),
    ("hotel_pieces", "</HotelStays>", [""]),
    (
        "hotel_pieces",
        "a</HotelStay></HotelStay>b</HotelStay></HotelStay></HotelStays>c",
        ["a", "", "b"],
    ),
    ("hotel_count", "</HotelStay>" * 50_000 + "x</HotelStay></HotelStays>", 50_001),
    ("room_pieces", "no list", []),
    ("room_pieces", "<RoomStays", []),
    ("room_pieces", "<RoomStays>a</RoomStay>b</RoomStay>", [">a"]),
    (
        "room_pieces",
        "<RoomStays>a</RoomStay>b</RoomStay>c<RoomStays>d</RoomStay>e",
        [">a", "b"],
    ),
]


def test_extracts_fields(spark):
    lines = spark.createDataFrame(
        [(n, case[1]) for n, case in enumerate(FIELD_CASES)], "n int, line string"
    )
    rows = sorted(
        select_fields(lines, "n", *(name for name, _, _ in FIELD_CASES)).collect()
    )
    assert [(name, row[name]) for (name, _, _), row in zip(FIELD_CASES, rows)] == [
        case[::2] for case in FIELD_CASES
    ]


def test_error_names_missing_required_column(spark):
    with pytest.raises(ValueError, match="'delivered_at' is needed"):
        select_fields(spark.createDataFrame([("",)], "line string"), "is_late")


BLOB_CASES = [
    ('{"image": {"confirmation_number": "007"}}', True, "007"),
    (
        '{"image": {"confirmation_number": 123456789012345678901234567890}}',
        True,
        "123456789012345678901234567890",
    ),
    ('{"image": {"confirmation_number": {"a":[true]}}}', True, '{"a":[true]}'),
    ('{"image": {"confirmation_number": " \\u00e9 "}}', True, " é "),
    ('{"image": {"confirmation_number": ""}}', True, ""),
    ('{"image": {"confirmation_number": "1", "confirmation_number": "2"}}', True, "2"),
    ('{"image": {"confirmation_number": "1"}, "image": {}}', True, None),
    ('{"image": {"confirmation_number": "1"}, "image": 5}', True, None),
    ('{"image": {"roomstay": [1], "confirmation_number": "1"}}', True, "1"),
    ('{"image": "{\\"confirmation_number\\": 1}"}', True, None),
    ('{"image": [{"confirmation_number": "1"}]}', True, None),
    ('{"image": {"confirmation_number": "1"}} {}', False, None),
    ('{"image": {"confirmation_number": "1"}},0] junk', False, None),
    ('[{"image": {"confirmation_number": "1"}}]', False, None),
    ('{"image": {"confirmation_number": "1"}, "x": NaN}', False, None),
    ('{"image": {"confirmation_number": "1"},}', False, None),
    ("{'image': {'confirmation_number': '1'}}", False, None),
    ('{"image": {"confirmation_number": "1"}', False, None),
    ("null", False, None),
    ("", False, None),
]


def test_parses_blob_values(spark):
    lines = spark.createDataFrame(
        [(builders.escape_quotes(text), text) for text, _, _ in BLOB_CASES],
        ["line", "text"],
    )
    rows = (
        blobs.parse_transactions(lines)
        .select("text", "parsed", "confirmation_number")
        .collect()
    )
    assert [tuple(row) for row in rows] == BLOB_CASES


def test_schema_census_keeps_last_duplicate_key_and_skips_string_and_array_contents(
    spark,
):
    text = '{"k 1": 1, "k 1": {"q\\":": "{\\"x\\": 1}", "list": [{"y": 2}], "n": -0.5E+3}, "t": "true", "z": null}'
    lines = spark.createDataFrame(
        [(builders.escape_quotes(text), builders.NOON)],
        "line string, delivered_at timestamp_ntz",
    )
    assert {
        (row.path, row.json_type) for row in blob_schema_census(lines).collect()
    } == {
        ("k 1", "object"),
        ('k 1.q":', "string"),
        ("k 1.list", "array"),
        ("k 1.n", "number"),
        ("t", "string"),
        ("z", "null"),
    }


def test_parses_report_line(spark):
    header = "Pricing-sampling,20160726-144601,0.25,PAR100,,WEB,,2,160730,2,direct,RAC-COR--RAC,1"
    lines = spark.createDataFrame(
        [(f"[PFX: FE:D9:1-1] 1|{header}|HLPAR001|r1||r2|",)], "line string"
    )
    row = reports.report_services(reports.typed_reports(lines)).first()
    assert (row.service, row.office_id, row.atid, row.property_count) == (
        "Pricing-sampling",
        "PAR100",
        "",
        "1",
    )
    assert (row.property, row.room_stays, row.rate_codes) == (
        "HLPAR001",
        ["r1", "", "r2"],
        ["RAC", "COR"],
    )
    assert (row.report_time, row.seconds) == (datetime(2016, 7, 26, 14, 46, 1), 0.25)
