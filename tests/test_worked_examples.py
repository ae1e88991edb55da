"""Test queries against hand-calculated results on small archives. All log lines and blobs are synthetic."""

import json
from datetime import date, timedelta

from staytrace.analytics import queries as analytics
from staytrace.operators import queries as operators
from staytrace.plans import queries as plans
from tests import builders
from tests.builders import NOON
from tests.compare import assert_matches_reference_sql, sorted_rows


def test_blob_values_preserve_raw_json_text(spark, tmp_path):
    literals = [
        "1.50",
        "1e3",
        "12345678.5",
        "12345678901234567890.5",
        "1e999",
        "-0.0",
        "123456789012345678901",
        "-17",
    ]
    literals += [
        "true",
        '{"a": 1.50, "b":{ }, "c": "x,,]"}',
        "[ 1.0e0,[] , null]",
        "{}",
        "[ ]",
    ]
    cases = {text: text for text in literals} | {
        '"1.50"': "1.50",
        '"[a,,b"': "[a,,b",
        "null": None,
    }
    template = '{"chain_code":%s, "other":2.50, "property_city":"P,,R", "image":{"roomstay":{"product":{"code":%s}}}}'
    archive = builders.write_archive(
        tmp_path,
        blobs=[builders.escape_quotes(template % (text, text)) for text in cases],
    )
    expected = sorted(((value, "P,,R", value) for value in cases.values()), key=repr)
    for flat_df in (
        operators.flat_blobs(spark, archive),
        operators.flatten_blobs(spark, archive),
    ):
        assert (
            sorted(
                sorted_rows(
                    flat_df.select("chain_code", "property_city", "product_code")
                ),
                key=repr,
            )
            == expected
        )
    nested_df = operators.parse_blobs(spark, archive).filter(
        "parsed AND image.originator IS NULL"
    )
    result_df = nested_df.select(
        "chain_code", "property_city", "image.roomstay.product.code"
    )
    assert sorted(sorted_rows(result_df), key=repr) == expected


def test_price_bands_use_lowest_nightly_rate_of_available_rooms(spark, tmp_path):
    two_night_room = builders.room(price='200.00"/><Night Amount="50.00')
    hotel_rooms = {
        "HLPAR001": [
            two_night_room,
            builders.room(price="80"),
            builders.room(status="ClosedOut", price="1"),
        ],
        "HLPAR002": [builders.room(price="70.12345")],
        "HLPAR003": [builders.room(price="12345678901")],
    }
    lines = [
        builders.request("HLPAR001"),
        *(
            builders.response(hotel, rooms=rooms)
            for hotel, rooms in hotel_rooms.items()
        ),
    ]
    bands_df = analytics.city_price_bands(
        spark, builders.write_archive(tmp_path, lines)
    )
    assert sorted_rows(bands_df) == [
        ("PAR", date(2024, 3, 4), 3, 3, 50.0, 70.12345, 12345678901.0)
    ]


def test_sales_are_deduplicated_and_matched_to_earliest_booking_line(spark, tmp_path):
    later = NOON + timedelta(hours=1)
    lines = [
        builders.booking_line(key="AGAIN:1-1", at=later),
        builders.booking_line(),
        builders.booking_line("1000000002", "MC"),
    ]
    blobs = [
        builders.blob(),
        builders.blob(),
        builders.blob(kind="cancel "),
        builders.blob("1000000002"),
    ]
    blobs += [builders.blob("1000000003"), builders.blob("1000000003", "modify ")]
    blobs += [builders.blob("1000000004", "cancel ")]
    sales_df = analytics.sale_outcomes(
        spark, builders.write_archive(tmp_path, lines, blobs)
    )
    assert sorted_rows(
        sales_df.select("confirmation_number", "dcx_id", "booked_at", "outcome")
    ) == [
        ("1000000001", "D1", NOON, "cancelled"),
        ("1000000002", None, None, "sold"),
        ("1000000003", None, None, "modified"),
    ]


def test_booking_failure_rate_with_one_failure_in_four(spark, tmp_path):
    lines = [
        *(builders.booking_line(f"100000000{number}") for number in range(3)),
        builders.booking_line("short"),
    ]
    ((*_, rate),) = sorted_rows(
        analytics.booking_failure_rates(spark, builders.write_archive(tmp_path, lines))
    )
    assert rate == 0.25


def test_booking_pace_reflects_modifications_and_cancellations(spark, tmp_path):
    def make_blob(
        confirmation_number, kind, day, start="2024-04-01", nights=1, time="10:00:00"
    ):
        stay = builders.escape_quotes(
            f'"roomstay": {{"start_date": "{start}", "nights": {json.dumps(nights)}, '
        )
        return builders.blob(
            confirmation_number, kind, f"2024-03-{day:02}T{time}"
        ).replace('""roomstay"": {', stay)

    blobs = [
        make_blob("A", "sell   ", 1, nights=2),
        make_blob("A", "modify ", 3, "2024-04-02"),
        make_blob("A", "cancel ", 5),
    ]
    blobs += [
        make_blob("B", "cancel ", 1),
        make_blob("B", "sell   ", 1, nights="001"),
        make_blob("B", "ignore ", 2),
    ]
    blobs += [
        make_blob("C", "cancel ", 2, time="11:00:00"),
        make_blob("C", "sell   ", 2),
    ]
    blobs += [
        make_blob("D", "sell   ", 1, nights=366),
        make_blob("E", "sell   ", 1, "2024-02-30"),
    ]
    blobs += [
        make_blob("F", "sell   ", 1, time="24:00:00"),
        make_blob("G", "modify ", 4, "9999-12-31", 3),
    ]
    archive = builders.write_archive(tmp_path, blobs=blobs)
    pace_df = analytics.booking_pace(spark, archive)
    assert [
        (str(night), as_of.day, *metrics)
        for _, night, as_of, *metrics in sorted_rows(pace_df)
    ] == [
        ("2024-04-01", 1, 2, 2),
        ("2024-04-01", 3, 1, -1),
        ("2024-04-02", 1, 1, 1),
        ("2024-04-02", 5, 0, -1),
        ("9999-12-31", 4, 1, 1),
    ]
    assert_matches_reference_sql(pace_df, "booking_pace", archive)


def test_search_document_flags_booked_room(spark, tmp_path):
    response = builders.response(
        "HLPAR001", rooms=[builders.room("B2T"), builders.room("A1K")]
    )
    lines = [
        builders.request("HLPAR001"),
        builders.request("HLPAR001"),
        response,
        builders.booking_line(key="D1:2-1"),
    ]
    archive = builders.write_archive(tmp_path / "archive", lines, [builders.blob()])
    plans.search_documents(spark, archive, str(tmp_path / "out"))
    document = json.loads(
        "".join(file.read_text() for file in tmp_path.glob("out/searches/*.json"))
    )
    assert (document["dcx_id"], len(document["requests"]), document["hotels"]) == (
        "D1",
        1,
        [],
    )
    rooms = [
        (room["booking_code"], room["nights"], room["booked"])
        for room in document["rooms"]
    ]
    assert rooms == [("A1K.RAC", 2, True), ("B2T.RAC", 2, False)]
