"""Generators for small synthetic test archives with deliberately corrupted lines.

Values are sampled from low-cardinality sets and timestamps from the boundaries of every window the
jobs use, so ties, duplicate keys and boundary cases are common.
"""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from pathlib import Path

from tests import builders

HOTELS = [
    f"{chain}{city}00{n}"
    for chain in ("HL", "MC", "6C")
    for city in ("PAR", "NCE")
    for n in range(3)
]
CONFIRMATION_NUMBERS = [f"0{n:09d}" for n in range(30)] + ["1000000001", "ABCD1234"]
PRICES = ("80", "99.50", "120.00", "1000.5", "12,50", "")
BOUNDARY_SECONDS = (
    0,
    0,
    0,
    1,
    29,
    30,
    31,
    59,
    60,
    61,
    120,
    121,
    300,
    301,
    900,
    1799,
    1800,
    1801,
    3600,
    -1,
    -30,
)
DELAYS = [timedelta(hours=h) for h in (-1, 1, 1, 3, 9, 20, 24, 60)] + [
    timedelta(hours=24, microseconds=1)
]

LOG_CORRUPTIONS = [
    (r"^\d{4}", "0000"),
    (r"^\d{4}", "1500"),
    (r"^\d{4}", "9999"),
    (r"^[\d/]+", "2023/02/29"),
    (r"^[\d/]+ [\d:]+", "1970/01/01 12:00:00"),
    (r" [\d:]+\.", " 24:00:00."),
    (r":\d\d\.", ":60."),
    (r" ", "\t"),
    (r" ", "\x0b"),
    (r"^(\S+ \S+) (.*)", r"\2 \1"),
    (r"(\[PFX.*?\])(.*)", r"\2\1"),
    (r"\[PFX.*?\]", ""),
    (r"\[PFX.*?\]", "[PFX: FE]"),
    (r"\[PFX.*?\]", "[PFX: ]"),
    (r"\[PFX.*?\]", "[PFX: FE:D1]"),
    (r"\[PFX.*?\]", "[PFX: ::]"),
    (r"\[PFX.*?\]", "[PFX: FE:noDCXid:NoSeqNbFound]"),
    (r"\[PFX", "[PFX: a_b] [PFX"),
    (r"-1\]", "-01]"),
    (r"-1\]", "-1234567890]"),
    (r'OFFICEID VALUE="\w*', 'OFFICEID VALUE="'),
    (r'OFFICEID VALUE="\w*', 'OFFICEID VALUE="null'),
    (r'OFFICEID VALUE="\w*', 'OFFICEID VALUE="noOfficeIdFound'),
    (r'OFFICEID VALUE="\w*(.*)', r'OFFICEID VALUE="é🌴\1<OFFICEID VALUE="LATE-1"'),
    (r"(<SAP.*?/>)(.*)", r"\2\1"),
    (r"ACME", "OTHER"),
    (r"ACME", ""),
    (r'"FR"', '"fr"'),
    (r"WEB_1", "WEB.1"),
    (r"WEB_1", "DESK"),
    (r' TYPE="WS"', ' SUBTYPE="" TYPE="WS"'),
    (r'SU"/>', 'SU" />'),
    (r'Count="2"', 'Count="07"'),
    (r'Count="2"', 'Count="100"'),
    (r"2024-03-09", "2024-02-31"),
    (r"2024-03-09", "2024-03-08"),
    (r"2024-03-09", "2024-03-11"),
    (r"2024-03-09", "0000-03-09"),
    (r"2024-03-11", "2025-03-09"),
    (r"2024-03-11", "2025-03-10"),
    (r'"Sat"', '"SAT"'),
    (r'"Mon"', '"Tue"'),
    (r"<TimeSpan.*</TimeSpan>", ""),
    (r"<HotelRef ", "<HotelRefs><HotelRef "),
    (r'HotelCode="\w*', 'HotelCode="'),
    (r'HotelCityCode="\w*', 'HotelCityCode="LON'),
    (r'ChainCode="\w*', 'ChainCode="ZZ'),
    (r"<HotelStay>.*</HotelStay>", ""),
    (r"</HotelStays>", " </HotelStays>"),
    (r"</HotelStays>", "</HotelStay></HotelStay></HotelStays>"),
    (r"</HotelStay>", "</HotelStay></HotelStay>"),
    (r"^", "</HotelStay></HotelStays>"),
    (r"</RoomStays>.*", ""),
    (r"</RoomStays>.*", "</RoomStay></RoomStay>"),
    (r"</RoomStay>", "</RoomStay><RoomStays>"),
    (r"</RoomStay>", "</RoomStay></RoomStay>"),
    (r"<RoomStays>.*", ' AvailabilityStatus="AvailableForSale"<RoomStays'),
    (r'RoomType="[^"]*', 'RoomType=" *\t'),
    (r'RoomType="[^"]*', 'RoomType=" '),
    (r'RoomTypeCode="\w*', 'RoomTypeCode="Z**'),
    (r' RoomTypeCode="\w*"', ""),
    (r'BookingCode="[^"]*', 'BookingCode="'),
    (r'"RAC"', '"COR"'),
    (r"MultiSingle", "Other"),
    (r"$", "HBTLCR"),
    (r"$", "RCI+HL:1000000001:"),
    (r"$", "<name>OTA_HotelAvailRQ</name>"),
    (r"\[PFX.*?\](.*)", r"\1<name>OTA_HotelAvailRS</name>"),
    (r"\.552", ".552 Len="),
    (r"\.552", ".552 Len=2147483648"),
    (r"\.552", ".552 Len=00000000000512"),
]
BLOB_CORRUPTIONS = [
    (r"^(.*)$", r'"\1"'),
    (r"^(.*)$", r"[\1]"),
    (r"^(.*)$", r" \1\t"),
    (r"$", " junk"),
    (r"$", ",{}"),
    (r"^.*$", ""),
    (r"^.*$", "{}"),
    (r"sell   ", "SELL"),
    (r"sell   ", " sell"),
    (r'""1000000001""', "1000000001"),
    (r'""0\d{9}""', '""NoConfirmationNumberFound""'),
    (r'""0\d{9}""', "null"),
    (r'""0\d{9}""', '""""'),
    (r'""HL""', '""""'),
    (r'""HL""', '""NoCCFound""'),
    (r'""PAR""', "null"),
    (r"LON200", "LON,200"),
    (r"LON200", "null"),
    (r"LON200", r"\\u00e9t\\u00e9"),
    (r'\{""office_id"": ""\w*""\}', "7"),
    (r'\{""code"": ""RAC""\}', '[{""code"": ""RAC""}]'),
    (r'""RAC""', "true"),
    (
        r"^\{",
        '{""a1"": {""b"": {""c"": {""d"": {""e"": -1.5e3, ""f"": ""{1}"", """": false}}}}, ""a1.b"": {}, ',
    ),
]
REPORT_CORRUPTIONS = [
    (r"\] 1\|", "] 2|"),
    (r"\] 1\|", "]\t1||"),
    (r"\] 1\|.*", "] 1|||"),
    (r"$", "||"),
    (r"$", " [PFX: x] 1|Pricing,other|p"),
    (r"\|r1", "||r1"),
    (r",direct", ",direct,x,y"),
    (r",direct[^|]*", ""),
    (r",2024\d{4}", ",20240231"),
    (r",0\.", ",."),
    (r"FE:\w*:", "FE::"),
    (r"PAR100", "par100"),
    (r"SingleAvail", "singleavail"),
]


def _corrupt_line(
    rng: random.Random, line: str, corruptions: list[tuple[str, str]]
) -> str:
    for pattern, replacement in rng.sample(corruptions, rng.choice((0, 0, 1, 1, 2, 4))):
        line = re.sub(pattern, replacement, line, count=1)
    return line[: rng.randrange(len(line) + 1)] if rng.random() < 0.06 else line


def write_messy_archive(output_dir: Path, seed: int = 7) -> str:
    """Write two weeks of searches and bookings, skewed so that a third come from one conversation and office."""
    rng = random.Random(seed)
    logs, blobs, reports = [], [], []

    def simulate_delivery(
        rows: list, line: str, event_time: datetime, corruptions: list[tuple[str, str]]
    ) -> None:
        line = _corrupt_line(rng, line, corruptions)
        rows.extend(
            (line, event_time + rng.choice(DELAYS))
            for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2)))
        )

    for _ in range(260):
        is_crawler = rng.random() < 1 / 3
        conversation_id = "HOT" if is_crawler else f"D{rng.randrange(70)}"
        office = (
            "BOT1"
            if is_crawler
            else rng.choice(("PAR100", "PAR200", "par100", "LON200"))
        )
        start = datetime(2024, 2, 28) + timedelta(
            days=rng.randrange(13), seconds=rng.choice((0, -45, -1800, 2 * 3600))
        )
        for _ in range(rng.randrange(1, 7)):
            event_time = start + timedelta(seconds=rng.choice(BOUNDARY_SECONDS))
            key = f"{conversation_id}:{rng.choice((0, 32760, 999999900)) + rng.randrange(60 if is_crawler else 8)}-1"
            hotels = rng.sample(HOTELS, rng.choice((0, 1, 1, 1, 2, 6)))
            simulate_delivery(
                logs,
                builders.request(*hotels, key=key, at=event_time, office=office),
                event_time,
                LOG_CORRUPTIONS,
            )

            event_time += timedelta(seconds=rng.choice(BOUNDARY_SECONDS))
            statuses = rng.choices(
                ("AvailableForSale", "ClosedOut", "OnRequest"),
                (4, 2, 1),
                k=rng.randrange(4),
            )
            rooms = [
                builders.room(rng.choice(("A1K", "B2T")), status, rng.choice(PRICES))
                for status in statuses
            ]
            simulate_delivery(
                logs,
                builders.response(
                    *hotels, rooms=rooms, key=key, at=event_time, office=office
                ),
                event_time,
                LOG_CORRUPTIONS,
            )

            service = rng.choice(
                ("SingleAvail", "MultiAvail-crawling", "Pricing-sampling")
            )
            seconds = rng.choice(("0.25", "0.2501", "0.25011", "0", "3", "12.5"))
            rates = "-".join(
                rng.choices(("RAC", "COR", "GOV", "rac", ""), k=rng.randrange(5))
            )
            header = f"{service},{event_time:%Y%m%d-%H%M%S},{seconds},{office},,WEB,,2,240309,2,direct,{rates},{len(hotels)}"
            simulate_delivery(
                reports,
                f"{event_time:%Y/%m/%d %H:%M:%S} STAT [PFX: FE:{key}] 1|{header}|p|r1|r2",
                event_time,
                REPORT_CORRUPTIONS,
            )

            if hotels and rng.random() < 0.3:
                event_time += timedelta(
                    seconds=rng.choice((*BOUNDARY_SECONDS, 3 * 86400))
                )
                confirmation_number = (
                    rng.choice(CONFIRMATION_NUMBERS)
                    if rng.random() < 0.5
                    else f"0{rng.randrange(10**9):09d}"
                )
                simulate_delivery(
                    logs,
                    builders.booking_line(
                        confirmation_number,
                        hotels[0][:2],
                        key=key,
                        at=event_time,
                        office=office,
                    ),
                    event_time,
                    LOG_CORRUPTIONS,
                )
                for action in rng.choices(
                    ("sell   ", "modify ", "cancel "), (4, 1, 1), k=2
                ):
                    changed_at = rng.choice((None, event_time.isoformat()))
                    simulate_delivery(
                        blobs,
                        builders.blob(
                            confirmation_number, action, changed_at, hotels[0]
                        ),
                        event_time,
                        BLOB_CORRUPTIONS,
                    )
    for rows in (logs, blobs, reports):
        rng.shuffle(rows)
    return builders.write_archive(output_dir, logs, blobs, reports)


def write_crowded_archive(output_dir: Path, seed: int = 7) -> str:
    """Write unrelated lines that share a few keys, hotels and timestamps to exercise every tie-breaker."""
    rng = random.Random(seed)
    midnight = datetime(2024, 3, 4)
    logs, blobs, reports = [], [], []
    for _ in range(900):
        event_time = midnight + timedelta(
            seconds=rng.choice((-1801, -1801, -1771, -1, 0, 119, 120, 1921))
        )
        conversation_id = f"D{rng.randrange(25)}"
        key = rng.choice(
            (f"{conversation_id}:{rng.choice((1, 2, 9, 10))}-1",) * 9 + ("broken",)
        )
        envelope = {
            "key": key,
            "at": event_time,
            "office": rng.choice(("PAR100", "PAR200")),
        }
        hotels = rng.sample(HOTELS[:5], rng.choice((1, 1, 2)))
        confirmation_number = rng.choice(CONFIRMATION_NUMBERS)
        rooms = [
            builders.room(
                rng.choice(("A1K", "B2T")),
                rng.choice(("AvailableForSale", "ClosedOut")),
            )
            for _ in "ab"
        ]
        request = builders.request(*hotels, **envelope)
        response = builders.response(*hotels, rooms=rooms, **envelope)
        request_and_response = request + builders.SERVICE.format("RS")
        (line,) = rng.choices(
            (
                request,
                response,
                request_and_response,
                builders.booking_line(confirmation_number, **envelope),
            ),
            (4, 4, 1, 1),
        )
        line = line.replace("WEB_1", rng.choice(("WEB_1", "WEB_2")))
        logs.append(
            (_corrupt_line(rng, line, LOG_CORRUPTIONS), midnight + rng.choice(DELAYS))
        )
        if rng.random() < 0.2:
            action = rng.choice(("sell   ", "sell   ", "cancel "))
            changed_at = rng.choice((None, "", event_time.isoformat()))
            blobs.append(
                (
                    builders.blob(confirmation_number, action, changed_at, hotels[0]),
                    midnight + rng.choice(DELAYS),
                )
            )
            header = f"MultiSingle,{event_time:%Y%m%d-%H%M%S},1,{envelope['office']},,,,,,,direct,RAC-COR,1"
            reports.append(f"[PFX: FE:{key}] 1|{header}")
    return builders.write_archive(output_dir, logs, blobs, reports)
