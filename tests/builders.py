"""Test data builders for log lines, blobs and archives. All offices, agents, hotels and bookings are synthetic."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 3, 1, 12)
SERVICE = '<Service id="OTA2011B_APD"><name>OTA_HotelAvail{}</name></Service><Msg EchoToken="MultiSingle" >'
SPAN = '<TimeSpan Start="2024-03-09" End="2024-03-11"><StartDateWindow DOW="Sat"/><EndDateWindow DOW="Mon"/></TimeSpan>'


def log_envelope(
    key: str = "D1:1-1", at: datetime = NOON, office: str = "PAR100"
) -> str:
    return (
        f'{at:%Y/%m/%d %H:%M:%S}.552 [PFX: FE:{key}] <OFFICEID VALUE="{office}"/><ORGANIZATION VALUE="ACME"/>'
        '<COUNTRY VALUE="FR"/><SAP NAME="WEB_1" TYPE="WS" PRODUCT="HTL"/><SIGN VALUE="01AA/SU"/>'
    )


def hotel_attributes(hotel: str) -> str:
    return f'ChainCode="{hotel[:2]}" HotelCode="{hotel}" HotelCityCode="{hotel[2:5]}"'


def request(*hotels: str, **envelope) -> str:
    hotel_refs = "".join(f"<HotelRef {hotel_attributes(hotel)}/>" for hotel in hotels)
    return f'{log_envelope(**envelope)}{SERVICE.format("RQ")}{hotel_refs}{SPAN}<GuestCount Count="2"/></Msg>'


def room(
    code: str = "A1K", status: str = "AvailableForSale", price: str = "99.00"
) -> str:
    rate = f'<Rate BookingCode="{code}.RAC" RoomType="{code} " RoomTypeCode="{code}" RatePlanCode="RAC"/>'
    return f'<RoomStay AvailabilityStatus="{status}">{rate}<Night Amount="{price}"/></RoomStay>'


def response(*hotels: str, rooms: Sequence[str] = (), **envelope) -> str:
    hotel_stays = "".join(
        f"<HotelStay><Info {hotel_attributes(hotel)}/></HotelStay>" for hotel in hotels
    )
    room_stays = f"<RoomStays>{''.join(rooms)}</RoomStays>" if rooms else ""
    return f"{log_envelope(**envelope)}{SERVICE.format('RS')}{SPAN}<HotelStays>{hotel_stays}</HotelStays>{room_stays}</Msg>"


def booking_line(number: str = "1000000001", chain: str = "HL", **envelope) -> str:
    return f"{log_envelope(**envelope)}HBTLCR'RCI+{chain}:{number}:2'"


def escape_quotes(text: str) -> str:
    return text.replace('"', '""')


def blob(
    number="1000000001",
    kind="sell   ",
    changed_at=None,
    hotel="HLPAR001",
    office="LON200",
    code="A1K",
) -> str:
    image = {
        "confirmation_number": number,
        "originator": {"office_id": office},
        "distrib_history_status": {"transaction_type": kind, "changed_at": changed_at},
        "roomstay": {
            "booking_code": f"{code}.RAC",
            "product": {"code": code},
            "rate_plan": {"code": "RAC"},
        },
    }
    record = {
        "chain_code": hotel[:2],
        "property_city": hotel[2:5],
        "property_code": hotel[5:],
        "image": image,
    }
    return escape_quotes(json.dumps(record))


def write_gzip(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def write_archive(
    folder: Path, logs: Sequence = (), blobs: Sequence = (), reports: Sequence = ()
) -> str:
    """Write the three archive tables. Each entry is a line or a ``(line, delivered_at)`` tuple."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {
        "frontend_logs": ("line_id", logs),
        "reservation_blobs": ("blob_id", blobs),
        "report_logs": ("report_id", reports),
    }
    for table, (id_column, entries) in tables.items():
        pairs = [
            entry if isinstance(entry, tuple) else (entry, NOON + timedelta(hours=6))
            for entry in entries
        ]
        columns = {
            id_column: pa.array(range(len(pairs)), pa.int64()),
            "file_name": pa.array(
                [f"{'_.é'[at.day % 3]} {at:%m:%d}+[x]%41.log.gz" for _, at in pairs],
                pa.string(),
            ),
            "delivered_at": pa.array([at for _, at in pairs], pa.timestamp("us")),
            "line": pa.array([line for line, _ in pairs], pa.string()),
        }
        if table == "frontend_logs":
            columns["node"] = pa.array(
                [("fe1", "fe2", None, "unknown")[n % 4] for n in range(len(pairs))],
                pa.string(),
            )
        pq.write_table(pa.table(columns), folder / f"{table}.parquet")
    return str(folder)
