"""Substring predicates that classify log lines by message type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

# The literal markers of the front-end log format.
REQUEST = "<name>OTA_HotelAvailRQ</name>"
RESPONSE = "<name>OTA_HotelAvailRS</name>"
SERVICE_ID = 'id="OTA2011B_APD"'
ECHO_TOKEN = 'EchoToken="MultiSingle"'
BOOKING = "HBTLCR"
BODY_START = "<Service"
CONFIRMATION_START = "RCI+"
HOTEL_REF = "<HotelRef"
HOTEL_CODE = "HotelCode="
TIME_SPAN = "TimeSpan"
TIME_SPAN_END = "</TimeSpan>"
HOTEL_START = "<HotelStay"
HOTEL_END = "</HotelStay>"
HOTEL_LIST_END = "</HotelStays>"
ROOM_LIST_START = "<RoomStays"
ROOM_END = "</RoomStay>"
ROOM_LIST_END = "</RoomStays>"
FOR_SALE = 'AvailabilityStatus="AvailableForSale"'
CLOSED_OUT = 'AvailabilityStatus="ClosedOut"'


def is_message(line: Column) -> Column:
    """Match availability requests and responses of the search service, and all booking lines."""
    is_availability = (
        line.contains(SERVICE_ID)
        & line.contains(ECHO_TOKEN)
        & (line.contains(RESPONSE) | line.contains(REQUEST))
    )
    return is_availability | line.contains(BOOKING)


def is_single_request(line: Column) -> Column:
    """Match requests that reference exactly one hotel. A ``<HotelRefs>`` wrapper counts as a second reference."""
    return (
        line.contains(REQUEST)
        & (regexp_count(line, lit(HOTEL_CODE)) == 1)
        & (regexp_count(line, lit(HOTEL_REF)) == 1)
    )


def is_sellable(line: Column) -> Column:
    """Match room lists with availability. One room available for sale qualifies the whole line."""
    return line.contains(ROOM_LIST_START) & line.contains(FOR_SALE)


def is_complete(line: Column) -> Column:
    """Match hotel lists that were logged with their closing tag and stay dates."""
    return (
        line.contains(HOTEL_START)
        & line.contains(HOTEL_LIST_END)
        & line.contains(TIME_SPAN)
    )
