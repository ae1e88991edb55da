"""Log field definitions: extraction regexes and placeholders for missing values.

Lines are often truncated, so fields are extracted with regexes instead of an XML parser. A value is
capture group 1 of the first match, case-sensitive and untrimmed. It is *known* unless it is null, empty or
one of its field's placeholders.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)


class RegexField(NamedTuple):
    """A regex with one capture group, and the placeholder to use when it does not match."""

    pattern: str
    placeholder: str | None

    def find(self, text: Column) -> Column:
        """Return the first match in ``text``, or the placeholder if there is none. Empty matches are preserved."""
        return coalesce(get(self.find_all(text), 0), lit(self.placeholder))

    def find_all(self, text: Column) -> Column:
        """Return all matches in ``text`` as an array."""
        return regexp_extract_all(text, lit(self.pattern), 1)

    def find_in_line(self, line_head: Column, line: Column) -> Column:
        """Return the same value as ``find(line)``, searching ``line_head`` first as a fast path.

        Spark decodes the string again for each regex, which costs more than the search itself. ``line_head``
        must be a prefix of the line that ends just before a ``<``, so that no match spans the boundary.
        """
        return coalesce(
            nullif(regexp_extract(line_head, self.pattern, 1), lit("")), self.find(line)
        )


# Patterns and placeholders for the log format. Downstream consumers of the exports rely on these exact strings.
PREFIX = RegexField(r"\[PFX:\s([0-9a-zA-Z#$:\-/]*)\]", None)
SAP_ELEMENT = RegexField(r'(<SAP\s[A-Za-z0-9\s"=_\-$#/]*/>)', "")
LOG_TIME = RegexField(
    r"([0-9]{4}/[0-9]{2}/[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2})", "1970-01-01 12:00:00"
)
POINT_OF_SALE = {
    "office_id": RegexField(r'<OFFICEID VALUE="([A-Za-z0-9\-]*)"', "noOfficeIdFound"),
    "organization": RegexField(
        r'<ORGANIZATION VALUE="([A-Za-z0-9\-]*)"', "noOrganizationFound"
    ),
    "country": RegexField(r'<COUNTRY VALUE="([A-Za-z0-9\-]*)"', "noCountryFound"),
    "sign_value": RegexField(
        r'<SIGN VALUE="([A-Za-z0-9_\-$#/]*)"/>', "noSignValueFound"
    ),
}
SAP = {
    "sap_name": RegexField(r'NAME="([A-Za-z0-9_\-$#/]*)"', "noSAPNameFound"),
    "sap_type": RegexField(r'TYPE="([A-Za-z0-9_\-$#/]*)"', "noSAPTypeFound"),
    "sap_product": RegexField(r'PRODUCT="([A-Za-z0-9_\-$#/]*)"', "noSAPProductFound"),
}
GUESTS = {
    "guest_count": RegexField(r'Count="([0-9]{1,2})"/>', "-1"),
}
STAY = {
    "checkin_date": RegexField(
        r'Start="([0-9]{4}-[0-9]{2}-[0-9]{2})"', "noCheckinDateFound"
    ),
    "checkin_dow": RegexField(
        r'StartDateWindow DOW="([A-Za-z]{3})"', "noCheckinDayFound"
    ),
    "checkout_date": RegexField(
        r'End="([0-9]{4}-[0-9]{2}-[0-9]{2})"', "noCheckoutDateFound"
    ),
    "checkout_dow": RegexField(
        r'EndDateWindow DOW="([A-Za-z]{3})"', "noCheckoutDayFound"
    ),
}
PROPERTY = {
    "city_code": RegexField(r'HotelCityCode="([A-Z]{3})"', "noCityCodeFound"),
    "property_id": RegexField(r'HotelCode="([A-Z0-9]*)"', "noPropertyIdFound"),
    "chain_code": RegexField(r'ChainCode="([A-Z]{2})"', "noChainCodeFound"),
}
ROOM = {
    "booking_code": RegexField(
        r'BookingCode="([a-zA-Z0-9.#*:]*)"', "noBookingCodeFound"
    ),
    "room_type": RegexField(r'RoomType="([A-Z0-9*\s]*)"', "noRoomTypeFound"),
    "room_type_code": RegexField(r'RoomTypeCode="([A-Z0-9*]*)"', "noRoomTypeFound"),
    "rate_code": RegexField(r'RatePlanCode="([A-Z0-9]*)"', "noRateCodeFound"),
}
CONFIRMATION = {
    "booking_chain_code": RegexField(
        r"RCI\+([0-9A-Z]{2,3}):[0-9A-Z]{8,}:", "NoCCFound"
    ),
    "confirmation_number": RegexField(
        r"RCI\+[0-9A-Z]{2,3}:([0-9A-Z]{8,}):", "NoConfirmationNumberFound"
    ),
}
NIGHT_PRICE = RegexField(r'<Night Amount="([0-9]+(?:\.[0-9]+)?)"', None)
DECLARED_LENGTH = RegexField(r"Len=([0-9]*)", "0")
SERVICE = {
    "service_name": RegexField(
        r"<name>([A-Za-z0-9_]*)</name></Service>", "noServiceNameFound"
    ),
    "service_id": RegexField(r'\sid="([A-Z0-9_]*)"><name>', "noServiceIdFound"),
    "echo_token": RegexField(r'\sEchoToken="([A-Za-z0-9_]*)"\s', "noEchoTokenFound"),
}
REPORT_SERVICE = RegexField(
    r"((?:SingleAvail|Pricing|MultiAvail|MultiSingle)(?:-sampling|-crawling)?)",
    "noServiceNameFound",
)
NO_INFO = "noSimpleInfo"
NO_CONVERSATION = "noDCXid"
NO_SEQUENCE = "NoSeqNbFound"
MALFORMED_PREFIX = "not0_1_3"

PLACEHOLDERS: dict[str, tuple[str, ...]] = {
    "simple_info": (NO_INFO, MALFORMED_PREFIX),
    "dcx_id": (NO_CONVERSATION, MALFORMED_PREFIX),
    "seq_nb": (NO_SEQUENCE,),
    "generate_time": (LOG_TIME.placeholder,),
    **{
        name: (field.placeholder,)
        for group in (
            POINT_OF_SALE,
            SAP,
            GUESTS,
            STAY,
            PROPERTY,
            ROOM,
            CONFIRMATION,
            SERVICE,
        )
        for name, field in group.items()
    },
}


def known(*names: str) -> Column:
    """Check that none of the given columns is null, empty or one of its field's placeholders."""
    return reduce(
        and_,
        (
            col(name).isNotNull() & ~col(name).isin("", *PLACEHOLDERS[name])
            for name in names
        ),
    )


def null_if_unknown(col_name: str) -> Column:
    """Replace empty and placeholder values with null so that aggregates ignore them."""
    return when(known(col_name), col(col_name))


def all_non_empty(*names: str) -> Column:
    """Check that none of the given columns is null or empty. Use for fields that have no placeholder."""
    return reduce(and_, (col(name).isNotNull() & (col(name) != "") for name in names))


def simple_info(prefix: Column) -> Column:
    """Extract the gateway label from a one- or three-item prefix."""
    label = substring_index(prefix, ":", 1)
    return (
        when(prefix.isNull(), NO_INFO)
        .when(_item_count(prefix).isin(1, 3), label)
        .otherwise(MALFORMED_PREFIX)
    )


def conversation_id(prefix: Column) -> Column:
    """Extract the conversation ID, the second item of a three-item prefix."""
    num_items = _item_count(prefix)
    second_item = substring_index(substring_index(prefix, ":", 2), ":", -1)
    return (
        when(num_items == 3, second_item)
        .when(num_items > 1, MALFORMED_PREFIX)
        .otherwise(NO_CONVERSATION)
    )


def sequence_number(prefix: Column) -> Column:
    """Extract the sequence number, the last item of a three-item prefix."""
    return when(_item_count(prefix) == 3, substring_index(prefix, ":", -1)).otherwise(
        NO_SEQUENCE
    )


def _item_count(prefix: Column) -> Column:
    return octet_length(prefix) - octet_length(replace(prefix, lit(":"))) + 1
