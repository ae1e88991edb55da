"""Tests for export invariants that hold for any input log."""

import pytest

from staytrace.catalog import queries
from staytrace.operators.correlate import multi_responses, single_responses
from staytrace.operators.messages import (
    request_lines,
    response_lines,
    single_request_lines,
)
from staytrace.plans import exports
from staytrace.sources.archive import frontend_logs, reservation_blobs
from tests import builders
from tests.compare import assert_dataframes_equal


@pytest.fixture
def logs(spark, messy):
    return frontend_logs(spark, messy)


def test_each_request_and_response_is_routed_to_exactly_one_output(logs):
    requests = exports.single_requests(logs).union(exports.multi_requests(logs))
    assert_dataframes_equal(requests, exports.request_rows(request_lines(logs)))
    responses = response_lines(logs)
    single_requests = single_request_lines(logs)
    routed = single_responses(responses, single_requests).union(
        multi_responses(responses, single_requests)
    )
    assert_dataframes_equal(routed.select(*logs.columns), responses)


def test_duplicating_logs_duplicates_only_request_exports(spark, messy, logs):
    duplicated_logs = logs.union(logs).repartition(5)
    blobs = reservation_blobs(spark, messy)
    for export in (exports.single_requests, exports.multi_requests):
        assert_dataframes_equal(
            export(duplicated_logs), export(logs).union(export(logs))
        )
    for export in (exports.room_offers, exports.hotel_offers, exports.booking_events):
        assert_dataframes_equal(export(duplicated_logs), export(logs))
    assert_dataframes_equal(
        exports.reservations(duplicated_logs, blobs), exports.reservations(logs, blobs)
    )


@pytest.fixture(scope="module")
def cut_everywhere(tmp_path_factory):
    """Build an archive of one synthetic line per type, truncated at every offset with a distinct key per offset."""

    def make_truncations(line):
        return [
            line.replace("D1:1-1", f"{end:04d}:1")[:end] for end in range(len(line) + 1)
        ]

    response = builders.response(
        "HLPAR001", "MCPAR002", rooms=[builders.room("A1K"), builders.room("B2T")]
    )
    requests = [
        builders.request("HLPAR001", key=f"{end:04d}:1")
        for end in range(len(response) + 1)
    ]
    orphan_responses = [
        line.replace("FE:", "FE:X") for line in make_truncations(response)
    ]
    logs = [
        *make_truncations(builders.request("HLPAR001")),
        *make_truncations(response),
        *make_truncations(builders.booking_line()),
        *requests,
        *orphan_responses,
    ]
    report = "[PFX: FE:D1:1-1] 1|SingleAvail-crawling,20240301-120000,0.25,PAR100,,WEB,,2,240309,2,direct,RAC,1|p|r|"
    return builders.write_archive(
        tmp_path_factory.mktemp("cut"),
        logs,
        make_truncations(builders.blob()),
        make_truncations(report),
    )
