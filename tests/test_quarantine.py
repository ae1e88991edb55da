"""Test that validated loads write every row to either the clean table or the quarantine table, never both."""

import pytest

from staytrace.operators.messages import select_messages
from staytrace.plans import exports
from staytrace.quality import quarantine
from staytrace.sources.archive import frontend_logs, reservation_blobs
from staytrace.sources.text import write_delimited
from tests.compare import assert_dataframes_equal


def test_quarantine_messages(spark, messy, tmp_path):
    logs_df = frontend_logs(spark, messy)
    result = quarantine.quarantine_messages(logs_df, str(tmp_path))
    assert_dataframes_equal(
        result.clean.union(result.quarantine.drop("reasons")), select_messages(logs_df)
    )
    with pytest.raises(FileExistsError, match="already exists"):
        quarantine.quarantine_messages(logs_df, str(tmp_path))


def test_quarantine_blobs(spark, messy, tmp_path):
    blobs_df = reservation_blobs(spark, messy)
    result = quarantine.quarantine_blobs(blobs_df, str(tmp_path))
    assert_dataframes_equal(
        result.clean.select("blob_id").union(result.quarantine.select("blob_id")),
        blobs_df.select("blob_id"),
    )
    assert result.quarantine.select("reason").distinct().count() >= 4


def test_load_typed_room_offers(spark, messy, tmp_path):
    offers_df = exports.room_offers(frontend_logs(spark, messy))
    result = quarantine.load_typed_room_offers(offers_df, str(tmp_path))
    assert result.clean.count() + result.quarantine.count() == offers_df.count()
    assert result.quarantine.drop("reason").exceptAll(offers_df).isEmpty()
    assert {row.reason for row in result.quarantine.collect()} == {
        "no_time",
        "bad_stay",
    }
    assert (tmp_path / "clean/offer_day=2024-03-01").is_dir()


def test_reload_reservations(spark, messy, tmp_path):
    reservations_df = exports.reservations(
        frontend_logs(spark, messy), reservation_blobs(spark, messy)
    )
    write_delimited(reservations_df, str(tmp_path / "export"))
    result = quarantine.reload_reservations(
        spark, str(tmp_path / "export"), str(tmp_path)
    )
    malformed_lines = [row.line for row in result.quarantine.collect()]
    assert malformed_lines and all("LON,200" in line for line in malformed_lines)
    assert result.clean.count() + len(malformed_lines) == reservations_df.count()
