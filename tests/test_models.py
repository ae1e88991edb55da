"""Test the models against holdout data, brute-force reference implementations and minimal training sets."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from staytrace.models import queries
from tests import builders
from tests.builders import NOON
from tests.compare import query_definition, sorted_rows

HOLDOUT_DATE = "DATE '2024-03-04'"
ARCHIVES = pytest.mark.parametrize("archive", ["large", "messy"])


@ARCHIVES
def test_booking_propensity(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    rows = sorted_rows(queries.booking_propensity(spark, data_dir))
    assert [row[:3] for row in rows] == query_definition(
        data_dir,
        "messages",
        f"""SELECT dcx_id, min(log_day) FILTER (is_request) >= {HOLDOUT_DATE} AS is_test, count(known_confirmation) > 0
            FROM messages WHERE keyed GROUP BY 1 HAVING is_test IS NOT NULL""",
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if archive == "large":
        booked, unbooked = (
            np.array([row[3] for row in rows if row[1:3] == (True, label)])
            for label in (True, False)
        )
        roc_auc = np.mean(np.sign(booked[:, None] - unbooked[None, :])) / 2 + 0.5
        assert roc_auc >= 0.7


@ARCHIVES
def test_response_time_model(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    rows = sorted_rows(queries.response_time_model(spark, data_dir))
    assert [row[:3] for row in rows] == query_definition(
        data_dir,
        "typed_reports",
        f"""SELECT report_id, reported_at >= {HOLDOUT_DATE}, seconds
            FROM typed_reports WHERE seconds > 0 AND reported_at IS NOT NULL""",
    )
    assert all(0 < row[3] < math.inf for row in rows)
    if archive == "large":
        train_median = statistics.median(
            actual for _, is_test, actual, _ in rows if not is_test
        )
        test_pairs = [
            (actual, predicted) for _, is_test, actual, predicted in rows if is_test
        ]
        log_error = sum(
            abs(math.log(predicted / actual)) for actual, predicted in test_pairs
        )
        assert log_error <= 0.7 * sum(
            abs(math.log(train_median / actual)) for actual, _ in test_pairs
        )


@pytest.mark.parametrize("archive", ["large", "typical", "messy"])
def test_room_code_prediction(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    rows = sorted_rows(queries.room_code_prediction(spark, data_dir))
    assert [row[:6] for row in rows] == query_definition(
        data_dir,
        "offers",
        f"""SELECT chain_code, property_id, booking_code, room_type, room_type_code,
                CASE WHEN room_type_code IN ('', 'noRoomTypeFound') THEN 'fill'
                    WHEN min(logged_at) < {HOLDOUT_DATE} THEN 'train' ELSE 'test' END
            FROM offers
            WHERE timed AND property_id NOT IN ('', 'noPropertyIdFound')
                AND booking_code NOT IN ('', 'noBookingCodeFound')
            GROUP BY 1, 2, 3, 4, 5""",
    )
    assert {row[6] for row in rows} <= {row[4] for row in rows if row[5] == "train"}
    assert len({row[:4] for row in rows}) == len({(*row[:4], row[6]) for row in rows})
    if archive != "messy":
        assert (
            statistics.mean(row[4] == row[6] for row in rows if row[5] == "test") >= 0.7
        )


@ARCHIVES
def test_property_recommendations(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    views = query_definition(
        data_dir,
        "messages",
        f"""SELECT DISTINCT office_id, property_id, city_code, log_day < {HOLDOUT_DATE} FROM messages
            WHERE is_single AND timed AND known_office IS NOT NULL AND known_property IS NOT NULL""",
    )
    history = defaultdict(set)
    city_counts = defaultdict(Counter)
    for office, hotel, city, is_history in views:
        if is_history:
            history[office].add(hotel)
            city_counts[hotel][city] += 1
    popularity = Counter(hotel for hotels in history.values() for hotel in hotels)
    hotel_city = {
        h: max((c != "noCityCodeFound", n, c) for c, n in freq.items())[2]
        for h, freq in city_counts.items()
    }
    city_popularity = Counter(hotel_city[hotel] for hotel in popularity.elements())
    total_views = popularity.total()

    recommendations = defaultdict(list)
    for office, _, hotel, _ in sorted(
        sorted_rows(queries.property_recommendations(spark, data_dir))
    ):
        recommendations[office].append(hotel)
    for office, viewed in history.items():
        affinity = Counter(hotel_city[hotel] for hotel in viewed)
        scores = {
            hotel: (
                affinity[hotel_city[hotel]] * n / city_popularity[hotel_city[hotel]]
                + n / total_views
            )
            / (len(viewed) + 1)
            for hotel, n in popularity.items()
            if hotel not in viewed
        }
        assert (
            recommendations[office]
            == sorted(scores, key=lambda hotel: (-scores[hotel], hotel))[:10]
        )

    if archive == "large":
        holdout_views = {
            (office, hotel) for office, hotel, _, is_history in views if not is_history
        }
        ranking = sorted(popularity, key=lambda hotel: (-popularity[hotel], hotel))
        candidates = {
            office: [hotel for hotel in ranking if hotel not in viewed]
            for office, viewed in history.items()
        }
        popularity_baseline = {
            (office, hotel)
            for office, hotels in candidates.items()
            for hotel in hotels[:10]
        }
        recommended = {
            (office, hotel)
            for office, hotels in recommendations.items()
            for hotel in hotels
        }
        assert len(recommended & holdout_views) > 1.5 * len(
            popularity_baseline & holdout_views
        )


@pytest.mark.parametrize("archive", ["large", "typical", "messy"])
def test_office_segments(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    rows = sorted_rows(queries.office_segments(spark, data_dir))
    medians = ", ".join(
        f"list({v} ORDER BY {v})[(count(*) + 1) // 2]"
        for v in ("lead_days", "nights", "guests")
    )
    assert [row[:5] for row in rows] == query_definition(
        data_dir,
        "distinct_messages",
        f"""SELECT office_id, count(*), {medians} FROM distinct_messages
            WHERE is_request AND timed AND valid_stay AND known_office IS NOT NULL AND guests IS NOT NULL GROUP BY 1""",
    )
    assert len({row[2:5] for row in rows}) == len({row[2:] for row in rows})
    if archive != "messy":
        points = np.log1p(np.maximum([row[2:5] for row in rows], 0))
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        segments = np.array([row[5] for row in rows])
        assert set(segments) == {0, 1, 2, 3}
        inertia = sum(
            ((points[segments == n] - points[segments == n].mean(axis=0)) ** 2).sum()
            for n in range(4)
        )
        assert inertia <= (points**2).sum() / 2


@ARCHIVES
def test_city_demand_forecast(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    requests_sql = "SELECT known_city, log_day FROM messages WHERE is_request AND timed AND known_city IS NOT NULL"
    counts = Counter(query_definition(data_dir, "messages", requests_sql))
    forecast_days = [queries.TEST_FROM + timedelta(days) for days in range(7)]
    cities = {city for city, day in counts if day < forecast_days[0]}
    rows = sorted_rows(queries.city_demand_forecast(spark, data_dir))
    assert sorted(row[:4] for row in rows) == sorted(
        (city, day, counts[city, day], counts[city, day - timedelta(7)])
        for city in cities
        for day in forecast_days
    )
    assert all(0 <= row[4] < math.inf for row in rows)
    if archive == "large":
        assert sum(abs(row[4] - row[2]) for row in rows) <= 0.9 * sum(
            abs(row[3] - row[2]) for row in rows
        )


def test_forecast_does_not_leak_holdout_data(spark, tmp_path):
    history = [
        builders.request("HLPAR001", at=NOON - timedelta(days))
        for days in (0, 0, 1, 7, 400)
    ]
    future = [
        builders.request(hotel, at=NOON + timedelta(5))
        for hotel in ("HLPAR001", "MCNCE002")
    ]
    without_future, with_future = (
        sorted_rows(
            queries.city_demand_forecast(
                spark, builders.write_archive(tmp_path / name, logs)
            ).drop("actual")
        )
        for name, logs in (("history", history), ("all", history + future))
    )
    assert without_future == with_future
    assert ("PAR", date(2024, 3, 8), 2, 1.5) in without_future


@pytest.mark.parametrize("archive", ["typical", "messy"])
def test_property_appeal_matches_row_level_em_fit(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    listings = query_definition(data_dir, "listings", "FROM listings")
    appeal = defaultdict(lambda: 0.5)
    visibility = defaultdict(lambda: 0.5)
    for _ in range(20):
        hotel_posteriors, position_posteriors = defaultdict(list), defaultdict(list)
        for hotel, position, followed in listings:
            a, v = appeal[hotel], visibility[position]
            hotel_posteriors[hotel].append(1 if followed else a * (1 - v) / (1 - a * v))
            position_posteriors[position].append(
                1 if followed else v * (1 - a) / (1 - a * v)
            )
        appeal, visibility = (
            {
                key: (1 + sum(probs)) / (2 + len(probs))
                for key, probs in posteriors.items()
            }
            for posteriors in (hotel_posteriors, position_posteriors)
        )
    rows = sorted_rows(queries.property_appeal_estimates(spark, data_dir))
    assert {row[0]: row[3] for row in rows} == pytest.approx(appeal, abs=1e-12)
    assert {row[0]: row[1:3] for row in rows} == {
        hotel: (len(p), p.count(1)) for hotel, p in hotel_posteriors.items()
    }


MODEL_QUERIES = [
    queries.booking_propensity,
    queries.response_time_model,
    queries.room_code_prediction,
    queries.property_recommendations,
    queries.office_segments,
    queries.city_demand_forecast,
]


@pytest.mark.parametrize("model", MODEL_QUERIES)
def test_results_are_independent_of_partitioning(spark, large, settings, model):
    expected = sorted_rows(model(spark, large))
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted_rows(model(spark, large)) == expected


@pytest.mark.parametrize("days_later", [0, 9])
def test_models_handle_zero_or_one_training_example(spark, tmp_path, days_later):
    at = NOON + timedelta(days_later)
    logs = [
        builders.request("HLPAR001", at=at),
        builders.response("HLPAR001", rooms=[builders.room()], at=at),
    ]
    data_dir = builders.write_archive(
        tmp_path, logs, reports=[f"[PFX: a:b:c] 1|,{at:%Y%m%d-%H%M%S},0.5"]
    )
    assert 0 < queries.booking_propensity(spark, data_dir).first().probability < 1
    assert queries.response_time_model(spark, data_dir).first().expected_seconds > 0
    assert queries.room_code_prediction(spark, data_dir).first().predicted_code == (
        None if days_later else "A1K"
    )
    assert queries.office_segments(spark, data_dir).first().segment == 0
    assert queries.property_recommendations(spark, data_dir).isEmpty()


@pytest.mark.parametrize("channels", [["WS"], ["WS", "GUI"]])
def test_uninformative_features_predict_global_mean(spark, tmp_path, channels):
    logs, reports = [], []
    for channel in channels:
        logs += [
            builders.request(key=f"{channel}{n}:1-1").replace('"WS"', f'"{channel}"')
            for n in range(4)
        ]
        logs += [builders.booking_line(key=f"{channel}0:2-1")]
        reports += [
            f"[PFX: a:b:c] 1|Pricing,20240301-120000,{seconds},,,{channel}"
            for seconds in ("0.5", "2")
        ]
    data_dir = builders.write_archive(tmp_path, logs, reports=reports)
    assert {
        row.probability for row in queries.booking_propensity(spark, data_dir).collect()
    } == {0.25}
    assert {
        row.expected_seconds
        for row in queries.response_time_model(spark, data_dir).collect()
    } == {1.0}
