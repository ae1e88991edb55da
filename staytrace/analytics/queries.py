"""Entry points that run the analytics reports on the archive tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staytrace.analytics import (
    bookings,
    codes,
    conversion,
    demand,
    inventory,
    network,
    summaries,
    traffic,
)
from staytrace.runtime import materialize, output_folder
from staytrace.sources.archive import frontend_logs, report_logs, reservation_blobs
from staytrace.sources.text import write_log_files


def point_of_sale_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests by country, organization and office, with subtotals."""
    return demand.point_of_sale_rollup(frontend_logs(spark, data_dir))


def city_demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per city and night of stay."""
    return demand.city_demand_calendar(frontend_logs(spark, data_dir))


def lead_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize search lead time and length of stay per market."""
    return demand.lead_time_profile(frontend_logs(spark, data_dir))


def top_properties_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested hotels per city and week."""
    return demand.top_properties_per_city(frontend_logs(spark, data_dir))


def office_look_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each office's look-to-book ratio."""
    return conversion.office_look_to_book(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir)
    )


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations at each step of the list, view, book funnel, per channel."""
    return conversion.channel_funnel(frontend_logs(spark, data_dir))


def property_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listings, views, sales and conversion rates per hotel."""
    return conversion.property_conversion(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir)
    )


def chain_shelf_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's share of listings and sales per city."""
    return conversion.chain_shelf_share(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir)
    )


def list_position_follow_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listings followed by a request for that hotel, per list position."""
    return conversion.list_position_follow_rate(frontend_logs(spark, data_dir))


def booking_offer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sold reservation to the room offer that preceded it."""
    return bookings.booking_offer_attribution(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir)
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count modified and cancelled sales and compute the cancellation rate per chain."""
    return bookings.cancellation_rates(reservation_blobs(spark, data_dir))


def linked_booking_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conversations into cases linked by shared bookings."""
    return bookings.linked_booking_cases(frontend_logs(spark, data_dir))


def property_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hotel master table from the offers."""
    return inventory.property_master(frontend_logs(spark, data_dir))


def closed_out_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed-out rooms and responses with no availability, per hotel and check-in date."""
    return inventory.closed_out_rates(frontend_logs(spark, data_dir))


def availability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each room type was open or closed."""
    return inventory.availability_history(frontend_logs(spark, data_dir))


def room_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map chain-specific room types to standard room codes."""
    return codes.room_type_mapping(frontend_logs(spark, data_dir))


def booking_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map booking codes to room and rate codes, and compare the mapping with sell transactions."""
    return codes.booking_code_dictionary(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir)
    )


def booking_code_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the booking code layouts used by each chain."""
    return codes.booking_code_layouts(frontend_logs(spark, data_dir))


def requested_rate_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each requested rate code was offered on a bookable room."""
    return codes.requested_rate_fulfilment(
        frontend_logs(spark, data_dir), report_logs(spark, data_dir)
    )


def rate_code_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of rate codes requested together."""
    return codes.rate_code_itemsets(report_logs(spark, data_dir))


def agent_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each agent's activity."""
    return traffic.agent_work_sessions(frontend_logs(spark, data_dir))


def office_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each office's peak minute and active hours."""
    return traffic.office_request_bursts(frontend_logs(spark, data_dir))


def repeat_search_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from caching responses, per chain and cache TTL."""
    return traffic.repeat_search_rate(frontend_logs(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each organization's daily search volume."""
    return traffic.traffic_anomalies(frontend_logs(spark, data_dir))


def peak_open_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent in-flight searches per hour."""
    return traffic.peak_open_searches(frontend_logs(spark, data_dir))


def report_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency percentiles per service and provider."""
    return traffic.report_latency_percentiles(report_logs(spark, data_dir))


def competitor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's top five competitors by co-views."""
    return network.competitor_sets(frontend_logs(spark, data_dir))


def similar_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of offices with similar sets of listed hotels."""
    return network.similar_offices(frontend_logs(spark, data_dir))


def property_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotels by PageRank over the transitions between hotel views."""
    return network.property_pagerank(frontend_logs(spark, data_dir))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every offered stay with its number of nights."""
    return inventory.length_of_stay(
        inventory.offered_stays(frontend_logs(spark, data_dir))
    )


def approx_heavy_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city and check-in date pairs that account for at least 0.2% of all searches."""
    return demand.heavy_searches(frontend_logs(spark, data_dir))


def approx_city_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct conversations per city, weekly and overall, using only materialized daily sketches."""
    return summaries.city_reach(
        materialize(summaries.daily_city_reach(frontend_logs(spark, data_dir)))
    )


def approx_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the declared message size per service."""
    return summaries.message_size_quantiles(frontend_logs(spark, data_dir))


def approx_chain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap between each pair of chains."""
    return summaries.chain_overlap(frontend_logs(spark, data_dir))


def conversation_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the messages of a 10% sample of conversations and write them as log files for the batch job."""
    sample = summaries.conversation_sample(frontend_logs(spark, data_dir))
    sample = materialize(sample.select("line_id", "dcx_id", "line"))
    write_log_files(sample, (output_folder(spark, output_dir, "sample") / "logs").path)
    return sample


def sale_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale with its channel and outcome: sold, modified or cancelled."""
    return bookings.sale_outcomes(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir)
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative booked rooms and daily pickup per city and night."""
    return bookings.booking_pace(reservation_blobs(spark, data_dir))


def booking_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of booking lines without a confirmation number, per channel type."""
    return bookings.booking_failure_rates(frontend_logs(spark, data_dir))


def city_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the lowest nightly prices per city and arrival week."""
    return inventory.city_price_bands(frontend_logs(spark, data_dir))
