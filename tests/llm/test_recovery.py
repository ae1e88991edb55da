"""The jobs give the same results when shuffle output disappears, as it does with a lost executor."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError

from staytrace.llm import queries

JOBS = [
    queries.perplexity_quality,
    queries.packed_sequences,
    queries.fuzzy_line_dedup,
    queries.exact_dedup,
    queries.balanced_shards,
    queries.near_dedup,
    queries.warc_round_trip,
]


def lose_each_shuffle_once(spark, stop: threading.Event) -> set[int]:
    """Make Spark forget each shuffle's output as soon as all of it is there. Gives the shuffles that were hit."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    lost = set()
    while not stop.wait(0.005):
        for shuffle in (
            set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split())) - lost
        ):
            # Spark may free a shuffle at any moment.
            with suppress(Py4JJavaError):
                if tracker.findMissingPartitions(shuffle).get().isEmpty():
                    tracker.unregisterAllMapAndMergeOutput(shuffle)
                    lost.add(shuffle)
    return lost


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_lost_shuffle_output_changes_nothing(spark, data_root, job):
    def result():
        return sorted(map(repr, job(spark, str(data_root / "sf0.001")).collect()))

    expected, stop = result(), threading.Event()
    earlier_shuffles = spark.sparkContext._jsc.sc().newShuffleId()
    with ThreadPoolExecutor() as pool:
        losses = pool.submit(lose_each_shuffle_once, spark, stop)
        try:
            disturbed = result()
        finally:
            stop.set()
    assert max(losses.result()) > earlier_shuffles
    assert disturbed == expected
