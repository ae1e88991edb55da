"""Every job with a reference SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staytrace.catalog import queries
from staytrace.definitions import definition_names
from tests.compare import assert_matches_reference_sql

QUERIES = queries()


@pytest.fixture(scope="module", params=sorted(QUERIES.keys() & definition_names()))
def comparisons(request, spark, typical, messy, crowded, empty):
    """Compare one job with its reference SQL on each archive, concurrently because planning dominates small jobs."""

    def compare(data_dir):
        assert_matches_reference_sql(
            QUERIES[request.param](spark, data_dir), request.param, data_dir
        )

    archives = {"typical": typical, "messy": messy, "crowded": crowded, "empty": empty}
    with ThreadPoolExecutor() as pool:
        return {
            archive: pool.submit(compare, data_dir)
            for archive, data_dir in archives.items()
        }


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - definition_names()))
def test_jobs_without_reference_sql_return_no_rows_for_empty_archive(
    spark, empty, name
):
    assert QUERIES[name](spark, empty).collect() == []
