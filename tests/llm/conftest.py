import hypothesis
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_dataframe,
    make_edge_case_rows,
    with_conflicting_columns,
)

# Disable the deadline because a test's first example also loads libraries and vocabularies.
hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd(spark):
    return with_conflicting_columns(
        create_dataframe(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


@pytest.fixture(scope="session")
def nothing(spark):
    return create_dataframe(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def corpus(spark, typical):
    return spark.read.parquet(f"{typical}/documents.parquet")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every intermediate table written during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins to exercise the code paths used for large corpora."""
    monkeypatch.setattr("staytrace.llm.steps.BROADCAST_ROWS", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
