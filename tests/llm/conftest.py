import pytest

from tallyboard.session import settings_applied


@pytest.fixture(scope="module", autouse=True)
def few_rows_per_batch(spark):
    """Use small Arrow batches so that groups and cumulative offsets span batch boundaries."""
    with settings_applied(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        yield
