import pytest


@pytest.fixture(scope="module")
def extra_settings():
    """Use tiny Arrow batches so that groups and blocks span batch boundaries, as they do on large tables."""
    return {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
