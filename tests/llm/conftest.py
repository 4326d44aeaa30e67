import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Use multiple shuffle partitions even for tiny inputs to catch single-partition assumptions."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
