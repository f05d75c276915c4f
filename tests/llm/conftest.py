import pytest


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing and auto-broadcast so small inputs use all shuffle partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
