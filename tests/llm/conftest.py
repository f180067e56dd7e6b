import pytest

from tests.support import settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable auto-broadcast so joins shuffle and split hot keys, as they do on large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
