import pytest

from tickloom.llm.steps import BROADCAST_LIMIT_SETTING


@pytest.fixture
def no_broadcasts(spark):
    """Treat every lookup table as too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
