import os
import uuid

import pytest

from tests import odd_market
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_market_dir(tmp_path_factory):
    return odd_market.write_tables(
        tmp_path_factory.mktemp("odd_market"), odd_market.generate_tables()
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd_market"])
def data_dir(request, spark, data_root, odd_market_dir):
    """Yield each dataset directory. The edge-case one uses a time zone far from UTC, which must not affect results."""
    is_edge_case = request.param == "odd_market"
    spark.conf.set(
        "spark.sql.session.timeZone", "Pacific/Chatham" if is_edge_case else "UTC"
    )
    yield odd_market_dir if is_edge_case else f"{data_root}/{request.param}"
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action and counts its shuffle write records."""

    def count_shuffle_write_records():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
        return sum(
            context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in tracked_stages
        )

    def measure_shuffle(action):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            action()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return count_shuffle_write_records()

    job_group_id = uuid.uuid4().hex
    return measure_shuffle
