import os

import pytest

from followgraph.plans import settings
from followgraph.plans.scratch import scratch_scope
from followgraph.session import local_session
from tests.builders import LARGE_SCALE_OPTIONS
from tests.measures import FIXED_PARTITIONS

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, memory="6g", options={"spark.log.level": "ERROR"})
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def clean_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def large_scale_plans(spark):
    with settings.session_options(spark, LARGE_SCALE_OPTIONS):
        yield


@pytest.fixture
def fixed_partitions(spark):
    with settings.session_options(spark, FIXED_PARTITIONS):
        yield


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the partition row limit so that a task can group at most 5000 rows."""
    monkeypatch.setattr(settings, "MAX_PARTITION_ROWS", 20_000)


@pytest.fixture(params=["small_scale", "large_scale"])
def either_plan(request):
    if request.param == "large_scale":
        request.getfixturevalue("large_scale_plans")
