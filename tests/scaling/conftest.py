import pytest

from followgraph.plans import settings


@pytest.fixture
def in_blocks(spark):
    """Treat graphs with more than 5000 edges as large, and broadcast only small tables."""
    options = {
        settings.ROWS_PER_KEY: "5000",
        settings.BROADCAST_BYTES: "3000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings.session_options(spark, options):
        yield
