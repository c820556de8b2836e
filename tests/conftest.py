"""Shared Spark session and dataset fixtures."""

import pytest
from pyspark.sql import SparkSession

from kinledger.functions.dial_plans import DialPlan, DialPlans
from tests import made_up
from tests.support import lower_size_thresholds

# Test tables are tiny, so compilation time dominates execution time.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that rejects implicit cross joins and runs outside UTC to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A directory of synthetic tables with dirty data, edge cases and hot keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), dial_plans=[])


@pytest.fixture(scope="session")
def plans(spark):
    return DialPlans(DialPlan(**plan) for plan in made_up.DIAL_PLANS)


@pytest.fixture
def as_large(monkeypatch):
    lower_size_thresholds(monkeypatch)
