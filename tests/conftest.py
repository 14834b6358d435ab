import os
from pathlib import Path

import pytest
from pyspark import RDD

from auditcast.models.experiment import Experiment
from auditcast.operators.features import FeatureOptions
from auditcast.runtime import session_builder
from auditcast.sources.store import Outputs
from auditcast.sources.tables import SCHEMAS, read_table
from tests import awkward, known_panel
from tests.support import write_tables

# Thousands of tiny jobs gain nothing from the optimising JIT compiler, which would double their CPU time.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    builder = session_builder("auditcast tests").master("local[*]")
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def known_panel_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("known"), series_points=known_panel.series_points()
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def collected(monkeypatch):
    """Record the result that each ``RDD.collect`` call returns to the driver."""
    original_collect, results = RDD.collect, []
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: results.append(result := original_collect(rdd)) or result,
    )
    return results


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still cross partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def shuffled_joins(spark, many_partitions):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def experiment(spark, medium_dir):
    return Experiment(read_table(spark, medium_dir, "coded_reports"))


@pytest.fixture(scope="session")
def numeric_data(experiment):
    return experiment.training_data()


@pytest.fixture(scope="session")
def indicator_data(experiment):
    return experiment.training_data(FeatureOptions(one_hot=True))
