"""Shared pytest fixtures for the Spark session and test data directories."""

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward_tables, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_dir():
    return support.sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-input query plans on small inputs: multiple shuffle partitions and no auto-broadcast."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written during the test."""
    plans = []

    def capture_plans(cls, method, get_df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            plans.append(support.physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    for method in ("parquet", "text"):
        capture_plans(DataFrameWriter, method, lambda writer: writer._df)
    return plans
