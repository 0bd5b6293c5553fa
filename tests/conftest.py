"""Shared Spark session and dataset fixtures."""

import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from riskframe.session import build_session
from riskframe.sources.scratch import CHECKPOINT_DIR_CONF
from riskframe.underwriting import features
from tests.rough import write_dirty_copy
from tests.tangled import write_fuzzed_extracts

# Each Hypothesis example runs a Spark job, so limit the example count and disable the deadline.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir}",
            "spark.stage.maxConsecutiveAttempts": "30",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a time zone with DST to expose unintended shifts of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_CONF, None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tangled")
    write_fuzzed_extracts(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def shared_features():
    """Cache raw features so they are built once per dataset and reused across queries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(features, "raw_features", cache(features.raw_features))
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
