import os
from pathlib import Path

import pytest

from eyescreen.operators.joins import BROADCAST_LIMIT_CONF_KEY
from eyescreen.runtime import build_session
from tests import awkward_tables, brute_force
from tests.helpers import setting, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "eyescreen-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose unintended shifts in local timestamps.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _generated_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **awkward_tables.fixed_tables()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the generated sample, the edge-case tables and the empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to force the code paths used for large data."""
    with setting(spark, BROADCAST_LIMIT_CONF_KEY, "-1"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture(scope="session")
def pixels_of():
    """Map the bytes of each readable photo in the edge-case tables to its source pixels."""
    return {
        content: pixels
        for content, pixels in awkward_tables.photo_files()
        if pixels is not None
    }


@pytest.fixture(scope="session")
def plain_models():
    """Return NumPy reference implementations of the models in the edge-case tables."""
    return brute_force.Models(**awkward_tables.fixed_tables())


@pytest.fixture(scope="session")
def features_of(pixels_of, plain_models):
    return {
        content: plain_models.features(pixels) for content, pixels in pixels_of.items()
    }
