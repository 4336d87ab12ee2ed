import os
from functools import cache
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import DesignArrays
from tiltwise.plans.inputs import Design
from tiltwise.session import session_builder


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tiltwise-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple shuffle partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture(scope="session")
def medium(medium_dir) -> DesignArrays:
    return DesignArrays.load(medium_dir)


@pytest.fixture(scope="session", autouse=True)
def features_once_per_folder():
    """Cache feature extraction per data directory, since all model jobs use the same features."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Design, "from_samples", cache(Design.from_samples))
        yield
