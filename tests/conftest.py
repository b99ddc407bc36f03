import os
from pathlib import Path

import pytest

from tests.hostile_data import generate_adversarial_tables
from tests.support import write_dataset
from vigilake.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The data spans New York's DST transition on 10 March 2024, which must not affect any result.
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def tuned_session(spark):
    """Return a factory for sessions with SQL config overrides, isolated from the shared session."""

    def build_session(overrides: dict[str, str]):
        session = spark.newSession()
        for name, value in overrides.items():
            session.conf.set(name, value)
        return session

    return build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture
def root(tmp_path) -> str:
    """Return an empty table root whose name contains a space, which Spark percent-encodes."""
    return str(tmp_path / "table root")
