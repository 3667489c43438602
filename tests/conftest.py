"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from chatpulse.models import LexiconModel
from chatpulse.operators.joins import BROADCAST_LIMIT_CONF
from chatpulse.session import build_session, fallback_settings
from chatpulse.sources import schemas
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers also need to import the library.
    paths = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Daylight saving and a half-hour offset expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the pre-generated, edge-case and empty datasets, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    made_up.write_tables(edge_case_dir, made_up.generate_edge_case_tables())
    made_up.write_tables(empty_dir, {})
    generated_dirs = {name: str(root / name) for name in ("sf0.001", "sf0.01", "sf0.1")}
    return generated_dirs | {"awkward": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def model(spark):
    return LexiconModel(
        spark.createDataFrame(list(made_up.LEXICON.items()), schemas.LEXICON)
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable size-based broadcast joins for the duration of a test."""
    thresholds = {
        BROADCAST_LIMIT_CONF: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with fallback_settings(spark, thresholds):
        yield
