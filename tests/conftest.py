import os
from pathlib import Path

import pytest

from brewatlas import workspace
from brewatlas.operators import graphs, nearest, rings, sliding, tiles, updates
from brewatlas.session import build_session
from tests import odd_rows
from tests.support import configured, open_database, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Write the sf0.01 tables plus the handwritten edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("tables"), odd_rows.tables(), base=data_root / "sf0.01"
    )


@pytest.fixture(scope="session")
def database(data_dir):
    with open_database(data_dir) as connection:
        yield connection


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 128)
    monkeypatch.setattr(rings, "BLOCK_VERTICES", 4)
    monkeypatch.setattr(tiles, "CROWDED_ROWS", 24)
    monkeypatch.setattr(nearest, "BRANCH_BITS", 3)
    monkeypatch.setattr(sliding, "PIECE_CHANGES", 3)
    monkeypatch.setattr(sliding, "SPANS_PER_BLOCK", 4)
    monkeypatch.setattr(updates, "BLOCK_UPDATES", 32)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request):
    """Run a test on both the small-input and the large-input code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
