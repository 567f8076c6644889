import os
from pathlib import Path

import pytest

from offerlab.runtime import BROADCAST_ITEMS_SETTING, setting
from offerlab.session import build_session
from offerlab.sources.store import Store
from offerlab.sources.warehouse import Warehouse
from tests.warehouses import (
    write_edge_case_warehouse,
    write_single_row_warehouse,
    write_warehouse,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["broadcast", "blocks"])
def either_way(request, spark):
    """Run a test twice: once with the items under the broadcast threshold and once over it."""
    with setting(
        spark, BROADCAST_ITEMS_SETTING, 10_000 if request.param == "broadcast" else 3
    ):
        yield


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Generate the test warehouses and return their paths by name."""
    edge_case_folder = write_edge_case_warehouse(tmp_path_factory.mktemp("odd"))
    return {
        "odd": edge_case_folder,
        "odd_in_blocks": edge_case_folder,
        "single_row": write_single_row_warehouse(tmp_path_factory.mktemp("single")),
        "empty": write_warehouse(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["typical", "odd", "single_row", "empty"])
def warehouse(request, spark, folders):
    """Yield the path of each warehouse variant. In ``odd_in_blocks`` the items exceed the broadcast threshold."""
    with setting(
        spark,
        BROADCAST_ITEMS_SETTING,
        5 if request.param == "odd_in_blocks" else 10_000,
    ):
        yield (
            request.getfixturevalue("typical").folder
            if request.param == "typical"
            else str(folders[request.param])
        )


@pytest.fixture
def odd(spark, folders):
    return Warehouse(spark, str(folders["odd"]))


@pytest.fixture
def typical(spark, test_data):
    return Warehouse(spark, str(test_data / "sf0.01"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
