import os
from pathlib import Path

import pytest

from feedledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import start_spark, write_export


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def exports(data_dir, tmp_path_factory):
    edge_case_tables = generate_edge_case_tables(seed=1)
    edge_case_tables["backfill_archives"] = edge_case_tables["feed_archives"]
    return {
        "ordinary": str(data_dir / "sf0.01"),
        "awkward": write_export(tmp_path_factory.mktemp("awkward"), edge_case_tables),
        "empty": write_export(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))
