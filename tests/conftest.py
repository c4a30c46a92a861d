"""Shared fixtures for the Spark session and sample data."""

import os

import pytest

from tests.hostile_tables import generate_edge_case_tables, write_tables
from txnlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory with stored trees but no transactions."""
    tables = {"tree_nodes": generate_edge_case_tables()["tree_nodes"]}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def treeless_dir(tmp_path_factory):
    """Data directory with transactions but no stored trees."""
    return write_tables(
        tmp_path_factory.mktemp("treeless"),
        {**generate_edge_case_tables(), "tree_nodes": []},
    )


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower every size limit so that small tables exercise the large-table code paths."""
    monkeypatch.setattr("txnlens.operators.frames.MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr("txnlens.operators.histogram.CELL_BUDGET", 100)
    monkeypatch.setattr("txnlens.operators.splits.MAX_BOUNDARY_ROWS", 0)
    monkeypatch.setattr("txnlens.trees.nodes.MAX_LOCAL_NODES", 3)
    monkeypatch.setattr("txnlens.trees.scoring.MAX_INLINE_NODES", 3)
    monkeypatch.setattr("txnlens.sources.keyed.KEYS_PER_RANGE", 100)
    monkeypatch.setattr("txnlens.sources.keyed.UPSERTS_PER_SNAPSHOT", 1)
