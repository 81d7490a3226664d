"""Shared test fixtures. TEST_DATA_DIR must point to the folder containing the sample tables."""

import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from storemart.schemas import INPUT_SCHEMAS
from storemart.session import build_session
from storemart.warehouse.layers import Warehouse
from tests import awkward
from tests.colliding import generate_colliding_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one that observes DST.
            "spark.sql.session.timeZone": "Europe/Madrid",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_rows(samples) -> dict[str, list[tuple]]:
    """Return the rows of the smallest sample tables plus the edge-case rows."""
    tables = {}
    for name, schema in INPUT_SCHEMAS.items():
        sample = pq.read_table(
            samples / "sf0.001" / f"{name}.parquet", columns=schema.names
        )
        tables[name] = [tuple(row.values()) for row in sample.to_pylist()] + getattr(
            awkward, name
        )
    return tables


@pytest.fixture(scope="session")
def mixed_dir(mixed_rows, tmp_path_factory) -> str:
    """Write `mixed_rows` to a data folder and return its path."""
    return write_data_folder(tmp_path_factory.mktemp("data"), **mixed_rows)


@pytest.fixture(scope="session")
def colliding_rows() -> dict[str, list[tuple]]:
    return generate_colliding_tables(seed=1)


@pytest.fixture(scope="session")
def colliding_dir(colliding_rows, tmp_path_factory) -> str:
    """Write `colliding_rows` to a data folder and return its path."""
    return write_data_folder(tmp_path_factory.mktemp("data"), **colliding_rows)


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that reopens the same warehouse, simulating a job restart."""
    schema = f"test_{uuid.uuid4().hex[:8]}"
    return lambda **options: Warehouse(
        spark, str(tmp_path / "warehouse"), "dev", schema, **options
    )


@pytest.fixture
def warehouse(open_warehouse):
    return open_warehouse()
