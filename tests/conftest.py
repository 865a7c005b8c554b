import os
from pathlib import Path

import pytest

from stayline import schemas
from stayline.plans.settings import Sources
from stayline.runtime import build_session, concurrent_map
from stayline.sources.csv_files import write_csv
from stayline.sources.store import Store
from stayline.sources.tables import read_table
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> str:
    """Return a directory of small Parquet tables that include edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def sources(spark, tables, tmp_path_factory) -> Sources:
    """Export the raw tables from the `tables` fixture as CSV sources."""
    csv_dir = str(tmp_path_factory.mktemp("delivery"))
    table_names = [*schemas.HISTORY_TABLES, *schemas.NEW_PERIOD_TABLES]
    concurrent_map(
        spark,
        lambda name: write_csv(read_table(spark, tables, name), f"{csv_dir}/{name}"),
        table_names,
    )
    return Sources(history=csv_dir, new_period=csv_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs run like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
