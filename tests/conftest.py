from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmart.plans.statements import load_statements
from fleetmart.session import VFORK_JVM_OPTION, build_local_session
from fleetmart.sources.store import TableStore
from tests.builders import SCHEMAS, make_edge_case_rows, table
from tests.comparison import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny plans, so the optimising JIT compiler costs more time than it saves.
    jvm_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.extraJavaOptions": f"{jvm_options} {VFORK_JVM_OPTION}",
    }
    session = build_local_session(3, "4g", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "the store"))


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory) -> str:
    """Write the sf0.001 source tables with extra edge-case rows and return the directory."""
    tables_dir = tmp_path_factory.mktemp("tables")
    edge_case_rows = make_edge_case_rows()
    for name, schema in SCHEMAS.items():
        base_table = pq.read_table(test_data / "sf0.001" / f"{name}.parquet").cast(
            schema
        )
        pq.write_table(
            pa.concat_tables([base_table, table(name, edge_case_rows.get(name, []))]),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def stated():
    """Return a function that runs one of the library's SQL statements by name against a data directory."""
    statements = load_statements()
    return lambda name, tables_dir: run_sql(statements[name], str(tables_dir))
