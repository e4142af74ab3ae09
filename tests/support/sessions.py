"""Spark and DuckDB sessions for tests."""

import os
import tempfile
from pathlib import Path

import duckdb
from pyspark.sql import SparkSession

from lumatile.sources.tables import SCHEMAS, table_path

EDGE_CASE_DATASET = "built"


def get_sample_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_local_session(warehouse_dir: Path) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    # Use all cores and retry failed tasks once to mimic a cluster.
    spark = (
        SparkSession.builder.master("local[*,2]").config(map=spark_conf).getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect(
        config={"temp_directory": tempfile.mkdtemp(prefix="duckdb-")}
    )
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def fetch_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    return connection.sql(sql).to_arrow_table().to_pylist()
