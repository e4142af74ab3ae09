import pytest

from tests.support.odd_tables import write_edge_case_tables
from tests.support.sessions import (
    EDGE_CASE_DATASET,
    connect_duckdb,
    create_local_session,
    get_sample_folder,
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help=f"sets of tables to run the queries on: folders in TEST_DATA_DIR, or {EDGE_CASE_DATASET}",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Generate every raw table with edge-case rows and return their folder."""
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def data_dir(request, odd_dir):
    return (
        odd_dir
        if request.param == EDGE_CASE_DATASET
        else get_sample_folder(request.param)
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
