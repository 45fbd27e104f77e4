import os

import pytest

from foldwise.session import session_builder
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """A session with AQE partition coalescing disabled, so tiny inputs still cross partition and block boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Tiny jobs spend most of their time on code generation and on connecting to Python workers.
        "spark.sql.codegen.wholeStage": "false",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = (
        session_builder("foldwise tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_folder) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_folder) -> str:
    """Tables with enough rows for held-out accuracy to be meaningful."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def odd(tiny, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory) -> str:
    return write_empty_tables(tiny, tmp_path_factory.mktemp("empty"))
