import os
from pathlib import Path

import pytest

from payerlake.plans.warehouse import Warehouse
from payerlake.session import build_session
from tests.support.odd_data import generate_edge_case_tables, write_datasets


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.001,made-up",
        help="the data to check results on: folders under TEST_DATA_DIR, 'made-up', 'made-up:<seed>' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("data").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use fewer buckets than shuffle partitions to catch code that assumes the counts are equal.
            "spark.payerlake.buckets": "2",
            # Use a large, fractional-hour UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder(spark, tmp_path_factory):
    """Return a function that resolves a dataset name to its directory, generating synthetic data on first use."""
    generated_dirs = {}

    def resolve_data_dir(name: str) -> str:
        kind, _, seed = name.partition(":")
        if kind not in ("made-up", "empty"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                    pytrace=False,
                )
            return str(Path(os.environ["TEST_DATA_DIR"], name))
        if name not in generated_dirs:
            tables = (
                generate_edge_case_tables(int(seed or 0)) if kind == "made-up" else {}
            )
            generated_dirs[name] = write_datasets(tmp_path_factory.mktemp(kind), tables)
        return generated_dirs[name]

    return resolve_data_dir


@pytest.fixture
def data_dir(request, data_folder) -> str:
    return data_folder(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def override_conf(overrides: dict[str, str]) -> None:
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield override_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)
