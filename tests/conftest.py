from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.rows import RowTables, read_tables, to_arrow, write_tables
from tests.support.worlds import generate_random_dataset
from tidebook.session import build_session
from tidebook.sources.store import Store, Transaction
from tidebook.sources.tables import Backup


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also repeat the slow tests on further inputs",
    )


def pytest_collection_modifyitems(
    config: pytest.Config, items: list[pytest.Item]
) -> None:
    if not config.getoption("--thorough"):
        deselected = [item for item in items if item.get_closest_marker("thorough")]
        config.hook.pytest_deselected(items=deselected)
        items[:] = [item for item in items if item not in deselected]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs generate more code than the default code cache holds.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # The UTC+05:45 offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcasts disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@dataclass(frozen=True)
class DatasetFixture:
    folder: str
    tables: RowTables

    @classmethod
    def at(cls, folder: Path) -> DatasetFixture:
        return cls(str(folder), read_tables(folder))

    def is_sample(self) -> bool:
        return Path(self.folder).name.startswith("sf")

    def __repr__(self) -> str:
        return self.folder


EXTRA_DATASETS = [
    pytest.param(name, marks=pytest.mark.thorough)
    for name in ("empty", "sf0.001", "odd")
]


@pytest.fixture(scope="session", params=["sf0.01", "odd rows", *EXTRA_DATASETS])
def dataset(
    request: pytest.FixtureRequest,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> DatasetFixture:
    """Parametrize over the sample tables, a small exchange dataset of edge cases, and empty tables."""
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("there is no sample with nulls and repeated rows")
    if request.param not in ("odd rows", "empty"):
        return DatasetFixture.at(data_root / request.param)
    tables = generate_random_dataset(seed=1) if request.param == "odd rows" else {}
    return DatasetFixture.at(write_tables(tmp_path_factory.mktemp("tables"), tables))


@pytest.fixture(scope="session")
def large_dataset(data_root: Path) -> DatasetFixture:
    """Return a dataset large enough to measure the accuracy of models and sketches."""
    return DatasetFixture.at(data_root / "sf0.1")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def messages(spark):
    return lambda *rows: spark.createDataFrame(to_arrow("stream_messages", rows))


@pytest.fixture(scope="session")
def world():
    return generate_random_dataset(seed=7, blocks=60, messages=30)


@pytest.fixture
def backup(spark, tmp_path, world):
    return Backup(spark, write_tables(tmp_path, world))


@pytest.fixture
def writes(monkeypatch):
    """Record the label and rows of every ``Transaction.write`` call."""
    calls, original_write = [], Transaction.write

    def record_write(tx, label, rows, **options):
        calls.append((label, rows))
        return original_write(tx, label, rows, **options)

    monkeypatch.setattr(Transaction, "write", record_write)
    return calls
