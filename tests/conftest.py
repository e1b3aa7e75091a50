"""Shared SparkSession and source table fixtures."""

import os
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.shops import make_edge_case_tables, write_source_tables
from tillcast.datasets.splits import build_splits
from tillcast.models.demand import DEFAULT_FOREST_SETTINGS, DemandModel
from tillcast.models.training import Trial
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "3g",
        # The tests run many short queries, which are fastest with the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=400m"
        ),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.local.dir": str(base_dir / "local"),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    """Return the path to a dataset large enough (over 1,000 SKUs) to measure model accuracy."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture
def shop(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows as source tables in a new directory."""
    return lambda **tables: write_source_tables(
        tmp_path_factory.mktemp("shop"), **tables
    )


@pytest.fixture
def session_settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the shared session's configuration for one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def interrupt(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a helper that simulates a job interruption by failing the nth call to a function.

    The error is raised before the function runs, or after it completes if `after` is true.
    """

    def inject_failure(
        owner: object, name: str, call: int = 1, after: bool = False
    ) -> None:
        original = getattr(owner, name)
        call_counter = count(1)

        @wraps(original)
        def wrapper(*args, **kwargs):
            if next(call_counter) != call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(owner, name, wrapper)

    return inject_failure


@pytest.fixture(scope="session")
def trial(spark: SparkSession, medium_shop: str) -> Trial:
    return Trial.prepare(build_splits(spark, medium_shop))


@pytest.fixture(scope="session")
def model(trial: Trial) -> DemandModel:
    """Train a demand model on `medium_shop` with the jobs' default settings."""
    return trial.fit(forest=DEFAULT_FOREST_SETTINGS, seed=42)
