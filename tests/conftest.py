import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.odd_tables import EdgeCaseRowGenerator, write_tables
from tillhouse.session import get_or_create_session
from tillhouse.sources.folders import Folder
from tillhouse.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Tests run many short jobs, which don't benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_or_create_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_sets(data_root, tmp_path_factory) -> dict[str, Path]:
    """Return paths to complete input datasets: realistic, edge-case, extreme-value and empty."""
    extreme_generator = EdgeCaseRowGenerator(seed=5, extreme_share=0.015)
    return {
        "sample": data_root / "sf0.001",
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), EdgeCaseRowGenerator(seed=1).tables()
        ),
        "extreme": write_tables(
            tmp_path_factory.mktemp("extreme"), extreme_generator.tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def ahead(request):
    """Precompute results in a thread pool, since a single small job leaves most cores idle.

    Yields a function that submits `run` with the parameters of each selected test that uses the
    given fixture. It returns a callable that blocks until a given test case's result is ready.
    """
    pool = ThreadPoolExecutor(8)

    def submit_cases(fixture_name: str, run):
        tests = [
            test for test in request.session.items if fixture_name in test.fixturenames
        ]
        cases = [test.callspec.params for test in tests]
        futures = {frozenset(case.items()): pool.submit(run, **case) for case in cases}
        return lambda **case: futures[frozenset(case.items())].result()

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_write(monkeypatch):
    """Inject a job failure after a table's rows are staged but before they are committed."""
    original_rename = Folder.rename

    @contextmanager
    def fail_before_commit(table: str):
        def rename_or_fail(folder: Folder, staging_name: str, target_name: str) -> None:
            if folder.path.endswith(table) and folder.glob(
                f"{staging_name}/*/*.parquet"
            ):
                raise RuntimeError("stopped on purpose")
            original_rename(folder, staging_name, target_name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Folder, "rename", rename_or_fail)
            yield

    return fail_before_commit


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
