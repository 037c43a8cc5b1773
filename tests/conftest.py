"""Shared fixtures for the Spark session and shop datasets."""

import os
from pathlib import Path

import pytest

from tests.shops import generate_dirty_tables, write_tables
from tillbook.session import local_session
from tillbook.sources.tables import Draft
from tillbook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        min(os.cpu_count(), 8), {"spark.sql.shuffle.partitions": "3"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_shops() -> Path:
    """The folder that holds a generated shop at the scales sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(sample_shops) -> str:
    return str(sample_shops / "sf0.01")


@pytest.fixture(scope="session")
def dirty_shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a one-time failure just before or after a given table version is published."""
    original_publish = Draft.publish

    def inject_failure(table: str, version: int, just_after: bool = False) -> None:
        def publish_or_fail(draft, **metadata):
            is_target = (
                draft.table.folder.path.endswith(table)
                and draft.version.number == version
            )
            if just_after or not is_target:
                original_publish(draft, **metadata)
            if is_target:
                monkeypatch.setattr(Draft, "publish", original_publish)
                raise InterruptedError(f"stopped at {table}")

        monkeypatch.setattr(Draft, "publish", publish_or_fail)

    return inject_failure
