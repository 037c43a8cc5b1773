"""Tests that table writes are atomic and scratch space uses the cluster's shared storage."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_sorted_rows
from tillbook.operators.frames import create_small_dataframe
from tillbook.session import scratch_folder
from tillbook.sources import tables


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "id string, n int")


def test_table_can_be_overwritten_from_its_own_data(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame(("a", 1)), step=1)
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id", "n + 1 AS n"), step=2)

    assert collect_sorted_rows(warehouse.table("t").read()) == [("a", 2)]
    assert collect_sorted_rows(previous_df) == [("a", 1)]
    assert collect_sorted_rows(table.history("step int")) == [(1,), (2,)]
    assert [folder.split("=")[-1][:2] for folder in table.unused_folders()] == ["v1"]


def test_failed_write_preserves_previous_version(spark, warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("string(id) AS id", "int(1 / (id - 8)) AS n")
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_publish_is_rejected_after_concurrent_write(warehouse, frame):
    stale_draft = warehouse.table("t").draft(frame(("slow", 1)))
    warehouse.table("t").replace(frame(("fast", 1)))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert collect_sorted_rows(warehouse.table("t").read()) == [("fast", 1)]


def test_upsert_based_on_stale_version_is_rejected(warehouse, frame, monkeypatch):
    table = warehouse.table("t")
    original_draft = table.draft

    def draft_after_concurrent_upsert(df, **options):
        warehouse.table("t").upsert(frame(("fast", 1)), "id")
        return original_draft(df, **options)

    monkeypatch.setattr(table, "draft", draft_after_concurrent_upsert)
    with pytest.raises(FileExistsError):
        table.upsert(frame(("slow", 1)), "id")
    assert collect_sorted_rows(table.read()) == [("fast", 1)]


def test_reading_unpublished_table_fails(warehouse, frame):
    warehouse.table("t").draft(frame(("a", 1)))
    assert warehouse.table_names() == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_only_specified_partitions_are_replaced(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame(("a", 1), ("b", 2), ("c", 3)), "n")
    untouched_files = {path for path in table.read().inputFiles() if "/n=1/" in path}
    table.replace_partitions(frame(("B", 2), ("d", 4)), "n", [2, 3, 4])

    assert collect_sorted_rows(table.read()) == [("B", 2), ("a", 1), ("d", 4)]
    assert untouched_files and untouched_files <= set(table.read().inputFiles())
    with pytest.raises(ValueError, match="n=1"):
        table.replace_partitions(frame(("stray", 1)), "n", [2])


def test_upserts_replace_all_rows_per_key_across_compactions(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_WRITES", 2)
    expected = [("a", 0), ("a", 0), ("b", 0), ("z", 0), ("z", 0)]
    warehouse.table("t").replace(frame(*expected))
    for step, ids in enumerate(["b", "aac", "", "cd", "b", "bb", "e"], start=1):
        rows = [(key, step) for key in ids]
        warehouse.table("t").upsert(frame(*rows), "id")
        expected = sorted([row for row in expected if row[0] not in ids] + rows)

        table = warehouse.table("t")
        assert collect_sorted_rows(table.read()) == expected
        assert table.current().number == step + 1
        assert len(table.current().folders) <= 3


def test_appends_are_compacted_without_losing_rows(warehouse, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_WRITES", 2)
    table = warehouse.table("t")
    for step in range(1, 6):
        table.append(frame(("same", 1)))
        assert collect_sorted_rows(table.read()) == [("same", 1)] * step
        assert len(table.current().folders) <= 3


def test_small_upserts_do_not_rewrite_large_base(spark, warehouse, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_WRITES", 2)
    table = warehouse.table("t")
    table.replace(spark.range(100_000).selectExpr("string(id) AS id", "0 AS n"))
    (base_folder,) = table.current().folders
    for step in range(1, 6):
        table.upsert(frame(("0", step), (str(step), step)), "id")
        assert (
            table.current().folders[0] == base_folder
            and len(table.current().folders) <= 3
        )
    assert table.read().count() == 100_000
    assert collect_sorted_rows(table.read().filter("n > 0")) == [
        ("0", 5),
        *((str(n), n) for n in range(1, 6)),
    ]


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_uses_cluster_checkpoint_dir():
    assert scratch_folder(mock_cluster_session("hdfs:///shared/")).startswith(
        "hdfs:///shared/tillbook-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session(None))
