"""Tests that executors read client-local files only from staged copies on shared storage."""

import gzip

import pytest

from partwise import Table, load_files
from partwise.operators.uploads import load_client_files
from partwise.runtime.scratch import shared_folder
from partwise.shop import LOGS, SALES
from partwise.sources.delivery import SourceFile
from tests.helpers import to_multiset, local, collect_tuples


@pytest.fixture
def opened(spark, warehouse, monkeypatch):
    """Record the files read by appends, and check on teardown they were staged and cleaned up."""
    shared_dir = local(shared_folder(spark))
    original_append = Table.append
    input_files = []

    def spy_append(table, rows, **options):
        input_files.extend(rows.inputFiles())
        original_append(table, rows, **options)

    monkeypatch.setattr(Table, "append", spy_append)
    initial_entries = set(shared_dir.iterdir())
    yield input_files
    assert set(shared_dir.iterdir()) == initial_entries
    assert all(f"{shared_dir}/staging-" in file for file in input_files)


def test_local_source_is_staged_and_cleaned_up(warehouse, tmp_path, opened):
    warehouse.create_table("sales", SALES)
    source_path = tmp_path / "tills [1].csv.gz"
    source_path.write_bytes(gzip.compress(b"1,a,1,x\n"))
    assert (
        load_files(
            warehouse, "sales", str(source_path), "year=1,month=1"
        ).rows_in_partition
        == 1
    )
    assert (
        load_files(warehouse, "sales", str(source_path), "year=1").status
        == "bad_partition"
    )
    assert source_path.exists() and len(opened) == 1


def test_duplicate_file_names_do_not_collide_and_missing_file_is_skipped(
    warehouse, tmp_path, opened
):
    table = warehouse.create_table("logs", LOGS)
    source_paths = {}
    for file_id, content in enumerate(["a,é,INFO\n\n", "b\n", "", None]):
        path = tmp_path / str(file_id) / "_app.log"
        path.parent.mkdir()
        if content is not None:
            path.write_text(content, encoding="utf-8")
        source_paths[
            SourceFile(file_id, "_app.log", "logs", 2024, 1, 1 + file_id // 2)
        ] = str(path)
    report_df = load_client_files({"logs": table}, source_paths)
    assert [row[4:] for row in collect_tuples(report_df)] == [
        (11, 1, 2),
        (2, 1, 2),
        (0, 0, 0),
        (None,) * 3,
    ]
    assert to_multiset(table.scan()) == to_multiset(
        [("a", "é", "INFO", 2024, 1, 1), ("b", None, None, 2024, 1, 1)]
    )
    assert opened and len(list(tmp_path.rglob("_app.log"))) == 3


def test_staged_files_are_cleaned_up_on_failure(
    warehouse, tmp_path, opened, monkeypatch
):
    (tmp_path / "f").write_text("1,a,1,x\n")
    source_paths = {SourceFile(1, "f", "sales", 2024, 1, 1): str(tmp_path / "f")}
    monkeypatch.setattr(Table, "append", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load_client_files(
            {"sales": warehouse.create_table("sales", SALES)}, source_paths
        )
