"""Tests for incremental backups and restoring them without the source table."""

import pytest

from partwise.errors import SourceNotFoundError, VerificationError
from partwise.operators.backup import BackupSet
from partwise.runtime.notes import JsonJournal
from partwise.shop import EVENTS
from tests.helpers import to_multiset, create_populated_table, create_df, local, names

ROWS = [(1, "view", "", None, date) for date in ("007", "007", "a b/c", None)]
LATE_ROWS = [(2, None, "x\ny", 5, "007")]


@pytest.fixture
def backups(spark, tmp_path):
    return BackupSet(spark, str(tmp_path))


@pytest.mark.parametrize(
    "definition", [EVENTS.bucketed(2, "user_id"), EVENTS.stored_as("textfile")]
)
def test_copies_only_changed_partitions_and_restores_any_version(
    spark, warehouse, backups, definition
):
    table = create_populated_table(warehouse, definition, ROWS)
    table.add_partitions(["date=empty"])
    partitions = table.partitions()
    assert len(backups.take(table).copied) == 3
    files = set(local(backups.folder).rglob("part-*"))
    assert (
        backups.take(table) == (2, [])
        and set(local(backups.folder).rglob("part-*")) == files
    )

    table.append(create_df(spark, definition, LATE_ROWS))
    table.drop_partitions(["date=a b/c"])
    table.add_columns("host string")
    assert names(backups.take(table).copied) == ["date=007"]
    latest_rows = to_multiset(table.scan())
    warehouse.drop_table("t")

    restored_v1 = backups.restore(warehouse, "first", 1)
    assert (
        restored_v1.definition,
        restored_v1.partitions(),
        to_multiset(restored_v1.scan()),
    ) == (definition, partitions, to_multiset(ROWS))
    assert to_multiset(backups.restore(warehouse, "t").scan()) == latest_rows


def test_failed_backup_is_not_committed_and_preserves_previous_backup(
    spark, warehouse, backups, monkeypatch
):
    table = create_populated_table(warehouse, EVENTS, ROWS)
    backups.take(table)
    table.overwrite(create_df(spark, EVENTS, LATE_ROWS))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(JsonJournal, "add", lambda *_: 1 / 0)
        backups.take(table)
    with pytest.raises(SourceNotFoundError):
        backups.restore(warehouse, "second", 2)
    assert to_multiset(backups.restore(warehouse, "first").scan()) == to_multiset(ROWS)
    assert names(backups.take(table).copied) == ["date=007"]


def test_rejects_backup_path_inside_table_location(spark, warehouse):
    table = warehouse.create_table("t", EVENTS)
    with pytest.raises(VerificationError):
        BackupSet(spark, (table.location / "backups").uri).take(table)
