"""Tests for stream restarts, micro-batch replays and late-arriving data."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from partwise import Table
from partwise.catalog import Field
from partwise.errors import CheckpointError
from partwise.jobs.streams import stream_log_level_counts
from partwise.operators.compaction import compact
from partwise.shop import EVENTS, REVISION_PRECEDENCE, SALES
from partwise.sources.layouts import RecordLayout
from partwise.streaming import aggregates
from partwise.streaming.revisions import RevisionStore
from partwise.streaming.runner import run_available_now
from partwise.streaming.sessions import PARTIAL_SESSIONS, SessionStore
from partwise.streaming.sinks import (
    append_distinct,
    append_exactly_once,
    upsert_aggregate,
)
from partwise.streaming.sources import read_text_stream, read_parquet_stream
from tests.helpers import (
    to_multiset,
    get_data_file_mtimes,
    create_df,
    names,
    collect_tuples,
    write_datasets,
)

REVISION_DEFINITION = SALES.with_columns(Field("exported_at", "timestamp"))
WEEK_SECONDS = 7 * 86_400


class StreamReplayHarness:
    """Runs a sink on each new batch, then replays it to simulate a crash before the commit."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = folder / "landing"
        self.checkpoint = folder / "checkpoint"

    def send(self, definition, rows, sink):
        batch_df = create_df(self.spark, definition, rows)
        batch_df.write.mode("append").parquet(str(self.landing))
        self.run(
            lambda: sink(
                read_parquet_stream(self.spark, str(self.landing), batch_df.schema)
            )
        )

    def run(self, create_writer):
        run_available_now(self.spark, create_writer(), str(self.checkpoint))
        self.replay(create_writer)

    def replay(self, create_writer):
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.iterdir():
            if path.name in (str(last_batch_id), f".{last_batch_id}.crc"):
                path.unlink()
        run_available_now(self.spark, create_writer(), str(self.checkpoint))


@pytest.fixture
def stream(spark, tmp_path):
    return StreamReplayHarness(spark, tmp_path)


def make_event(timestamp, user=1, payload=None, date="1970-01-01"):
    return user, None, payload, timestamp, date


def make_revision(sale_id, product, hour, month):
    exported_at = hour and datetime.datetime(2024, 4, 1, hour, tzinfo=datetime.UTC)
    return sale_id, product, None, None, exported_at, 2024, month


def test_files_are_appended_exactly_once(spark, warehouse, stream):
    table = warehouse.create_table("t", SALES)

    def create_writer():
        records_df = read_text_stream(
            spark, str(stream.landing), RecordLayout.of(SALES)
        )
        return append_exactly_once(records_df, table, (warehouse.root / "notes").uri)

    for month, file_name in [(2, "a.csv"), (1, "late.csv"), (1, "copy.csv")]:
        partition_dir = stream.landing / f"year=2024/month={month}/day=1"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / file_name).write_text("1,a,x\n\n")
        stream.run(create_writer)
        compact(table)
        assert table.scan().count() == len(list(stream.landing.rglob("*.csv")))
    assert to_multiset(table.scan()) == to_multiset(
        [(1, "a", None, None, 2024, month) for month in (1, 1, 2)]
    )
    assert names(table.partitions()) == ["year=2024/month=1", "year=2024/month=2"]


def test_replay_completes_partially_published_batch_idempotently(
    spark, warehouse, stream
):
    table = warehouse.create_table("t", EVENTS)
    rows = [make_event(1, date="a"), make_event(2, date="b")]

    def sink(events_df):
        return append_exactly_once(events_df, table, (warehouse.root / "notes").uri)

    stream.send(EVENTS, rows, sink)
    table.clear(["date=b"])
    for _ in range(2):
        stream.replay(
            lambda: sink(
                read_parquet_stream(spark, str(stream.landing), table.scan().schema)
            )
        )
        assert to_multiset(table.scan()) == to_multiset(rows)


def test_backlog_is_processed_in_multiple_micro_batches(spark, warehouse, stream):
    table = warehouse.create_table("t", EVENTS)
    batch_log_dir = warehouse.root / "notes"
    batch_df = create_df(spark, EVENTS, [make_event(5)])
    for _ in range(3):
        batch_df.write.mode("append").parquet(str(stream.landing))

    def run_query(checkpoint):
        events_df = read_parquet_stream(
            spark, str(stream.landing), batch_df.schema, max_batch_bytes=1
        )
        run_available_now(
            spark,
            append_exactly_once(events_df, table, batch_log_dir.uri),
            str(checkpoint),
        )

    run_query(stream.checkpoint)
    with pytest.raises(StreamingQueryException, match="use its own checkpoint"):
        run_query(stream.checkpoint.with_name("fresh"))
    assert table.scan().count() == len(batch_log_dir.children()) == 3


def test_redelivered_events_are_deduplicated(warehouse, stream):
    table = warehouse.create_table("t", EVENTS)
    for rows in (
        [make_event(None), make_event(5)] * 2,
        [make_event(5, date="other")],
        [make_event(None), make_event(6)],
    ):
        stream.send(EVENTS, rows, lambda events_df: append_distinct(events_df, table))
    assert to_multiset(table.scan()) == to_multiset(
        [make_event(None), make_event(5), make_event(6), make_event(5, date="other")]
    )


def test_hourly_counts_include_very_late_events(warehouse, stream):
    table = warehouse.create_table("t", aggregates.HOURLY_EVENTS)

    def sink(events_df):
        counts_df = aggregates.hourly_event_counts(events_df)
        return upsert_aggregate(counts_df, table, aggregates.HOURLY_EVENTS_KEY)

    stream.send(
        EVENTS,
        [make_event(1), make_event(3600), make_event(3600 * 10**5), make_event(0)],
        sink,
    )
    unaffected_mtimes = get_data_file_mtimes(table, "year=1981")
    stream.send(
        EVENTS, [make_event(3599, payload='{"amount":2.5}', date="1999-01-01")], sink
    )
    assert to_multiset(table.scan().drop("year", "month")) == to_multiset(
        [
            (0, None, 2, 1, 2.5),
            (3600, None, 1, 0, None),
            (3600 * 10**5, None, 1, 0, None),
        ]
    )
    assert (
        unaffected_mtimes
        and get_data_file_mtimes(table, "year=1981") == unaffected_mtimes
    )


def test_late_event_merges_sessions_across_time_slices(warehouse, stream):
    store = SessionStore(warehouse.create_table("t", PARTIAL_SESSIONS))
    stream.send(
        EVENTS,
        [
            make_event(WEEK_SECONDS - 2000),
            make_event(WEEK_SECONDS + 1600),
            make_event(WEEK_SECONDS + 3401),
        ],
        store.sink,
    )
    assert store.sessions().count() == 3
    stream.send(
        EVENTS,
        [make_event(WEEK_SECONDS - 200)] * 2 + [make_event(5, user=None)],
        store.sink,
    )
    assert to_multiset(store.sessions()) == to_multiset(
        [
            (1, WEEK_SECONDS - 2000, WEEK_SECONDS + 1600, 4),
            (1, WEEK_SECONDS + 3401, WEEK_SECONDS + 3401, 1),
        ]
    )


def test_replay_completes_partially_written_session_batch(spark, warehouse):
    store = SessionStore(warehouse.create_table("t", PARTIAL_SESSIONS))
    batch = [make_event(5), make_event(WEEK_SECONDS + 5)]
    store.merge(create_df(spark, EVENTS, batch[:1]), 0)
    store.merge(create_df(spark, EVENTS, batch), 0)
    assert to_multiset(store.sessions()) == to_multiset(
        [(1, 5, 5, 1), (1, WEEK_SECONDS + 5, WEEK_SECONDS + 5, 1)]
    )


def test_late_event_rewrites_no_files_and_compaction_preserves_sessions(
    spark, warehouse
):
    store = SessionStore(warehouse.create_table("t", PARTIAL_SESSIONS))
    for batch_id in range(2):
        store.merge(
            create_df(
                spark, EVENTS, [make_event(9 + batch_id, user) for user in range(500)]
            ),
            batch_id,
        )
    mtimes = get_data_file_mtimes(store.table)
    store.merge(create_df(spark, EVENTS, [make_event(5)]), 2)
    assert (
        mtimes.items() < get_data_file_mtimes(store.table).items()
        and store.table.scan().count() == 1001
    )

    sessions = to_multiset(store.sessions())
    store.compact()
    store.merge(create_df(spark, EVENTS, [make_event(5)]), 2)
    assert (
        store.table.scan().count() == 501 and to_multiset(store.sessions()) == sessions
    )
    assert (1, 5, 10, 3) in sessions


@pytest.fixture
def revisions(warehouse):
    return RevisionStore.open(
        warehouse, "t", REVISION_DEFINITION, "id", REVISION_PRECEDENCE
    )


def get_current_revisions(store):
    return sorted(
        collect_tuples(
            store.table.scan().select("id", "product", "month", "revision_count")
        )
    )


def test_keeps_latest_revision_regardless_of_arrival_order(revisions, stream):
    stream.send(
        REVISION_DEFINITION,
        [make_revision(1, "old", 1, 1), make_revision(2, "new", 5, 3)],
        revisions.sink,
    )
    stream.send(
        REVISION_DEFINITION,
        [make_revision(1, None, 2, 2), make_revision(2, "old", None, 4)],
        revisions.sink,
    )
    stream.send(
        REVISION_DEFINITION, [make_revision(None, "no id", 9, 1)], revisions.sink
    )
    assert get_current_revisions(revisions) == [(1, None, 2, 2), (2, "new", 3, 2)]


@pytest.mark.parametrize("written", ["new partition", "old partition"])
def test_replay_completes_interrupted_cross_partition_move(
    spark, revisions, monkeypatch, written
):
    revisions.merge(
        create_df(spark, REVISION_DEFINITION, [make_revision(1, "old", 1, 1)] * 2), 0
    )
    update_df = create_df(spark, REVISION_DEFINITION, [make_revision(1, "new", 2, 2)])
    original_overwrite = Table.overwrite

    def interrupted_overwrite(self, rows, emptied=(), **options):
        if not emptied or written == "new partition":
            original_overwrite(self, rows, **options)
        if emptied:
            self.clear(emptied if written == "old partition" else [])
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite", interrupted_overwrite)
        revisions.merge(update_df, 1)
    revisions.merge(update_df, 1)
    assert get_current_revisions(revisions) == [(1, "new", 2, 3)]


@pytest.mark.parametrize("filled_file", [1, 2])
def test_handles_batch_with_only_empty_files(spark, tmp_path, filled_file):
    arrived_at = datetime.datetime(2024, 4, 1, tzinfo=datetime.UTC)
    datasets = {
        "source_files": [
            (file_id, "app.log", "logs", 2024, 1, 5, arrived_at) for file_id in (1, 2)
        ],
        "source_lines": [(filled_file, 1, "a,b,info")],
    }
    counts_df = stream_log_level_counts(spark, write_datasets(tmp_path, datasets))
    assert collect_tuples(counts_df) == [(2024, 1, 5, "INFO", 1)]


def test_stale_checkpoint_is_rejected(spark, warehouse, revisions):
    session_store = SessionStore(warehouse.create_table("sessions", PARTIAL_SESSIONS))
    for store, batch_df in [
        (session_store, create_df(spark, EVENTS, [make_event(5)])),
        (
            revisions,
            create_df(spark, REVISION_DEFINITION, [make_revision(1, "a", 1, 1)]),
        ),
    ]:
        store.merge(batch_df, 7)
        with pytest.raises(CheckpointError):
            store.merge(batch_df, 0)
