"""A durable journal of load queue progress."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from partwise.catalog import Table, Warehouse
from partwise.errors import QueueError
from partwise.operators.intents import WriteIntent, recover_intents
from partwise.plans.loads import Load, LoadRequest, Outcome, Status
from partwise.runtime.notes import JsonJournal
from partwise.runtime.paths import StoragePath


class LoadJournal:
    """Tracks request outcomes and the write intents of pending appends.

    Outcomes are final, including rejections. To retry a request, give it a new id.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.outcomes: dict[int, Outcome] = {}
        self._requests: dict[int, dict] = {}
        self._announced: dict[str, dict[int, tuple[int, WriteIntent]]] = {}
        self._notes = JsonJournal(StoragePath(spark, folder))
        for entry in self._notes.read():
            self._apply(entry)

    def admit(self, requests: Iterable[LoadRequest]) -> None:
        """Record each request's arguments so that a conflicting reuse of its id isn't skipped."""
        serialized = [
            (
                request.request_id,
                {name: str(value) for name, value in vars(request).items()},
            )
            for request in requests
        ]
        for request_id, fields in serialized:
            if self._requests.get(request_id, fields) != fields:
                raise QueueError(
                    f"the journal knows request {request_id} with other arguments"
                )
        new_requests = [entry for entry in serialized if entry[0] not in self._requests]
        if new_requests:
            self._add(table=None, requests=new_requests)

    def announce(
        self, table: Table, appends: Sequence[Load], intents: Iterable[WriteIntent]
    ) -> None:
        """Record intents for appends to distinct partitions before their files are published."""
        loads_by_partition = {load.partition: load for load in appends}
        load_intents = (
            (loads_by_partition[intent.partition(table)], intent) for intent in intents
        )
        entries = [
            (load.request.request_id, load.records, intent)
            for load, intent in load_intents
        ]
        self._add(table=str(table.name), intents=entries)

    def record(self, outcomes: Iterable[Outcome], table: Table | None = None) -> None:
        """Record outcomes and, if ``table`` is given, clear all of its pending intents."""
        self._add(
            table=table and str(table.name),
            outcomes=[outcome._asdict() for outcome in outcomes],
        )

    def recover(self, warehouse: Warehouse) -> None:
        """Recover an interrupted run by recording completed appends and rolling back the rest."""
        for table_name, pending in list(self._announced.items()):
            table = warehouse.table(table_name)
            completed = recover_intents(
                table, (intent for _, intent in pending.values())
            )
            row_counts = table.row_counts(
                intent.partition(table) for intent in completed
            )
            outcomes = [
                Outcome(
                    request_id,
                    Status.LOADED,
                    table_name=table_name,
                    partition_name=intent.partition(table).name,
                    rows_loaded=record_count,
                    rows_in_partition=row_counts[intent.partition(table)],
                )
                for request_id, (record_count, intent) in pending.items()
                if intent in completed
            ]
            self.record(outcomes, table)

    def _add(self, **entry) -> None:
        self._notes.add(entry)
        self._apply(entry)

    def _apply(self, entry: dict) -> None:
        self._requests.update(entry.get("requests", ()))
        for outcome in entry.get("outcomes", ()):
            self.outcomes[outcome["request_id"]] = Outcome(**outcome)
        self._announced.pop(entry["table"], None)
        if entry.get("intents"):
            self._announced[entry["table"]] = {
                request_id: (record_count, WriteIntent(*intent))
                for request_id, record_count, intent in entry["intents"]
            }
