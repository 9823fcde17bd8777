"""Validate and load files into partitions, for a single request or a queue of requests."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterable
from functools import cache, partial

from partwise.catalog import PartitionSpec, Table, TableDefinition, TableName, Warehouse
from partwise.errors import QueueError
from partwise.operators.intents import append_with_intents
from partwise.operators.journal import LoadJournal
from partwise.operators.loading import read_for_partitions
from partwise.plans.loads import LoadRequest, Outcome, Status, LoadStep, plan_loads
from partwise.runtime.session import map_concurrently
from partwise.sources.files import LineSource, StagingSource
from partwise.sources.layouts import MalformedRecordPolicy

logger = logging.getLogger(__name__)

ProgressCallback = Callable[[int, int], None]


def load_files(
    warehouse: Warehouse,
    table_name: str | None,
    source_path: str | None,
    partition_spec: PartitionSpec | None,
    *,
    database_name: str | None = None,
    source_type: str | None = None,
    overwrite: bool = False,
    create_partition: bool = False,
    max_records_per_file: int | None = None,
    source: LineSource | None = None,
) -> Outcome:
    """Validate one request, load its files and count the rows in the target partition."""
    request = LoadRequest(
        table_name,
        source_path,
        partition_spec,
        database_name,
        source_type,
        overwrite_flag=overwrite,
        create_flag=create_partition,
    )
    return Loader(warehouse, source, max_records_per_file=max_records_per_file).run(
        [request]
    )[0]


class Loader:
    """Runs load requests with the same result as sequential execution in id order.

    A rejected request changes nothing. A ``local`` file is staged on shared storage, and the copy
    is removed at the end of the run; other sources are read in place. Requests for different
    partitions are batched into one write, and different tables are written concurrently. With a
    ``journal``, an interrupted run can be resumed and applies every request exactly once.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: LineSource | None = None,
        *,
        journal: LoadJournal | None = None,
        max_records_per_file: int | None = None,
    ):
        self.warehouse = warehouse
        self.source = source
        self.journal = journal
        self.max_records_per_file = max_records_per_file

    def run(
        self,
        requests: Iterable[LoadRequest],
        on_written: ProgressCallback | None = None,
    ) -> list[Outcome]:
        """Run the requests and return one outcome per request, in id order.

        ``on_written(done, total)`` is called after each write, before its outcomes are recorded.
        An exception from the callback aborts the run.
        """
        requests, outcomes = list(requests), []
        if len({request.request_id for request in requests} - {None}) < len(requests):
            raise QueueError("every request needs a request_id of its own")
        if self.journal:
            self.journal.admit(requests)
            self.journal.recover(self.warehouse)
            recorded = self.journal.outcomes
            outcomes = [
                recorded[request.request_id]
                for request in requests
                if request.request_id in recorded
            ]
            requests = [
                request for request in requests if request.request_id not in recorded
            ]

        with StagingSource(self.warehouse.spark) as staging:
            outcomes += self._load(requests, self.source or staging, on_written)
        return sorted(outcomes, key=lambda outcome: outcome.request_id)

    def _load(
        self,
        requests: list[LoadRequest],
        source: LineSource,
        on_written: ProgressCallback | None,
    ) -> list[Outcome]:
        plan = plan_loads(requests, cache(self._find_definition), source)
        for rejection in plan.refusals:
            logger.warning(
                "request %d refused: %s", rejection.request_id, rejection.reason
            )
        outcomes = list(self._recorded(plan.refusals))

        step_counter = itertools.count(1)
        total_steps = sum(map(len, plan.steps.values()))

        def load_table(name: TableName) -> list[Outcome]:
            table = self.warehouse.table(name)
            table_outcomes = []
            for step in plan.steps[name]:
                self._write(table, step, source)
                if on_written:
                    on_written(next(step_counter), total_steps)
                table_outcomes += self._recorded(_count(table, step), table)
            logger.info(
                "%s has partitions %s",
                name,
                [partition.name for partition in table.partitions()],
            )
            return table_outcomes

        for table_outcomes in map_concurrently(
            self.warehouse.spark, load_table, plan.steps
        ):
            outcomes += table_outcomes
        return outcomes

    def _find_definition(self, name: TableName) -> TableDefinition | None:
        return (
            self.warehouse.table(name).definition
            if self.warehouse.has_table(name)
            else None
        )

    def _write(self, table: Table, step: LoadStep, source: LineSource) -> None:
        non_empty_loads = [load for load in step.loads if load.records]
        if non_empty_loads:
            targets = [
                (load.partition, file_id)
                for load in non_empty_loads
                for file_id in load.file_ids
            ]
            # Files may have changed since validation, so malformed records must still fail the write.
            rows = read_for_partitions(
                table, source, targets, MalformedRecordPolicy.FAIL
            )
            options = {"clustered": True, "file_rows": self.max_records_per_file}
            if self.journal and not step.overwrite:
                record_intents = partial(self.journal.announce, table, non_empty_loads)
                append_with_intents(table, rows, record_intents, **options)
            else:
                (table.overwrite if step.overwrite else table.append)(rows, **options)
        if step.overwrite:
            table.clear(load.partition for load in step.loads if not load.records)
        table.add_partitions(
            load.partition for load in step.loads if load.request.create_flag
        )

    def _recorded(
        self, outcomes: list[Outcome], table: Table | None = None
    ) -> list[Outcome]:
        if self.journal and outcomes:
            self.journal.record(outcomes, table)
        return outcomes


def _count(table: Table, step: LoadStep) -> list[Outcome]:
    row_counts = table.row_counts(load.partition for load in step.loads)
    return [
        Outcome(
            load.request.request_id,
            Status.LOADED,
            table_name=str(table.name),
            partition_name=load.partition.name,
            rows_loaded=load.records,
            rows_in_partition=row_counts[load.partition],
        )
        for load in step.loads
    ]
