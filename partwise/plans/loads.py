"""Validate queued load requests and batch the valid ones to reduce the number of writes."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from partwise.catalog import Partition, PartitionSpec, TableDefinition, TableName
from partwise.errors import DefinitionError, PartitionSpecError
from partwise.runtime.frames import collect_control, union_by_name
from partwise.sources.files import LOCAL, SOURCE_TYPES, LineSource, count_records
from partwise.sources.layouts import RecordLayout

FindDefinition = Callable[[TableName], TableDefinition | None]


class Status(StrEnum):
    """Final status of a request. Checks run in this order and the first failure is reported."""

    MISSING_ARGUMENT = "missing_argument"
    BAD_SOURCE_TYPE = "bad_source_type"
    NO_TABLE = "no_table"
    NO_SOURCE = "no_source"
    BAD_PARTITION = "bad_partition"
    MALFORMED = "malformed"
    LOADED = "loaded"


@dataclass(frozen=True)
class LoadRequest:
    """An unvalidated request to load a file or folder into one partition of a table.

    The default mode is append, and ``overwrite_flag`` takes precedence over ``append_flag``.
    ``create_flag`` registers the partition even if no rows are loaded. ``batch_size`` is accepted
    but ignored, because Spark sizes its own batches.
    """

    table_name: str | None
    source_path: str | None
    partition_spec: PartitionSpec | None
    database_name: str | None = None
    source_type: str | None = None
    overwrite_flag: bool = False
    append_flag: bool = False
    create_flag: bool = False
    batch_size: int | None = None
    request_id: int = 0

    def match(self, source: LineSource) -> Sequence[int]:
        """Return the matching file IDs, even if the request is otherwise invalid."""
        if self.source_path is None:
            return ()
        return source.match(self.source_path, self.source_type or LOCAL)


class Outcome(NamedTuple):
    """Result of a request: a ``reason`` if rejected, or the target and row counts if loaded."""

    request_id: int
    status: str
    reason: str | None = None
    table_name: str | None = None
    partition_name: str | None = None
    rows_loaded: int | None = None
    rows_in_partition: int | None = None


OUTCOME_SCHEMA = (
    "request_id bigint, status string, reason string, table_name string, "
    "partition_name string, rows_loaded bigint, rows_in_partition bigint"
)


@dataclass(frozen=True)
class Load:
    """A request with valid arguments. ``records`` is set once its files have been validated."""

    request: LoadRequest
    table: TableName
    layout: RecordLayout
    partition: Partition
    file_ids: Sequence[int]
    records: int = 0


class LoadStep(NamedTuple):
    """A single write that batches same-mode loads into distinct partitions of one table."""

    overwrite: bool
    loads: list[Load]


class LoadPlan(NamedTuple):
    """The rejected requests, and each table's ordered write steps for the accepted ones."""

    refusals: list[Outcome]
    steps: dict[TableName, list[LoadStep]]


def collect_requests(df: DataFrame) -> list[LoadRequest]:
    """Collect requests from a DataFrame with one column per field. Null flags default to False."""
    flag_cols = ["overwrite_flag", "append_flag", "create_flag"]
    rows = collect_control(df.fillna(False, flag_cols), "load requests")
    return [LoadRequest(**row.asDict()) for row in rows]


def plan_loads(
    requests: Iterable[LoadRequest], find_definition: FindDefinition, source: LineSource
) -> LoadPlan:
    """Validate all requests, reading each referenced file once, and order the valid loads."""
    sorted_requests = sorted(requests, key=lambda request: request.request_id)
    results = [
        check_request(request, find_definition, source) for request in sorted_requests
    ]
    results = _check_records(results, source)
    rejections = [result for result in results if isinstance(result, Outcome)]
    return LoadPlan(
        rejections,
        _group_into_steps(result for result in results if isinstance(result, Load)),
    )


def check_request(
    request: LoadRequest, find_definition: FindDefinition, source: LineSource
) -> Load | Outcome:
    """Validate the arguments, table, source and partition spec without reading any records."""

    def reject(status: Status, reason: object) -> Outcome:
        return Outcome(request.request_id, status, str(reason))

    for argument in ("table_name", "source_path", "partition_spec"):
        if not getattr(request, argument):
            return reject(Status.MISSING_ARGUMENT, f"{argument} is required")
    if request.source_type not in (None, *SOURCE_TYPES):
        return reject(
            Status.BAD_SOURCE_TYPE, f"source types are {', '.join(SOURCE_TYPES)}"
        )
    try:
        table = TableName.of(request.database_name, request.table_name)
        definition = find_definition(table)
    except DefinitionError as error:
        return reject(Status.NO_TABLE, error)
    if definition is None:
        return reject(Status.NO_TABLE, f"there is no table {table}")
    file_ids = request.match(source)
    if not file_ids:
        return reject(Status.NO_SOURCE, f"no file matches {request.source_path}")
    try:
        partition = definition.partition(request.partition_spec)
    except PartitionSpecError as error:
        return reject(Status.BAD_PARTITION, error)
    return Load(request, table, RecordLayout.of(definition), partition, file_ids)


def record_counts(loads: Sequence[Load], source: LineSource) -> DataFrame:
    """Return ``count_records`` results for each source file and target ``table_name``."""
    files_by_table: dict[tuple[TableName, RecordLayout], set[int]] = defaultdict(set)
    for load in loads:
        files_by_table[load.table, load.layout].update(load.file_ids)
    return union_by_name(
        count_records(source.read(file_ids), layout).withColumn(
            "table_name", lit(str(table))
        )
        for (table, layout), file_ids in files_by_table.items()
    )


def _check_records(
    results: list[Load | Outcome], source: LineSource
) -> list[Load | Outcome]:
    loads = [result for result in results if isinstance(result, Load)]
    if not loads:
        return results
    counts = {
        (row.table_name, row.file_id): row
        for row in record_counts(loads, source).collect()
    }

    def validate_load(load: Load) -> Load | Outcome:
        keys = ((str(load.table), file_id) for file_id in load.file_ids)
        file_stats = [counts[key] for key in keys if key in counts]
        malformed_count = sum(stats.faults for stats in file_stats)
        if malformed_count:
            reason = f"{malformed_count} records don't fit the columns of {load.table}"
            return Outcome(load.request.request_id, Status.MALFORMED, reason)
        return replace(load, records=sum(stats.records for stats in file_stats))

    return [
        validate_load(result) if isinstance(result, Load) else result
        for result in results
    ]


def _group_into_steps(loads: Iterable[Load]) -> dict[TableName, list[LoadStep]]:
    """Batch each partition's n-th load by table and mode; order matters only within a partition."""
    load_counts: Counter[tuple[TableName, Partition]] = Counter()
    batches: dict[tuple[TableName, int, bool], list[Load]] = defaultdict(list)
    for load in loads:
        load_counts[load.table, load.partition] += 1
        sequence_no = load_counts[load.table, load.partition]
        batches[load.table, sequence_no, load.request.overwrite_flag].append(load)
    steps: dict[TableName, list[LoadStep]] = defaultdict(list)
    for table, sequence_no, overwrite in sorted(batches):
        steps[table].append(LoadStep(overwrite, batches[table, sequence_no, overwrite]))
    return dict(steps)
