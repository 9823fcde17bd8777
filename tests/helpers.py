"""Helpers for building test inputs and comparing results."""

import math
import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import raise_error, spark_partition_id, when

from partwise.catalog.fields import parse_fields, schema_ddl
from partwise.runtime.frames import control_frame
from partwise.sources.datasets import SCHEMAS
from partwise.sources.delivery import Delivery, SourceFile

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def write_datasets(folder, rows_by_dataset):
    """Write every dataset to ``folder`` as Parquet, leaving it empty if no rows are given."""
    for name, ddl in SCHEMAS.items():
        fields = parse_fields(ddl.replace("`", ""))
        schema = pa.schema((field.name, ARROW_TYPES[field.type]) for field in fields)
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_dataset.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the datasets in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(query)


def create_df(spark, definition, rows):
    """Create a DataFrame with the full schema of a table definition."""
    return control_frame(spark, rows, schema_ddl(definition.fields))


def create_populated_table(warehouse, definition, rows, name="t"):
    table = warehouse.create_table(name, definition)
    table.append(create_df(warehouse.spark, definition, rows))
    return table


def create_delivery(spark, feed, *file_contents):
    """Create a delivery with one file per list of lines. File IDs start at 1 and set the month."""
    files = [
        SourceFile(n, f"file{n}", feed, 2024, n, 1)
        for n in range(1, len(file_contents) + 1)
    ]
    lines = [
        (n, line)
        for n, content in enumerate(file_contents, start=1)
        for line in content
    ]
    return Delivery(
        tuple(files), control_frame(spark, lines, "file_id long, line string")
    )


def inject_task_failure(df, condition):
    """Return the same rows, but fail any task that evaluates a row matching ``condition``."""
    return df.repartition(3).where(
        when(condition & (spark_partition_id() >= 0), raise_error("lost")).otherwise(
            True
        )
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def to_multiset(data):
    """Convert a DataFrame or a list of rows to a multiset."""
    return Counter(data if isinstance(data, list) else collect_tuples(data))


def names(partitions):
    return [partition.name for partition in partitions]


def local(path):
    return Path(urlparse(path.uri).path)


def get_data_file_mtimes(table, subdir=""):
    """Map the table's data files to their modification times, to detect which were modified."""
    root = local(table.location)
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in (root / subdir).rglob("part-*")
    }


def measure_shuffle_writes(spark, action):
    """Run ``action`` and return its jobs' total shuffle writes as ``rows`` and ``bytes``."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jsc, tracker = sc._jsc.sc(), sc.statusTracker()
    jsc.listenerBus().waitUntilEmpty()
    job_ids = jsc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long sessions Spark evicts skipped stages first. They wrote nothing, so can be ignored.
    stages = [
        jsc.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    return SimpleNamespace(
        rows=sum(stage.shuffleWriteRecords() for stage in stages),
        bytes=sum(stage.shuffleWriteBytes() for stage in stages),
    )


def assert_same_rows(actual, expected):
    """Assert multiset equality, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert all(map(_values_equal, left, right)), f"{left!r:.500} != {right!r:.500}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    result = run_duckdb_query(data_dir, query)
    expected_dtypes = [
        (name, DUCKDB_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), result.fetchall())


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row):
    exact_key = [repr(0.0 if isinstance(value, float) else value) for value in row]
    doubles = [value for value in row if isinstance(value, float)]
    return exact_key, [(1, 0) if math.isnan(value) else (0, value) for value in doubles]
