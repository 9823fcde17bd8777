"""Run queued user SQL statements sequentially, so each sees the effects of earlier ones."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from partwise.catalog import Warehouse
from partwise.catalog.names import DEFAULT_DATABASE
from partwise.errors import DefinitionError
from partwise.runtime.frames import control_frame
from partwise.runtime.paths import StoragePath
from partwise.runtime.scratch import new_folder

logger = logging.getLogger(__name__)


class SqlRequest(NamedTuple):
    request_id: int
    database_name: str | None
    statement: str | None


def run_sql_requests(warehouse: Warehouse, requests: Iterable[SqlRequest]) -> DataFrame:
    """Run the statements in ``request_id`` order, reporting failures without stopping the queue.

    Returns ``request_id``, ``status`` and ``values`` (cast to strings) for each result row. A
    statement with no results yields one row with null ``values``. The status is ``done``,
    ``invalid`` (rejected before execution) or ``failed``; ``error`` explains the last two.
    """
    spark, outcomes = warehouse.spark, []
    folder = new_folder(spark, "sql-results")
    for request in sorted(requests, key=lambda request: request.request_id):
        try:
            result_df = warehouse.sql(
                request.statement or "", request.database_name or DEFAULT_DATABASE
            )
            _store(result_df, request.request_id, folder)
            outcomes.append((request.request_id, "done", None))
        except (PySparkException, Py4JJavaError, DefinitionError) as error:
            reason = (
                str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
            )
            logger.warning("statement %d: %s", request.request_id, reason)
            is_invalid = isinstance(error, AnalysisException | DefinitionError)
            outcomes.append(
                (request.request_id, "invalid" if is_invalid else "failed", reason)
            )

    status_df = control_frame(
        spark, outcomes, "request_id bigint, status string, error string"
    )
    output_df = spark.read.schema("request_id bigint, values array<string>").parquet(
        folder.uri
    )
    no_output_df = status_df.join(
        output_df.select("request_id").distinct(), "request_id", "left_anti"
    )
    return no_output_df.unionByName(
        output_df.withColumn("status", lit("done")), allowMissingColumns=True
    )


def _store(result_df: DataFrame, request_id: int, folder: StoragePath) -> None:
    """Materialize a result immediately, since later statements may modify its source tables."""
    column_names = [f"column_{index}" for index in range(len(result_df.columns))]
    if column_names:
        values = array(*(col(name).cast("string") for name in column_names)).alias(
            "values"
        )
        output_df = result_df.toDF(*column_names).select(
            lit(request_id).cast("bigint").alias("request_id"), values
        )
        output_df.write.mode("append").parquet(folder.uri)
