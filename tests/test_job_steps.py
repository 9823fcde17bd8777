"""Tests for job side effects and edge cases that random data would not cover."""

import itertools
import logging
import random

from partwise.jobs import loads, loads_sql, streams, streams_sql, tables, workflows
from tests.helpers import assert_matches_sql, to_multiset, write_datasets


def test_rows_unsupported_by_text_format_are_quarantined_unchanged(spark, tmp_path):
    valid_rows = [("a", "", None, 2024, 1, 1)]
    invalid_rows = [
        ("b", text, "INFO", 2024, 1, 2) for text in ("\\N", "x\ny", "x\ry", "x\x01y")
    ]
    stored_df = tables.text_table(
        spark, write_datasets(tmp_path, {"app_logs": valid_rows + invalid_rows})
    )
    database_path = stored_df.inputFiles()[0].partition("/app_logs/")[0]
    rejected_df = spark.read.parquet(f"{database_path}/app_logs_rejected").select(
        stored_df.columns
    )
    assert (to_multiset(stored_df), to_multiset(rejected_df)) == (
        to_multiset(valid_rows),
        to_multiset(invalid_rows),
    )


def test_recovery_job_triggers_simulated_interruption(spark, data_root, caplog):
    with caplog.at_level(logging.INFO, "partwise"):
        workflows.load_resume_after_stop(spark, data_root / "sf0.001")
    assert "stopping after write" in caplog.text


def test_upsert_breaks_revision_ties_column_by_column(spark, tmp_path):
    rng = random.Random(0)
    column_values = (
        [None, "￮", "😀"],
        [None, 1.0],
        [None, "", "x"],
        [2023, 2024],
        [1, 2],
        [None],
    )
    combinations = list(itertools.product(*column_values))
    revisions = [
        (sale_id, *rng.choice(combinations)) for sale_id in range(400) for _ in range(5)
    ]
    input_dir = write_datasets(tmp_path, {"sales_revisions": revisions})
    assert_matches_sql(
        loads.sales_upsert(spark, input_dir), input_dir, loads_sql.SALES_UPSERT
    )
    stream_result_df = streams.stream_sales_upsert(spark, input_dir)
    assert_matches_sql(stream_result_df, input_dir, streams_sql.STREAM_SALES_UPSERT)
