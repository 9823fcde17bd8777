"""Tests for user-submitted SQL statements, mainly against a text-format table."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from partwise import Warehouse
from partwise.catalog import Table
from partwise.jobs.tables import adhoc_sql, sql_request_queue
from partwise.operators.rewriting import refile
from partwise.plans.explain import partition_filters
from partwise.shop import LOGS
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    get_data_file_mtimes,
    run_duckdb_query,
    create_populated_table,
    collect_tuples,
    write_datasets,
)

ROWS = [("a", "", None, 2024, 1, 1), ("b", "\\N", "WARN", 2024, 1, 2)]


@pytest.fixture(scope="module")
def isolated(spark):
    return Warehouse.isolated(spark)


@pytest.fixture
def logs(isolated):
    isolated.drop_table("app_logs")
    return create_populated_table(isolated, LOGS, ROWS, "app_logs")


@pytest.mark.parametrize(
    "statement, expected",
    [
        ("SELECT * FROM Default.App_Logs ORDER BY day;", ROWS),
        ("SHOW COLUMNS IN app_logs", [(field.name,) for field in LOGS.fields]),
        (
            "-- 😀 days?\nSHOW PARTITIONS app_logs",
            [(f"year=2024/month=1/day={n}",) for n in (1, 2)],
        ),
        (
            "/* x */ show partitions `default`.app_logs partition (day=2)",
            [("year=2024/month=1/day=2",)],
        ),
    ],
)
def test_queries_return_declared_columns_and_partitions(
    isolated, logs, statement, expected
):
    assert collect_tuples(isolated.sql(statement)) == expected


def test_persistent_view_prunes_partitions_and_reflects_later_inserts(isolated, logs):
    isolated.sql(
        "CREATE VIEW loud AS SELECT log_id, day FROM app_logs WHERE level = 'WARN'"
    )
    isolated.sql(
        "INSERT INTO app_logs VALUES ('c', 'two\\nlines -- 😀', 'WARN', 2024, 1, 3)"
    )
    warnings_df = isolated.spark.sql("SELECT * FROM default.loud WHERE day = 3")
    assert collect_tuples(warnings_df) == [("c", 3)] and partition_filters(warnings_df)
    assert collect_tuples(logs.scan("day=3").select("message")) == [
        ("two\nlines -- 😀",)
    ]
    with pytest.raises(AnalysisException):
        isolated.sql("INSERT INTO loud VALUES ('d', 4)")


def test_overwrite_replaces_only_target_partition_even_with_empty_input(isolated, logs):
    overwrite_template = (
        "INSERT OVERWRITE TABLE app_logs PARTITION (year=2024, month=1, day={})"
    )
    isolated.sql(
        f"WITH old AS (SELECT * FROM app_logs) {overwrite_template.format(1)} "
        "SELECT max(log_id), '', :level FROM old",
        level="X",
    )
    assert to_multiset(logs.scan()) == to_multiset(
        [("b", "", "X", 2024, 1, 1), ROWS[1]]
    )
    isolated.sql(f"{overwrite_template.format(1)} SELECT 'a', 'b', 'c' WHERE false")
    assert collect_tuples(logs.scan()) == ROWS[1:] and len(logs.partitions()) == 2


def test_analyze_stores_row_count(isolated, logs):
    assert (
        collect_tuples(
            isolated.sql("ANALYZE TABLE app_logs COMPUTE STATISTICS FOR COLUMNS level")
        )
        == []
    )
    assert logs.details()["statistics"]["num_rows"] == 2


@pytest.mark.parametrize(
    "statement",
    [
        "ANALYZE TABLE app_logs COMPUTE STATISTICS FOR COLUMNS absent",
        "INSERT INTO app_logs PARTITION (year=2024, month=4, day=3) VALUES ('a', 'b', 'c', 'd')",
        "ALTER TABLE app_logs ADD PARTITION (year=2024, month=1, day=1)",
        "ALTER TABLE app_logs ADD COLUMNS (host string)",
    ],
)
def test_rejected_statement_has_no_side_effects(isolated, logs, statement):
    before = get_data_file_mtimes(logs), logs.partitions()
    with pytest.raises(AnalysisException):
        isolated.sql(statement)
    assert (get_data_file_mtimes(logs), logs.partitions()) == before and len(
        isolated.tables()
    ) == 1


def test_adhoc_sql_accepts_plain_database_names(spark, data_root):
    statement = (
        "SELECT level, count(*) FROM {0}app_logs GROUP BY 1 "
        "UNION ALL SELECT 'sales', count(*) FROM {0}sales_data"
    )
    data_dir = data_root / "sf0.001"
    result = adhoc_sql(spark, data_dir, statement.format("default."))
    assert_same_rows(
        result.collect(), run_duckdb_query(data_dir, statement.format("")).fetchall()
    )


def test_request_queue_runs_in_order_and_continues_after_errors(spark, tmp_path):
    statements = [
        (None, "SELECT log_id, level FROM app_logs"),
        (
            "analytics",
            "INSERT OVERWRITE default.app_logs VALUES ('c', 'x', 'INFO', 2024, 1, 1)",
        ),
        ("", "SELECT log_id, log_id FROM app_logs WHERE day = 1"),
        ("Analytics", "SELECT from_unixtime(60), count(*) FROM user_events"),
        (None, "SELECT (SELECT log_id FROM app_logs)"),
        (None, "SELECT * FROM sales_data"),
        ("absent", "SELECT 1"),
        (None, None),
    ]
    requests = [(request_id, *request) for request_id, request in enumerate(statements)]
    data_dir = write_datasets(
        tmp_path, {"app_logs": ROWS, "sql_requests": requests[::-1]}
    )
    result = sql_request_queue(spark, data_dir).select("request_id", "status", "values")
    assert sorted(collect_tuples(result)) == [
        (0, "done", ["a", None]),
        (0, "done", ["b", "WARN"]),
        (1, "done", None),
        (2, "done", ["c", "c"]),
        (3, "done", ["1970-01-01 00:01:00", "0"]),
        (4, "failed", None),
        *((request_id, "invalid", None) for request_id in (5, 6, 7)),
    ]


class TestAfterAnInterruptedRewrite:
    MOVED = [(*row[:-1], 2) for row in ROWS]

    @pytest.fixture(params=["parquet", "textfile"])
    def reopened(self, request, warehouse, monkeypatch):
        table = create_populated_table(warehouse, LOGS.stored_as(request.param), ROWS)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Table, "_empty", lambda *_: 1 / 0)
            refile(table, {"day": lit(2)})
        return warehouse.reopened()

    @pytest.mark.parametrize(
        "statement, expected",
        [
            (
                "WITH dashes AS (SELECT '--' AS it) insert /* late */ into `T` "
                "SELECT 'c', it, 'INFO', 2024, 1, 2 FROM dashes",
                [*MOVED, ("c", "--", "INFO", 2024, 1, 2)],
            ),
            ("ALTER TABLE t DROP PARTITION (year=2024, month=1, day=2)", []),
        ],
    )
    def test_rewrite_recovery_preserves_later_changes(
        self, reopened, statement, expected
    ):
        reopened.sql(statement)
        table = reopened.table("t")
        table.finish_pending()
        assert to_multiset(table.scan()) == to_multiset(expected)

    def test_read_only_query_does_not_trigger_rewrite_recovery(self, reopened):
        reopened.sql("SELECT 'INSERT INTO t' FROM t -- DROP TABLE t").collect()
        assert reopened.has_table("t__rewriting")
