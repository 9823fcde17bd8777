"""CLI tests, run in-process so that all commands share one catalog."""

import json
import uuid

import pytest

from partwise.cli import main
from partwise.jobs import all_jobs


@pytest.fixture
def database():
    return f"db{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args, status=0):
        assert (
            main(["--warehouse", str(tmp_path / "warehouse"), *map(str, args)])
            == status
        )
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_create_load_maintain_and_query(run, database, tmp_path):
    table_args = ("-d", database, "-t", "logs")
    log_file = tmp_path / "app.log"
    log_file.write_text("a1,started, at last,INFO\na2,stopped,WARN\n")
    create_args = (
        "create",
        *table_args,
        "-c",
        "id string, text string, level string",
        "-p",
        "day int",
    )

    assert "day int (partition)" in run(
        *create_args, "-s", "textfile", "--free-text-column", "text"
    )
    assert "exists" in run(*create_args, status=1)
    assert "now holds 2" in run(
        "load", *table_args, "-f", log_file, "-p", "day=01", "-c"
    )
    assert "now holds 4" in run(
        "load", *table_args, "-f", log_file, "-p", "day=1", "-a"
    )
    assert "bad_partition" in run(
        "load", *table_args, "-f", log_file, "-p", "month=1", status=1
    )
    assert "compacted day=1" in run("compact", *table_args)
    assert "day=1" in run("dedupe", *table_args, "-p", "day=1")
    assert "|  1|        2|         1|" in run("analyze", *table_args)
    assert "started, at last" in run(
        "sql", "-d", database, "SELECT text FROM logs WHERE day = 1"
    )
    assert "orc at" in run("convert", *table_args, "-s", "orc")
    assert "partitions: 1" in run("describe", *table_args)
    statement = f"SELECT count(*) FROM {database}.logs WHERE day = 1"
    assert "PartitionFilters" in run("sql", statement, "--explain")
    assert "error" in run("sql", "SELEC 1", status=1)

    output_args = ("--to", tmp_path / "out", "--refused-to", tmp_path / "refused")
    assert "exported 2 of 2 rows" in run("export", *table_args, *output_args)
    assert run("add-partition", *table_args, "day=1", "day=02") == "added day=2\n"
    assert "already has" in run(
        "add-partition", *table_args, "day=2", "--strict", status=1
    )
    assert run("archive", *table_args, "--keep-from", "day=2") == "archived day=1\n"
    assert f"{database}.logs_archive: parquet" in run("tables")


def test_load_queue_is_idempotent(run, database, tmp_path):
    (tmp_path / "rows.csv").write_text("1\n2\n")
    request = {"database_name": database, "table_name": "t", "partition_spec": "p=x"}
    request["source_path"] = str(tmp_path / "rows.csv")
    queue_file = tmp_path / "queue.jsonl"
    queue_file.write_text(
        "\n".join(json.dumps(request | {"request_id": n}) for n in (1, 2))
    )

    run(
        "create",
        "-d",
        database,
        "-t",
        "t",
        "-c",
        "a int",
        "-p",
        "p string",
        "--bucket-by",
        "a",
    )
    for _ in range(2):
        assert "now holds 4" in run(
            "load-queue", queue_file, "--journal", tmp_path / "journal"
        )
    assert "| 6|" in run("sql", "-d", database, "SELECT sum(a) AS s FROM t").replace(
        "  ", " "
    )


def test_list_and_run_jobs(spark, run, data_root, tmp_path):
    assert len(run("jobs").splitlines()) == len(all_jobs())
    run(
        "run",
        "parquet_table",
        data_root / "sf0.001",
        "--output",
        tmp_path / "out",
        "--discard",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_runs_parameterized_report_on_table(run, database):
    table_args = ("-d", database, "-t", "s")
    columns = "id bigint, product string, amount double"
    run("create", *table_args, "-c", columns, "-p", "year int, month int")
    run(
        "sql",
        f"INSERT INTO {database}.s VALUES (1, 'Mug', 2, 2024, 1), (2, 'Pan', 5, 2024, 2)",
    )
    report_args = (
        "report",
        "product_sales_in_month",
        *table_args,
        "--set",
        "year=2024",
    )
    output = run(*report_args, "--set", "month=01")
    assert "Mug" in output and "Pan" not in output
    assert "month" in run(*report_args, status=1)


def test_back_up_erase_and_restore(run, database, tmp_path):
    table_args = ("-d", database, "-t", "t")
    run("create", *table_args, "-c", "id int", "-p", "p int")
    run("sql", f"INSERT INTO {database}.t VALUES (1, 1), (2, 2)")
    assert (
        run("backup", *table_args, tmp_path / "backups")
        == "backup 1: copied 2 partitions\n"
    )
    assert run("erase", *table_args, "SELECT 2 AS id") == "erased rows from p=2\n"
    run("restore", "-d", database, "-t", "old", tmp_path / "backups")
    assert "|  2|  2|" in run("sql", "-d", database, "TABLE old EXCEPT TABLE t")
