"""Tests for the CLI, scratch directory cleanup and recovery from executor loss."""

import pytest

from partwise.llm import execution, jobs
from partwise.llm.__main__ import main
from partwise.runtime.scratch import shared_folder
from tests.helpers import local
from tests.llm.corpus import collect_sorted_tuples
from tests.test_executor_loss import simulate_executor_loss


def test_cli_runs_job_and_cleans_up_scratch_files(
    spark, sample_dir, sample_texts, tmp_path
):
    paths_before = set(local(shared_folder(spark)).iterdir())
    main(["exact_duplicates", sample_dir, str(tmp_path / "groups")])
    assert spark.read.parquet(str(tmp_path / "groups")).count() == len(sample_texts)
    assert set(local(shared_folder(spark)).iterdir()) == paths_before


def test_staging_cleans_up_files_and_restores_config_on_failure(spark):
    state_before = set(local(shared_folder(spark)).iterdir()), spark.conf.getAll
    with pytest.raises(InterruptedError), execution.staging(
        spark, "test"
    ) as materialize:
        assert materialize(spark.range(3)).count() == 3
        raise InterruptedError
    assert (
        set(local(shared_folder(spark)).iterdir()),
        spark.conf.getAll,
    ) == state_before


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.source_mix])
def test_executor_loss_between_steps_does_not_change_results(
    spark, sample_dir, monkeypatch, job
):
    expected = collect_sorted_tuples(job(spark, sample_dir))
    materialize = execution.materialize

    def materialize_after_executor_loss(df, folder):
        simulate_executor_loss(spark)
        return materialize(df, folder)

    monkeypatch.setattr(execution, "materialize", materialize_after_executor_loss)
    assert collect_sorted_tuples(job(spark, sample_dir)) == expected
