import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from partwise.llm.jobs import tokenizer_path
from tests.llm.corpus import get_executed_plan


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, original_write = [], DataFrame.write

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    return plans
