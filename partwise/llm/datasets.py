"""Corpus datasets, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.sources.datasets import dataset_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset's documented columns, using the types from its Parquet schema."""
    return spark.read.parquet(dataset_path(spark, data_dir, name).uri).select(
        *COLUMNS[name]
    )
