"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return unmodified input rows. Each result is materialized as Parquet on
shared storage before the next stage reads it, so executor loss never recomputes an earlier stage.

In every stage, empty input produces empty output and text is never truncated. Extra columns are
passed through regardless of their names until packing drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.llm.datasets import read_dataset
from partwise.llm.exact_dedup import drop_exact_copies
from partwise.llm.execution import staging
from partwise.llm.jobs import SEQUENCE_TOKENS, training_pieces, training_recipe
from partwise.llm.language import fit_language_filters, filter_by_language
from partwise.llm.mixing import mix_sources
from partwise.llm.near_dedup import drop_near_duplicates
from partwise.llm.packing import pack_pieces
from partwise.llm.similarity import Similarity
from partwise.runtime.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's labelled languages.

    Documents whose text is null, empty or has no letters are dropped. A null label only excludes
    the row from fitting, and duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_language_filters(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id.

    Null text is treated as empty and null ids sort lowest. Identical rows are reduced to one.
    """
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents sharing 80% of their five-word shingles and keep the smallest id in each.

    Null or empty text never matches and null ids sort highest. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, Similarity(percent=80, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to bring every source close to its target.

    Null is treated as a separate source and null text has zero words. Duplicate rows each count.
    """
    return mix_sources(docs, training_recipe())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk with its token ``ids`` and sequence position.

    Null or empty text yields only the end token. An upsampled document is packed twice.
    """
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("pack_sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir``."""
    docs = read_dataset(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with staging(spark, "pipeline") as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
