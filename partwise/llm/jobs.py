"""Jobs that run the corpus operators on a data directory with production settings.

Each job takes ``(spark, data_dir)`` and reads one full dataset defined in ``datasets``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, sha2, size

from partwise.errors import ConfigurationError
from partwise.llm.datasets import read_dataset
from partwise.llm.exact_dedup import exact_copy_groups
from partwise.llm.language import fit_language_filters, identify_languages
from partwise.llm.mixing import Recipe, cyclic_weights, plan_mix
from partwise.llm.near_dedup import near_duplicate_groups
from partwise.llm.neighbours import nearest_neighbours
from partwise.llm.packing import pack_pieces
from partwise.llm.repeats import remove_repeats
from partwise.llm.similarity import Similarity
from partwise.llm.tokens import count_tokens, token_pieces
from partwise.runtime.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(folder, TOKENIZER_FILE)


def training_recipe() -> Recipe:
    """Return a recipe with a 1.5x corpus budget, cyclic source weights 5, 2, 1 and 2 epochs max."""
    return Recipe(cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)


def training_pieces(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with a checksum of its token ids."""
    pieces_df = token_pieces(
        df, tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set used to evaluate language identification."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding self-matches."""
    vectors_df = read_dataset(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.where(col("vec_id") % 50 == 0), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and report what remains of each document."""
    return remove_repeats(
        read_dataset(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles, keeping the first per group."""
    return near_duplicate_groups(
        read_dataset(spark, data_dir, "documents"), Similarity(percent=85)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the sequence length."""
    df = count_tokens(
        read_dataset(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir)
    )
    return df.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the largest id in each."""
    groups_df = exact_copy_groups(read_dataset(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    plan_df = plan_mix(read_dataset(spark, data_dir, "documents"), training_recipe())
    return plan_df.withColumn("taken", col("size") * size("positions")).drop(
        "positions"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a position in a packed training sequence."""
    pieces_df = training_pieces(
        read_dataset(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(materialize(pieces_df.drop("ids")), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language filters on 75% of the documents and predict the language of every document."""
    docs_df = read_dataset(spark, data_dir, "documents")
    return identify_languages(
        docs_df, fit_language_filters(docs_df.where(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )
