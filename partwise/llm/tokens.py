"""Compute token counts and token ids for whole texts with a tokenizer compiled into a transducer.

Both operations are map-only, given enough input partitions for the cluster's cores. The tokenizer
file is read on the driver and broadcast, and each Python worker caches its transducer across
tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from partwise.errors import SizeLimitError
from partwise.llm import chunk_scan
from partwise.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    slice_by_bytes,
    concat_ranges,
)
from partwise.llm.columns import named, sanitize_text
from partwise.llm.execution import prepare_workers
from partwise.llm.merges import UnsupportedTokenizerError
from partwise.llm.transducer import Transducer, check_compilable

MAX_DEFINITION_BYTES = 64 << 20

# Slightly smaller than one scan block, to leave room for chunk padding.
_BATCH_BYTES = chunk_scan.BLOCK_CHUNKS * chunk_scan.CHUNK_SYMBOLS * 9 // 10


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, UTF-8 ``n_bytes`` and ``n_tokens``, matching the tokenizers library.

    No special tokens are added and nothing is truncated; a special token's string in a text counts
    as one token. Null and empty texts have zero tokens. Very long texts are scanned block by block.
    Ids are passed through, so null ids and duplicate rows are preserved. Other columns are dropped,
    and empty input gives an empty result. Raises ``UnsupportedTokenizerError`` if the tokenizer
    can't be compiled.
    """
    definition = _broadcast_definition(docs.sparkSession, tokenizer_path)
    check_compilable(json.loads(definition.value))

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        transducer = _compile_transducer(definition.value)
        counts = np.zeros(len(texts), dtype=np.int64)
        for rows in slice_by_bytes(texts, _BATCH_BYTES):
            counts[rows] = chunk_scan.count_tokens(transducer, texts[rows].to_pylist())
        return pa.array(counts)

    text = named(text_column)
    return _ensure_parallelism(docs).select(
        named(id_column),
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
        token_count(sanitize_text(text)).alias("n_tokens"),
    )


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    piece_tokens: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of up to ``piece_tokens`` tokens.

    Returns one row per piece with the input id, a zero-based ``piece`` index, ``start``,
    ``length``, and ``ids`` as little-endian uint32 values. Only a text's last piece can be shorter.
    A null or empty text produces one piece containing only ``end_id``. Ids and other columns are
    handled as in ``count_tokens``. Any ``tokenizer.json`` is supported: one that can't be compiled
    falls back to the slower tokenizers library.
    """
    if piece_tokens < 1:
        raise ValueError("a piece needs room for a token")
    definition = _broadcast_definition(docs.sparkSession, tokenizer_path)
    texts_df = docs.select(
        named(id_column).alias("id"), sanitize_text(named(text_column)).alias("text")
    )
    fields = StructType.fromDDL("piece int, start long, length long, ids binary").fields
    tokenize = partial(
        _tokenize_into_pieces,
        definition=definition,
        piece_tokens=piece_tokens,
        end_id=end_id,
    )
    pieces_df = _ensure_parallelism(texts_df).mapInArrow(
        tokenize, StructType([texts_df.schema["id"], *fields])
    )
    return pieces_df.withColumnRenamed("id", id_column)


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if half the cores or more would be idle; tokenizing far outweighs a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def _broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise SizeLimitError(f"{path} is too large for a tokenizer definition")
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def _compile_transducer(definition: str) -> Transducer:
    return Transducer(definition)


@lru_cache(maxsize=1)
def _get_encoder(definition: str):
    try:
        return partial(chunk_scan.encode, _compile_transducer(definition))
    except UnsupportedTokenizerError:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(_encode_in_library, tokenizer)


def _encode_in_library(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    ids = [np.array(encoding.ids, dtype=np.uint32) for encoding in encodings]
    return np.concatenate(ids), lengths_to_offsets(
        [len(token_ids) for token_ids in ids]
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    piece_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Reused workers would otherwise hold earlier operators' memory in addition to the transducer.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        encode = _get_encoder(definition.value)
        for rows in slice_by_bytes(batch["text"], _BATCH_BYTES):
            ids, offsets = encode(batch["text"][rows].to_pylist())
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // piece_tokens)
            row_indices = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(sizes), piece_counts)
            lengths = np.minimum(
                sizes[row_indices] - piece_indices * piece_tokens, piece_tokens
            )
            yield pa.record_batch(
                {
                    "id": batch["id"][rows].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * piece_tokens,
                    "length": lengths,
                    "ids": binary_array(ids, lengths_to_offsets(lengths)),
                }
            )
