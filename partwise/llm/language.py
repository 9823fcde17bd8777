"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters are interleaved, with one
bit per language in every slot, so a single probe tests an n-gram against all languages. A text's
hits are counted per language and corrected for each filter's false positive rate, and the
highest-scoring language is chosen. Prediction is map-only.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    exists,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from partwise.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    code_points,
    slice_by_bytes,
)
from partwise.llm.columns import named, sanitize_text
from partwise.llm.execution import prepare_workers
from partwise.runtime.frames import collect_control, control_frame

UNDETERMINED = "und"

# Bounds the broadcast size, as the filters take one megabyte per eight languages.
MAX_LANGUAGES = 512
FILTER_BITS = 20

LONGEST_GRAM = 4

# An n-gram is distinctive for a language if its relative frequency is at least _MIN_RATE, unless
# another language uses it more than _DOMINANCE_RATIO times as often.
_MIN_RATE = 2e-6
_DOMINANCE_RATIO = 8

_PROBES = 2
_PROBE_SHIFTS = [64 - FILTER_BITS * (probe + 1) for probe in range(_PROBES)]
_SLOT_MASK = (1 << FILTER_BITS) - 1
_BLOCK_SYMBOLS = 1 << 16
_BATCH_BYTES = 1 << 20
_PREDICTION_SCHEMA = "language string, score double, has_letter boolean"


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``n`` uses bit ``n % 8`` of ``planes[n // 8]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def from_slices(cls, bitmaps: dict[str, bytes]) -> LanguageFilters:
        """Interleave per-language filters, each given as a bitmap in little-endian bit order."""
        languages = tuple(sorted(bitmaps))
        planes = np.zeros((-(-len(languages) // 8), 1 << FILTER_BITS), dtype=np.uint8)
        fp_rates = np.zeros(len(languages))
        for lang_idx, language in enumerate(languages):
            bits = np.unpackbits(
                np.frombuffer(bitmaps[language], np.uint8), bitorder="little"
            )
            planes[lang_idx // 8] |= bits << lang_idx % 8
            fp_rates[lang_idx] = bits.mean() ** _PROBES
        return cls(languages, planes, fp_rates)

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros((len(texts), 1))
        for rows, starts, hashes, is_gram in _iter_gram_blocks(texts):
            totals[rows, 0] += np.add.reduceat(is_gram, starts, dtype=np.int32)
            slots = gram_slots(hashes)
            for lang_idx in range(len(self.languages)):
                if lang_idx % 8 == 0:
                    masks = is_gram * np.uint8(0xFF)
                    for probe in slots:
                        masks &= self.planes[lang_idx // 8].take(probe)
                hits[rows, lang_idx] += np.add.reduceat(
                    masks >> lang_idx % 8 & 1, starts, dtype=np.int32
                )
        fp_rates = self.false_positive_rates
        return np.clip((hits / np.maximum(totals, 1) - fp_rates) / (1 - fp_rates), 0, 1)

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        scores = np.pad(self.shares(texts), ((0, 0), (0, 1)))
        best_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        columns = [labels, scores[np.arange(len(texts)), best_idx], has_letter]
        return pa.StructArray.from_arrays(columns, ["language", "score", "has_letter"])


def fit_language_filters(
    docs_df: DataFrame,
    *,
    docs_per_language: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageFilters:
    """Fit the filters on the full texts of a bounded, stratified sample of labelled rows.

    Rows are sampled by id hash at a rate that yields about ``docs_per_language`` rows per language,
    or all of them if it has fewer. Rows with the same id, including null, are included or excluded
    together. A language whose sample contains no letters gets no filter.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    labelled_df = docs_df.select(
        named(language_column).cast("string").alias("language"),
        (xxhash64(named(id_column)) / 2.0**64 + 0.5).alias("draw"),
        named(text_column).alias("text"),
    ).dropna(subset="language")
    sizes = collect_control(
        labelled_df.groupBy("language").count(), "languages", MAX_LANGUAGES
    )
    sample_rates = ((language, docs_per_language / size) for language, size in sizes)
    sample_df = labelled_df.join(
        broadcast(control_frame(spark, sample_rates, "language string, rate double")),
        "language",
    ).where(col("draw") <= col("rate"))

    counts_df = (
        sample_df.select("language", sanitize_text(col("text")).alias("text"))
        .mapInArrow(_count_grams, "language string, gram long, uses long")
        .groupBy("language", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    return LanguageFilters.from_slices(
        _build_bloom_filters(_select_distinctive_grams(counts_df))
    )


def identify_languages(
    docs_df: DataFrame,
    filters: LanguageFilters,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, predicted ``language`` and ``score``, based only on its full text.

    The score, from 0 to 1, is the fraction of the text's n-grams that belong to the language. Ties
    go to the language name that sorts first. Texts that are null, empty or contain no letters get
    ``und`` with score 0, as do all texts if no languages were fitted. Null ids and duplicate rows
    are preserved. Other columns are dropped, and empty input produces empty output.
    """
    prediction = _predict_language(docs_df.sparkSession, filters, named(text_column))
    predictions_df = docs_df.select(
        named(id_column).alias("id"), prediction.alias("found")
    )
    return predictions_df.select(
        col("id").alias(id_column), "found.language", "found.score"
    )


def filter_by_language(
    docs_df: DataFrame,
    filters: LanguageFilters,
    *,
    min_score: float = 0.2,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose prediction scores at least ``min_score`` and is in ``languages``, if given.

    All columns are preserved. Texts without letters are always dropped. ``min_score`` is ignored if
    no languages were fitted.
    """
    prediction = _predict_language(docs_df.sparkSession, filters, named(text_column))
    threshold = min_score if filters.languages else 0.0

    def is_accepted(result: Column) -> Column:
        is_allowed = (
            lit(True) if languages is None else result["language"].isin(*languages)
        )
        return result["has_letter"] & (result["score"] >= threshold) & is_allowed

    return docs_df.where(exists(array(prediction), is_accepted))


def gram_slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Return the Bloom filter slot of each n-gram, as one array per probe."""
    return [(hashes >> shift).view(np.int64) & _SLOT_MASK for shift in _PROBE_SHIFTS]


def gram_hashes(texts: Sequence[str]) -> np.ndarray:
    """Return a hash for each n-gram occurrence in the texts."""
    return np.concatenate(
        [hashes[is_gram] for _, _, hashes, is_gram in _iter_gram_blocks(texts)]
    )


def _predict_language(
    spark: SparkSession, filters: LanguageFilters, text: Column
) -> Column:
    prepare_workers(spark)
    broadcast_filters = spark.sparkContext.broadcast(filters)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[rows].to_pylist() for rows in slice_by_bytes(texts, _BATCH_BYTES)
        )
        return pa.concat_arrays(
            [broadcast_filters.value.predict(chunk) for chunk in chunks]
        )

    return predict_language_udf(sanitize_text(text))


def _select_distinctive_grams(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("language").agg(F.sum("uses").alias("all_uses"))
    return (
        counts_df.join(broadcast(totals_df), "language")
        .withColumn("rate", col("uses") / col("all_uses"))
        .where(col("rate") >= _MIN_RATE)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .where(col("rate") * _DOMINANCE_RATIO >= col("top_rate"))
    )


def _build_bloom_filters(grams_df: DataFrame) -> dict[str, bytes]:
    """Build each language's bitmap page by page, setting the ``gram_slots`` of its n-grams."""
    slots = (
        shiftrightunsigned("gram", shift).bitwiseAND(_SLOT_MASK)
        for shift in _PROBE_SHIFTS
    )
    pages_df = (
        grams_df.select(
            "language", explode(array(*(slot + 1 for slot in slots))).alias("bit")
        )
        .groupBy("language", bitmap_bucket_number("bit"))
        .agg(bitmap_construct_agg(bitmap_bit_position("bit")))
    )
    bitmaps = defaultdict(lambda: bytearray((1 << FILTER_BITS) // 8))
    for language, page_number, page in collect_control(pages_df, "pages of filters"):
        bitmaps[language][
            (page_number - 1) * len(page) : page_number * len(page)
        ] = page
    return bitmaps


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for rows in slice_by_bytes(texts, _BATCH_BYTES):
                grams, counts = np.unique(
                    gram_hashes(texts[rows].to_pylist()), return_counts=True
                )
                columns = [
                    pa.repeat(language, len(grams)),
                    grams.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["language", "gram", "uses"])


def _iter_gram_blocks(
    texts: Sequence[str],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row slice, text starts, n-gram hashes and validity mask per block and n >= 2.

    An n-gram never spans multiple words, but may start or end with a word boundary.
    """
    stream = "".join(f" {text} " for text in texts) + " " * LONGEST_GRAM
    offsets = lengths_to_offsets([len(text) + 2 for text in texts])
    for start in range(0, offsets[-1], _BLOCK_SYMBOLS):
        size = min(_BLOCK_SYMBOLS, offsets[-1] - start)
        rows = slice(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(start + size)
        )
        starts = np.maximum(offsets[rows] - start, 0)
        symbols = _word_symbols().take(
            code_points(stream[start : start + size + LONGEST_GRAM])
        )
        in_word = symbols != 0
        hashes = (symbols[:size] + GOLDEN_GAMMA) * GOLDEN_GAMMA
        interior_in_word = np.True_
        for shift in range(1, LONGEST_GRAM):
            hashes = (hashes + symbols[shift : shift + size]) * GOLDEN_GAMMA
            is_gram = (
                interior_in_word
                if shift > 1
                else in_word[:size] | in_word[1 : size + 1]
            )
            yield rows, starts, hashes, is_gram
            interior_in_word = interior_in_word & in_word[shift : shift + size]


@cache
def _word_symbols() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase, and others to 0."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
