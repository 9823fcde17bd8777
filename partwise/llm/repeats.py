"""Exact substring deduplication: remove long repeated strings using prefix-free parsing.

The suffixes of the corpus are partitioned by their lead, the parse that follows their first
trigger, so equal strings always end up in the same group (see ``excerpts``). Each lead is then
processed independently:

1. Leads that occur once have nothing to compare and are dropped. This filters out most text using
   only fingerprints.
2. The excerpts of the remaining leads are deduplicated. Every copy of a duplicated excerpt is a
   repeat in its entirety, so one representative is enough.
3. A lead's distinct excerpts, which are highly repetitive, are suffix-sorted using the suffix
   arrays of their dictionary and parse (see ``prefix_free``), and adjacent suffixes are compared.
4. A skewed lead, with too many distinct excerpts for one task, is split into individual windows,
   which are matched as in step 2.

Steps 2 and 4 assume that equal 128-bit fingerprints mean equal bytes. Step 3 compares the bytes.
Rows with the most frequent leads and fingerprints (hot keys) are counted and marked map-side and
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    first,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from partwise.llm.columns import named
from partwise.llm.excerpts import (
    DOCUMENT,
    FINGERPRINT_SCHEMA,
    REMAINDER_SCHEMA,
    SPAN_SCHEMA,
    RepeatSearch,
)
from partwise.llm.execution import Store, prepare_workers, staging
from partwise.llm.hot_keys import join_with_key_counts
from partwise.runtime.scratch import materialize

_SPAN_COLUMNS = (*DOCUMENT, "start", "windows")
_FINGERPRINT_COLUMNS = ["lead", "content"]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    excerpts_per_lead: int = 4096,
) -> DataFrame:
    """Return each row's id, ``n_bytes``, ``removed`` UTF-8 byte spans and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_bytes`` bytes that also starts elsewhere
    in the input, in the same document or another. All occurrences are removed. A span has a
    ``start`` and an exclusive ``end``, and may split a multi-byte character. Substrings never cross
    document boundaries.

    Null and empty texts have zero bytes, and very long texts are parsed block by block. Rows with
    null ids are processed normally, and duplicate rows count as repeats of each other. Other
    columns are dropped, and empty input gives an empty result.
    """
    search = RepeatSearch(min_bytes)
    prepare_workers(docs.sparkSession)
    doc_id = named(id_column)
    text = coalesce(named(text_column), lit("")).cast("binary")
    texts_df = docs.select(
        doc_id.alias("id"),
        xxhash64(doc_id, text).alias("document"),
        F.hash(doc_id, F.length(text)).alias("check"),
        text.alias("text"),
    )
    with staging(docs.sparkSession, "repeats") as store:
        repeats_df = materialize(
            _group_by_document(
                _find_repeats(texts_df, search, excerpts_per_lead, store)
            )
        )

    empty_array = array().cast("array<int>")
    remainder = arrow_udf(search.remove, REMAINDER_SCHEMA)(
        "text",
        coalesce("stretches.start", empty_array),
        coalesce("stretches.windows", empty_array),
    )
    spans = zip_with(
        "rest.starts",
        "rest.ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return (
        texts_df.join(repeats_df.hint("shuffle_hash"), list(DOCUMENT), "left")
        .select(
            "id",
            F.length("text").cast("long").alias("n_bytes"),
            remainder.alias("rest"),
        )
        .select(
            col("id").alias(id_column), "n_bytes", spans.alias("removed"), "rest.kept"
        )
    )


def _find_repeats(
    texts_df: DataFrame, search: RepeatSearch, excerpts_per_lead: int, store: Store
) -> DataFrame:
    """Return spans that together cover exactly the windows that occur more than once."""
    with staging(texts_df.sparkSession, "parse") as store_parse:
        parsed_df = store_parse(
            texts_df.drop("id").mapInArrow(search.parse, FINGERPRINT_SCHEMA)
        )
        candidates_df = store(_keep_duplicate_keys(parsed_df, ["lead"], store_parse))

    distinct_df = store(
        candidates_df.groupBy(_FINGERPRINT_COLUMNS).agg(
            count("*").alias("count"),
            *(first(name).alias(name) for name in _SPAN_COLUMNS),
        )
    )
    duplicate_counts_df = distinct_df.where(col("count") > 1).select(
        *_FINGERPRINT_COLUMNS, "count"
    )
    excerpt_matches_df = join_with_key_counts(
        candidates_df, duplicate_counts_df, _FINGERPRINT_COLUMNS
    )

    lead_counts_df = store(distinct_df.groupBy("lead").count().where(col("count") > 1))
    is_skewed = (col("count") > excerpts_per_lead).alias("is_crowded")
    to_compare_df = join_with_key_counts(
        distinct_df.drop("count"), lead_counts_df, ["lead"]
    )
    excerpts_df = store(
        _with_excerpts(
            to_compare_df.select(*_SPAN_COLUMNS, "lead", is_skewed), texts_df, search
        )
    )
    suffix_matches_df = (
        excerpts_df.where(~col("is_crowded"))
        .repartition("lead")
        .sortWithinPartitions("lead")
        .mapInArrow(search.compare, SPAN_SCHEMA)
    )
    windows_df = store(
        excerpts_df.where("is_crowded").mapInArrow(search.split, FINGERPRINT_SCHEMA)
    )
    window_matches_df = _keep_duplicate_keys(windows_df, _FINGERPRINT_COLUMNS, store)
    return suffix_matches_df.union(excerpt_matches_df.select(*_SPAN_COLUMNS)).union(
        window_matches_df.select(*_SPAN_COLUMNS)
    )


def _keep_duplicate_keys(df: DataFrame, keys: list[str], store: Store) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    counts_df = store(df.groupBy(keys).count().where(col("count") > 1))
    return join_with_key_counts(df, counts_df, keys).drop("count")


def _group_by_document(spans_df: DataFrame) -> DataFrame:
    """Collect each document's distinct spans into a sorted array, at most a few per byte."""
    fields = [name for name in spans_df.columns if name not in DOCUMENT]
    sorted_spans = sort_array(collect_set(struct(*fields)))
    return spans_df.groupBy(*DOCUMENT).agg(sorted_spans.alias("stretches"))


def _with_excerpts(
    spans_df: DataFrame, texts_df: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Add an ``excerpt`` column, returning each span once even if its document is duplicated."""
    length = col("windows") + search.min_bytes - 1
    return (
        texts_df.join(_group_by_document(spans_df).hint("shuffle_hash"), list(DOCUMENT))
        .select(*DOCUMENT, "text", "stretches")
        .dropDuplicates(list(DOCUMENT))
        .select(*DOCUMENT, "text", inline("stretches"))
        .select(
            *spans_df.columns,
            substring("text", col("start") + 1, length).alias("excerpt"),
        )
    )
