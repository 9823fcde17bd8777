"""Approximate nearest neighbours by cosine similarity, using multiprobe LSH and exact reranking.

Each vector is indexed in a few hash tables, and each query is routed only to the cells containing
the buckets it probes. Tasks score the vectors in those buckets exactly, and the top matches are
merged across tables. Large cells are sharded, so a dense cluster is distributed across many tasks.

The probe count is calibrated against brute-force results for a bounded sample of the queries: the
tables use the fewest probes that reach the target recall on that sample.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    mode,
    pmod,
    sequence,
    size,
    xxhash64,
)

from partwise.errors import SizeLimitError
from partwise.llm import probing
from partwise.llm.columns import named
from partwise.llm.execution import Store, prepare_workers, staging
from partwise.llm.probing import MATCH_SCHEMA, SHARD
from partwise.llm.pstable import HashTables, hash_function_count
from partwise.runtime.frames import union_by_name
from partwise.runtime.scratch import materialize

logger = logging.getLogger(__name__)

MAX_EXACT_QUERIES = 10_000


@dataclass(frozen=True)
class IndexSettings:
    """LSH index settings. Probing is calibrated to ``recall`` on up to ``sample_queries`` queries."""

    tables: int = 6
    recall: float = 0.96
    sample_queries: int = 200
    bucket_rows: int = 16
    shard_rows: int = 16_384
    max_probes: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings | None = None,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the cosine similarity in double precision, with ties broken by the smaller id. A
    query with too few matches is retried with coarser buckets, so it gets ``k`` results if that
    many exist. Ids are integers. A row is ignored if its id is null, if its vector is null, zero or
    contains a null or non-finite value, or if its dimension isn't the most common one. Duplicate
    rows count once. Other columns are dropped, and the result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    settings = settings or IndexSettings()
    prepare_workers(spark)
    vectors, queries = _filter_valid_vectors(vectors, queries, id_column, vector_column)
    with staging(spark, "neighbours") as store:
        vectors, queries = store(_drop_excess_duplicates(vectors, k)), store(
            queries.distinct()
        )
        tables = _fit_tables(vectors, queries, k, skip_own_id, settings)
        results = (
            []
            if tables
            else [_rank_matches(spark.createDataFrame([], MATCH_SCHEMA), k)]
        )
        while tables:
            matches = _probe(
                vectors, queries, tables, k, skip_own_id, settings.shard_rows, store
            )
            ranked = store(_rank_matches(matches, k))
            completed_ids = ranked.where(col("rank") == k).select("query_id")
            queries = queries.join(completed_ids.toDF("id"), "id", "left_anti")
            if not tables.function_count or queries.isEmpty():
                results.append(ranked)
                break
            results.append(ranked.join(completed_ids, "query_id"))
            tables = tables.coarsened(tables.function_count // 2)
        return materialize(_format_result(union_by_name(results), id_column))


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Compute ground truth for measuring ``nearest_neighbours`` recall, for up to 10,000 queries."""
    prepare_workers(vectors.sparkSession)
    vectors, queries = _filter_valid_vectors(vectors, queries, id_column, vector_column)
    return _format_result(
        _brute_force_search(
            vectors.distinct(), _collect_queries(queries), k, skip_own_id
        ),
        id_column,
    )


def _filter_valid_vectors(
    vectors: DataFrame, queries: DataFrame, id_column: str, vector_column: str
):
    def filter_valid(df: DataFrame) -> DataFrame:
        df = df.select(
            named(id_column).cast("long").alias("id"),
            named(vector_column).alias("vector"),
        )
        min_value = array_min("vector")
        max_value = array_max("vector")
        return df.where(
            col("id").isNotNull()
            & forall("vector", isnotnull)
            & (min_value > float("-inf"))
            & (max_value < float("inf"))
            & ((min_value != 0) | (max_value != 0))
        )

    vectors = filter_valid(vectors)
    queries = filter_valid(queries)
    has_common_length = (
        size("vector") == vectors.agg(mode(size("vector"), True)).first()[0]
    )
    return vectors.where(has_common_length), queries.where(has_common_length)


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, as no others can reach the top ``k``."""
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("place", id_rank)
        .where(col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _fit_tables(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool,
    settings: IndexSettings,
) -> HashTables | None:
    """Size the hash tables and calibrate them on a query sample; return None if nothing matches."""
    sample = _collect_queries(
        queries.orderBy(xxhash64("id"), "vector").limit(settings.sample_queries)
    )
    ground_truth = broadcast(_brute_force_search(vectors, sample, k, skip_own_id))
    pairs = (
        vectors.join(ground_truth, "id")
        .toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
    )
    if not len(pairs):
        return None
    index_by_id = {qid: index for index, qid in enumerate(sample["id"].to_pylist())}
    query_vecs = sample["vector"].take(
        [index_by_id[qid] for qid in pairs["query_id"].to_pylist()]
    )
    unit_vecs = [
        probing.normalize_rows(probing.to_scaled_matrix(vecs))
        for vecs in (query_vecs, pairs["vector"].combine_chunks())
    ]

    count = vectors.count()
    function_counts = (
        hash_function_count(count / rows)
        for rows in (settings.bucket_rows, settings.shard_rows)
    )
    tables = HashTables.draw(
        *unit_vecs, (settings.tables, *function_counts), settings.seed
    )
    tables = tables.calibrated(*unit_vecs, settings.recall, settings.max_probes)
    logger.info(
        "%d hash functions and %d probes a table", tables.function_count, tables.probes
    )
    return tables


def _probe(
    vectors: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    k: int,
    skip_own_id: bool,
    shard_rows: int,
    store: Store,
) -> DataFrame:
    def assign_cells(df: DataFrame, route_fn) -> DataFrame:
        vector_type = df.schema["vector"].dataType.simpleString()
        schema = (
            f"id long, vector {vector_type}, table long, cell long, keys array<long>"
        )
        return df.mapInArrow(partial(route_fn, tables=tables), schema)

    indexed = assign_cells(vectors, probing.file_vectors)
    probes = assign_cells(queries, probing.route_probes)
    cell_key = ["table", "cell"]
    sizes = indexed.groupBy(cell_key).agg(
        ceil(F.count("*") / shard_rows).alias("shards")
    )
    large_cells = store(sizes.where(col("shards") > 1))
    shards = coalesce("shards", lit(1))
    sharded_vectors = indexed.join(large_cells, cell_key, "left").withColumns(
        {"shard": pmod(xxhash64("id"), shards), "is_query": lit(False)}
    )
    replicated_probes = (
        probes.join(large_cells, cell_key, "left")
        .withColumn("shard", explode(sequence(lit(0), shards - 1)))
        .withColumn("is_query", lit(True))
    )
    return (
        sharded_vectors.unionByName(replicated_probes)
        .drop("shards")
        .repartition(*SHARD)
        .sortWithinPartitions(*SHARD, "is_query")
        .mapInArrow(
            partial(probing.search_shards, k=k, skip_own_id=skip_own_id), MATCH_SCHEMA
        )
    )


def _collect_queries(queries: DataFrame) -> pa.RecordBatch:
    rows = queries.limit(MAX_EXACT_QUERIES + 1).toArrow()
    if len(rows) > MAX_EXACT_QUERIES:
        raise SizeLimitError(f"brute force takes at most {MAX_EXACT_QUERIES:,} queries")
    return pa.record_batch(
        {name: rows[name].combine_chunks() for name in rows.column_names}
    )


def _brute_force_search(
    vectors: DataFrame, queries: pa.RecordBatch, k: int, skip_own_id: bool
) -> DataFrame:
    scan = partial(probing.scan_all, queries=queries, k=k, skip_own_id=skip_own_id)
    return _rank_matches(
        vectors.where(lit(len(queries) > 0)).mapInArrow(scan, MATCH_SCHEMA), k
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct matches per query. A match has the same score in every table."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= k).distinct()


def _format_result(ranked: DataFrame, id_column: str) -> DataFrame:
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")
