"""Near-duplicate detection using HyperMinHash LSH, with every link verified on full shingle sets.

1. Rows with identical shingle sets are deduplicated into one node.
2. Nodes that match on a band of registers share a bucket.
3. Each bucket member is compared with the bucket's pivot, the member with the most neighbours
   overall. This connects a cluster of near-duplicates with about one comparison per member.
4. Bucket members that are still disconnected are compared in tiles of bounded size. A cluster
   produces a bucket in every band, so a pivot's buckets are tiled together if they mostly overlap.

Candidate pairs are prefiltered on the collision-corrected estimate, and full sets are fetched only
for pairs that could still match. Buckets are not capped, and their all-pairs combinations are never
materialized as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from partwise.llm.columns import named, row_key, row_struct
from partwise.llm.execution import Store, prepare_workers, staging
from partwise.llm.similarity import SKETCH_SCHEMA, TILE, Similarity
from partwise.operators.components import connected_components
from partwise.runtime.scratch import materialize

BLOCK_SHINGLES = 1 << 19

# Fixed overhead per member, in shingles, which bounds the number of members in a block.
_MEMBER_WEIGHT = 1024


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each connected component is identified by its smallest id. Texts are never truncated, and the
    similarity threshold is inclusive. A text that is null, empty or has no words has no shingles
    and matches nothing. Null ids sort last, different texts with the same id are separate
    documents, and duplicate rows get the same result. Other columns are dropped, and empty input
    yields empty output.
    """
    keyed = _with_row_key(docs, id_column, text_column)
    return _group(keyed, similarity or Similarity(), block_shingles).select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("first_key.id").alias("component_id"),
        (col("key") == col("first_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group in ``near_duplicate_groups``, with all columns regardless of name."""
    keyed = _with_row_key(docs, id_column, text_column)
    groups = _group(keyed, similarity or Similarity(), BLOCK_SHINGLES)
    duplicate_keys = groups.where(col("key") != col("first_key")).select("key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed.select("key", "row")
        .join(duplicate_keys, "key", "left_anti")
        .withColumn("repeat", row_number)
        .where(col("repeat") == 1)
        .select("row.*")
    )


def _with_row_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = coalesce(named(text_column), lit(""))
    return docs.select(
        row_key(named(id_column), text).alias("key"), text.alias("text"), row_struct()
    )


def _group(keyed: DataFrame, similarity: Similarity, block_shingles: int) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its component's minimum key, ``first_key``."""
    prepare_workers(keyed.sparkSession)
    with staging(keyed.sparkSession, "near-duplicates") as store:
        sketch = arrow_udf(similarity.sketch, SKETCH_SCHEMA)("text").alias("sketch")
        sketches = store(keyed.select("key", sketch).select("key", "sketch.*"))
        nodes = store(_deduplicate_sets(sketches))
        members = _bucket_members(nodes, store)
        candidate_ids = members.select(
            explode(array("node", "pivot")).alias("node")
        ).distinct()
        candidates = store(nodes.drop("bands").join(candidate_ids, "node"))
        sets = store(_with_shingles(keyed, candidates, similarity))

        pivot_links = store(_verify_pivot_links(members, sets, similarity))
        neighbours = store(
            _assign_neighbourhoods(
                _with_labels(members, pivot_links, store), members, store
            )
        )
        tiles = _assign_tiles(neighbours, block_shingles, store)
        links = pivot_links.select("node", "pivot").union(
            _find_links_in_tiles(tiles, sets, similarity)
        )
        components = connected_components(links)

        linked = sets.select("node", "key").join(components, "node")
        first_keys = store(
            linked.groupBy("component").agg(F.min("key").alias("first_key"))
        )
        by_digest = nodes.join(
            components.join(first_keys, "component"), "node", "left"
        ).select("digest", coalesce("first_key", "key").alias("first_key"))
        return materialize(
            sketches.join(store(by_digest), "digest", "left").select(
                "key", "n_shingles", coalesce("first_key", "key").alias("first_key")
            )
        )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Give the first row of each non-empty set a ``node`` id. Duplicates are dropped map-side."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("key"))
    return (
        sketches.where(col("n_shingles") > 0)
        .withColumn("place", row_number)
        .where(col("place") == 1)
        .drop("place")
        .withColumn("node", monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame, store: Store) -> DataFrame:
    """Group the ``buckets`` of each ``node`` by their ``pivot``, excluding self-pairs.

    ``meetings`` is the total size of those buckets. ``centrality`` is the total size of all shared
    buckets that contain the pivot.
    """
    entries = nodes.select(
        "node", "n_shingles", posexplode("bands").alias("band", "bucket")
    )
    shared_buckets = store(entries.groupBy("bucket").count().where(col("count") > 1))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = store(
        entries.join(shared_buckets, "bucket").withColumn("centrality", centrality)
    )
    most_central = F.max(struct("centrality", col("node").alias("pivot"))).alias("best")
    pivots = store(
        members.groupBy("bucket").agg(most_central).select("bucket", "best.*")
    )
    return store(
        members.drop("centrality")
        .join(pivots, "bucket")
        .where(col("node") != col("pivot"))
        .groupBy("node", "n_shingles", "pivot", "centrality")
        .agg(
            collect_list(struct("band", "bucket")).alias("buckets"),
            F.sum("count").alias("meetings"),
        )
    )


def _with_shingles(
    keyed: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``shingles`` to the nodes. Recomputing is cheaper than storing them for every row."""
    shingles = arrow_udf(similarity.shingles, "array<long>")("text")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed.select("key", "text")
        .join(nodes, "key")
        .withColumn("repeat", row_number)
        .where(col("repeat") == 1)
        .select(*nodes.columns, shingles.alias("shingles"))
    )


def _verify_pivot_links(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs that meet the similarity threshold."""

    def join_pair_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        node_side = sets.select("node", *columns)
        pivot_side = node_side.toDF("pivot", *(f"pivot_{name}" for name in columns))
        return pairs.join(node_side, "node").join(pivot_side, "pivot")

    sizes = col("n_shingles"), col("pivot_n_shingles")
    may_link = arrow_udf(similarity.may_link, "boolean")
    pairs = members.select("node", "pivot", "centrality")
    candidates = join_pair_columns(pairs, "n_shingles", "registers").where(
        may_link("registers", "pivot_registers", *sizes)
    )
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    return (
        join_pair_columns(candidates, "shingles")
        .where(similarity.links(overlap, *sizes))
        .select(pairs.columns)
    )


def _with_labels(members: DataFrame, pivot_links: DataFrame, store: Store) -> DataFrame:
    """Add a ``label`` by following each node's most central linked pivot for up to two hops.

    Only connected nodes can share a label.
    """
    parent = max_by("pivot", struct("centrality", "pivot")).alias("parent")
    parents = store(pivot_links.groupBy("node").agg(parent))
    ancestors = parents.join(parents.toDF("parent", "grandparent"), "parent", "left")
    label = coalesce("grandparent", "parent", "node")
    return members.join(ancestors, "node", "left").withColumn("label", label)


def _assign_neighbourhoods(
    labelled: DataFrame, members: DataFrame, store: Store
) -> DataFrame:
    """Return each member's ``neighbourhood`` and the ``bands`` that place it there.

    A neighbourhood is a single bucket, or the union of a pivot's buckets if that has fewer pairs.
    """
    has_fewer_pairs = (F.pow(F.count("*"), 2) <= F.sum("meetings")).alias("together")
    overlapping = store(members.groupBy("pivot").agg(has_fewer_pairs).where("together"))

    def make_entry(neighbourhood: Column, bands: Column) -> Column:
        return struct(neighbourhood.alias("neighbourhood"), bands.alias("bands"))

    by_pivot = array(make_entry(col("pivot"), col("buckets.band")))
    by_bucket = transform(
        "buckets", lambda x: make_entry(x["bucket"], array(x["band"]))
    )
    return labelled.join(overlapping, "pivot", "left").select(
        "node",
        "n_shingles",
        "label",
        inline(when(col("together"), by_pivot).otherwise(by_bucket)),
    )


def _assign_tiles(members: DataFrame, block_shingles: int, store: Store) -> DataFrame:
    """Hash-partition multi-label neighbourhoods into blocks and emit a row per member and tile.

    The label with the largest weight gets dedicated blocks, which need no comparison to each other.
    """

    def count_blocks(weight, count):
        return least(ceil(weight / block_shingles), count).cast("int")

    main = col("main")
    weight = col("weight")
    count = col("count")
    layouts = (
        members.groupBy("neighbourhood", "label")
        .agg(
            F.sum(col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
            F.count("*").alias("count"),
        )
        .groupBy("neighbourhood")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(count).alias("count"),
            F.max(struct(weight, count, "label")).alias("main"),
        )
        .where(count > main["count"])
        .select(
            "neighbourhood",
            main["label"].alias("main_label"),
            count_blocks(main["weight"], main["count"]).alias("main_blocks"),
            count_blocks(weight - main["weight"], count - main["count"]).alias(
                "mixed_blocks"
            ),
        )
    )
    is_main = col("label") == col("main_label")
    n_mixed = col("mixed_blocks")
    node_hash = xxhash64("node")
    block = when(is_main, n_mixed + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, n_mixed)
    )
    n_partners = when(is_main, n_mixed).otherwise(n_mixed + col("main_blocks"))
    return (
        members.join(store(layouts), "neighbourhood")
        .withColumn("block", block.cast("int"))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            *members.columns,
            "block",
            least("block", "partner").alias("left_block"),
            greatest("block", "partner").alias("right_block"),
        )
    )


def _find_links_in_tiles(
    tiles: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    def join_and_partition(members: DataFrame, column: str) -> DataFrame:
        joined = members.join(sets.select("node", column), "node")
        return joined.repartition(*TILE).sortWithinPartitions(*TILE, "node")

    screened = join_and_partition(tiles, "registers").mapInArrow(
        similarity.screen_tiles, tiles.select(*TILE, "node").schema.toNullable()
    )
    return join_and_partition(screened, "shingles").mapInArrow(
        similarity.verify_tiles, "node long, pivot long"
    )
