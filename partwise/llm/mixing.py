"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative size up to and including it, divided by the source's target. Merging the queues
by finish time keeps every prefix of the mix proportional, and the mix is truncated at the budget.
Both running totals are computed in slices, so a very large source is distributed across all tasks.
Everything runs in the JVM and operates on document sizes rather than text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from partwise.llm.columns import (
    WORD_PATTERN,
    named,
    row_key,
    slice_count,
    slice_offsets,
    row_struct,
    with_running_total,
)
from partwise.llm.execution import Store, staging
from partwise.llm.hot_keys import join_with_key_counts
from partwise.runtime.scratch import materialize


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weight`` is an expression evaluated on one row per ``source``, with its ``source_size``; null
    or negative weights count as 0. The budget, ``budget_share`` times the corpus size, is allocated
    by weight. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources.
    """

    weight: Column
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError("a mix needs a budget of 0 or more and at least one epoch")


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name. Unlisted and null sources get ``default``."""
    fallback = lit(float(default))
    if not weights:
        return fallback
    pairs = (
        lit(part) for name, value in weights.items() for part in (name, float(value))
    )
    return coalesce(try_element_at(create_map(*pairs), col("source")), fallback)


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def plan_mix(
    docs: DataFrame,
    recipe: Recipe,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size``, its source's ``source_size`` and ``target``, and ``positions``.

    Sizes are word counts. ``positions`` holds the word offset of each occurrence of the row in the
    mix. A source falls short of its target by less than the size of its largest document.

    Null and empty texts have size 0, null is treated as a separate source, and a source with no
    words or zero weight contributes nothing. Long texts are never truncated. Rows with a null id
    and duplicate rows are treated as ordinary documents. Ordering and tie-breaking are
    deterministic for a given seed. Other columns are dropped, and empty input yields empty output.
    """
    plan = _build_plan(
        _with_row_key(docs, id_column, text_column, source_column), recipe
    )
    return plan.select(
        col("key.id").alias(id_column), "size", "source_size", "target", "positions"
    )


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Emit each row as often as ``plan_mix`` samples it, keeping all columns regardless of name."""
    keyed = _with_row_key(docs, id_column, text_column, source_column)
    quotas = (
        _build_plan(keyed, recipe)
        .groupBy("key")
        .agg(F.sum(F.size("positions")).alias("taken"), count("*").alias("alike"))
        .where(col("taken") > 0)
    )
    # Duplicate rows share a key, so split the key's quota among them.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("taken"))
    return (
        keyed.select("key", "row")
        .join(quotas, "key")
        .withColumn("turn", row_number)
        .select(
            inline(array_repeat("row", expr("int((taken + alike - turn) div alike)")))
        )
    )


def compute_source_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add ``budget`` and ``target``, given one row per ``source`` with its ``source_size``.

    Uses water-filling: sources saturate in order of their ceiling-to-weight ratio. For each prefix
    of that order assumed saturated, the remaining budget is split among the other sources. The true
    allocation per unit of weight is the maximum over these splits.
    """
    weight = col("weight")
    ceiling = col("ceiling")
    all_sources = Window.partitionBy()
    fill_order = Window.orderBy(try_divide(ceiling, weight), "source")
    allocated = F.sum(ceiling).over(fill_order) - ceiling
    remaining_weight = (
        F.sum(weight).over(all_sources) - F.sum(weight).over(fill_order) + weight
    )
    level = coalesce(F.max("level").over(all_sources), lit(0.0))
    return (
        sources.withColumn("weight", greatest(recipe.weight.cast("double"), lit(0.0)))
        .withColumn(
            "ceiling",
            (weight > 0).cast("long") * col("source_size") * recipe.max_epochs,
        )
        .withColumn(
            "budget",
            F.sum("source_size").over(all_sources) * float(recipe.budget_share),
        )
        .withColumn("level", try_divide(col("budget") - allocated, remaining_weight))
        .withColumn("target", least(ceiling.cast("double"), level * weight))
        .drop("weight", "ceiling", "level")
    )


def _with_row_key(
    docs: DataFrame, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    text = named(text_column)
    source = named(source_column)
    return docs.select(
        row_key(named(id_column), source, source.isNull(), text).alias("key"),
        source.alias("source"),
        word_count(text).alias("size"),
        row_struct(),
    )


def _build_plan(keyed: DataFrame, recipe: Recipe) -> DataFrame:
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source")
    with staging(keyed.sparkSession, "mixing") as store:
        doc_sizes = store(
            keyed.drop("row").withColumn("entry", monotonically_increasing_id())
        )
        totals = doc_sizes.groupBy("source").agg(
            count("*").alias("count"),
            F.sum("size").alias("source_size"),
            F.max("size").alias("largest"),
        )
        sources = store(
            compute_source_targets(totals, recipe)
            .withColumn("queue", F.row_number().over(Window.orderBy("source")))
            .withColumn("slack", F.sum("largest").over(Window.partitionBy()))
            .withColumn("source", join_key)
        )
        queued = join_with_key_counts(
            doc_sizes.withColumn("source", join_key), sources, ["source"]
        )
        selected = _select_within_budget(
            _compute_finish_times(queued, recipe, store), store
        )
        positions = selected.groupBy("entry").agg(
            sort_array(collect_list("position")).alias("positions")
        )
        positions_col = coalesce("positions", array().cast("array<long>")).alias(
            "positions"
        )
        plan = queued.join(positions, "entry", "left")
        return materialize(
            plan.select("key", "size", "source_size", "target", positions_col)
        )


def _compute_finish_times(queued: DataFrame, recipe: Recipe, store: Store) -> DataFrame:
    """Compute the virtual ``finish`` time of each (document, epoch) pair that could be selected.

    At time 1, each source is short of its target by less than its largest document. The sum of
    those document sizes, ``slack``, therefore bounds how far any source can exceed its target.
    """
    size = col("size")
    size_limit = col("target") + col("slack")
    epochs = least(ceil(size_limit / col("source_size")), lit(recipe.max_epochs))
    slices = slice_count(queued.sparkSession)
    shuffled = (
        queued.where(col("target") > 0)
        .withColumn("epoch", explode(sequence(lit(0), epochs - 1)))
        .withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(recipe.seed), "epoch", "key"), 1)
        )
        .withColumn(
            "slice", col("epoch") * slices + expr(f"draw div {2**63 // slices + 1}")
        )
    )
    offsets = store(slice_offsets(shuffled, size, ["queue"]))
    finish_time = (col("running_total") / col("target")).alias("finish")
    return (
        with_running_total(shuffled, offsets, size, ["queue"], ["draw", "key", "entry"])
        .where(col("running_total") <= size_limit)
        .select("entry", "queue", "epoch", "draw", "size", "budget", finish_time)
    )


def _select_within_budget(scheduled: DataFrame, store: Store) -> DataFrame:
    """Order rows by finish time and return ``entry`` and ``position`` for those within budget.

    Finish times are evenly distributed, so equal-width ranges are balanced without sampling.
    """
    size = col("size")
    time_range = floor(least("finish", lit(1.0)) * slice_count(scheduled.sparkSession))
    sliced = store(scheduled.withColumn("slice", time_range))
    offsets = store(slice_offsets(sliced, size, []))
    return (
        with_running_total(
            sliced, offsets, size, [], ["finish", "queue", "epoch", "draw", "entry"]
        )
        .where(col("running_total") <= col("budget"))
        .select("entry", (col("running_total") - size).alias("position"))
    )
