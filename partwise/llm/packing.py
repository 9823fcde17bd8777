"""Pack document pieces into training sequences, heuristically minimizing the sequence count.

A single packing plan is built from the length histogram of the whole corpus. Pieces are then
numbered within each length, in slices to avoid skew on common lengths. A piece's number determines
its sequence and its offset in that sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from partwise.llm.columns import (
    named,
    slice_count,
    slice_offsets,
    row_struct,
    with_running_total,
)
from partwise.llm.packing_plan import Pattern, plan_packing
from partwise.runtime.frames import collect_control, control_frame
from partwise.runtime.scratch import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SLOT_SCHEMA = (
    "length long, first_number long, end_number long, per_sequence long, "
    "first_sequence long, first_offset long"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    length_column: str = "length",
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    ``key_columns`` order pieces of equal length, making the result deterministic. Null keys and
    duplicate rows are packed like any other row. Both columns are null if a piece's length is null,
    below 1 or above ``capacity``. Input columns with those two names are overwritten and all others
    are preserved. Empty input yields empty output. ``pieces`` is evaluated twice, once for the plan
    and once for the result.
    """
    spark = pieces.sparkSession
    length = named(length_column).cast("long")
    key = struct(*map(named, key_columns))
    sliced = pieces.select(
        when(length.between(1, capacity), length).otherwise(0).alias("length"),
        pmod(xxhash64(key), slice_count(spark)).alias("slice"),
        key.alias("key"),
        row_struct(),
    )
    offsets = materialize(slice_offsets(sliced, lit(1), ["length"]))
    counts = (
        offsets.where(col("length") > 0).groupBy("length").agg(F.sum("slice_total"))
    )
    histogram = dict(collect_control(counts, "lengths", capacity))
    slots = control_frame(
        spark, _iter_slots(plan_packing(histogram, capacity)), _SLOT_SCHEMA
    )

    numbered = with_running_total(sliced, offsets, lit(1), ["length"], ["key"])
    piece_number = col("running_total") - 1
    join_condition = [
        numbered["length"] == slots["length"],
        piece_number >= col("first_number"),
        piece_number < col("end_number"),
    ]
    offset = col("first_offset") + col("turn") % col("per_sequence") * slots["length"]
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in _PLACEMENT_COLUMNS
    ]
    return (
        numbered.join(broadcast(slots), join_condition, "left")
        .withColumn("turn", piece_number - col("first_number"))
        .select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            expr("first_sequence + turn div per_sequence").alias("sequence_id"),
            offset.alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the binary ``ids`` of each ``sequence_id`` in order and list the ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated.alias("ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a range of piece numbers to placements."""
    assigned: Counter[int] = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            end = assigned[length] + per_sequence * n_sequences
            yield length, assigned[length], end, per_sequence, first_sequence, offset
            assigned[length] = end
            offset += length * per_sequence
        first_sequence += n_sequences
