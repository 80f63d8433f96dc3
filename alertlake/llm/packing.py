"""Bin-pack document pieces into as few training sequences as possible.

Spark builds a histogram of piece lengths with at most `capacity` rows. The dominance reduction and
best-fit steps in `bin_plan` need only this histogram, so the corpus is packed globally rather than
per shard. Spark then numbers the pieces in length order and assigns them to the plan's slots.

Empty input produces no sequences.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm import arrays, corpus
from alertlake.llm.bin_plan import BinPattern, plan_bins
from alertlake.operators.skew import with_range_blocks, with_row_number
from alertlake.session import materialize, materialize_to_table


def _build_slot_table(patterns: list[BinPattern]) -> pa.Table:
    """Map each (pattern, length) to a range of piece row numbers (1-based, in length order) and their placement."""
    rows, first_sequence = [], 0
    for lengths, sequence_count in patterns:
        offset = 0
        for length, pieces_per_sequence in Counter(lengths).items():
            rows.append(
                (
                    length,
                    first_sequence,
                    offset,
                    pieces_per_sequence,
                    pieces_per_sequence * sequence_count,
                )
            )
            offset += length * pieces_per_sequence
        first_sequence += sequence_count
    *columns, piece_counts = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    bounds = arrays.sizes_to_bounds(piece_counts)
    names = [
        "length",
        "first_sequence",
        "first_offset",
        "each",
        "first_number",
        "last_number",
    ]
    return pa.table([*columns, bounds[:-1] + 1, bounds[1:]], names=names)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a sequence_id (contiguous from 0) and an `offset` within that sequence.

    Requires doc_id, a `piece` number and a `length` from 1 to `capacity`; other lengths raise
    ValueError. Extra columns are preserved, but an existing sequence_id or offset is overwritten.
    Duplicate rows are packed separately. Ties on length are broken by doc_id, so results are deterministic.
    """
    tiebreak = F.struct("doc_id", "piece", F.monotonically_increasing_id())
    unassigned = pieces.drop("sequence_id", "offset")
    items = materialize_to_table(
        corpus.wrap_rows_in_struct(
            unassigned, length=F.col("length").cast("bigint"), tiebreak=tiebreak
        ),
        "pieces",
    )
    histogram = dict(
        items.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity))
    )
    numbered = with_row_number(
        materialize(with_range_blocks(items, ["length", "tiebreak"])), "number"
    )
    assigned = numbered.join(F.broadcast(slots), "length").filter(
        "number between first_number and last_number"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (number - first_number) div each as sequence_id",
        "first_offset + (number - first_number) % each * length as offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with token `ids` into one row per sequence: ids, doc_ids and lengths, in offset order."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
