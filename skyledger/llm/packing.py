"""Best-fit bin packing of documents into training sequences, in bulk-synchronous passes.

A *piece* is a chunk of a tokenized document, and a *gap* is the remaining capacity of a sequence.
Each pass range-sorts the unassigned pieces together with the gaps by descending size. Treating gaps
as opening brackets and pieces as closing ones, bracket matching gives each piece its best fit: the
smallest gap that can hold it and that no longer piece has taken. Pieces competing for the same gap
are distinguished by their rank, which determines their bracket depth. Each gap is then reduced by
the size of its assigned pieces, and the next pass starts.

A gap that can hold its longest fitting piece several times offers that many slots, so the number of
passes does not grow with the number of pieces per sequence. New sequences are opened only when
every possible packing of the unassigned pieces would require them.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.frames import column_list, stage, select_texts
from skyledger.llm.tokens import ENCODING_BATCH_BYTES, DocumentEncoder
from skyledger.workspace import make_unique_name

MAX_SEQUENCE_LENGTH = 2048

# Rows in a pass have only a few numeric columns, so each task can process many of them.
_ROWS_PER_TASK = 2**20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Each output row has ``doc_id``, the ``piece`` index, the piece's ``start`` and ``length`` in the
    tokenized document, and its token ``ids`` as 4-byte little-endian integers. An empty text
    produces a one-token piece. Duplicate input rows produce duplicate pieces.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_text_size(batches, ENCODING_BATCH_BYTES):
            token_ids, doc_bounds = encoder(batch["text"])
            piece_bounds = ragged.lengths_to_bounds(-(-np.diff(doc_bounds) // capacity))
            doc_idx = ragged.segment_ids(piece_bounds)
            piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
            split_offsets = np.append(
                doc_bounds[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(split_offsets),
                    "ids": ragged.as_binary(token_ids, split_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(split_partition, schema)


def pack_sequences(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tiebreak_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, based only on its ``length``.

    Sequences are numbered from 0, filled contiguously from offset 0, and never exceed ``capacity``.
    Ties in length are broken by a hash of ``tiebreak_cols``, so the packing does not depend on
    partitioning. Duplicate rows are packed separately, and existing ``sequence_id`` and ``offset``
    columns are replaced. A length that is null or outside 1 to ``capacity`` raises an error.
    """
    id_col = make_unique_name("item")
    inputs = pieces.drop("sequence_id", "offset")
    with_ids = stage(
        inputs.withColumn(id_col, F.monotonically_increasing_id()), "pieces"
    )
    sizes = with_ids.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(*tiebreak_cols).alias("draw"),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "draw", "id"
    )
    offset = (F.sum("size").over(sequence_window) - F.col("size")).alias("offset")
    assignments = _assign_sequences(sizes, capacity).select(
        F.col("id").alias(id_col), "sequence_id", offset
    )
    return with_ids.join(assignments, id_col).select(
        *column_list(inputs), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` in offset order, with its ``doc_ids`` and ``lengths``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _assign_sequences(unassigned: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` to rows of ``id``, ``size`` and ``draw`` (the tie-breaking hash)."""
    spark = unassigned.sparkSession
    gaps = spark.range(0).withColumn("size", F.lit(capacity))
    assignments = [unassigned.limit(0).withColumn("sequence_id", F.col("id"))]
    num_sequences = 0
    min_piece_size = 1
    num_rows = unassigned.count()
    while True:
        # Passes shrink quickly, so scale down the task count to avoid small-file overhead.
        num_tasks = max(
            spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
        )
        items = _sort_pieces_and_gaps(
            unassigned,
            gaps.where(F.col("size") >= min_piece_size).coalesce(num_tasks),
            num_tasks,
        )
        runs = _collect_runs(items, capacity)
        if runs["is_gap"].all():
            return reduce(DataFrame.unionByName, assignments)
        min_piece_size = int(runs["size"][~runs["is_gap"]].min())

        # New sequences are the largest gaps, so they get negative row numbers to sort first.
        num_new = _count_additional_sequences(runs, capacity)
        new_gaps = spark.range(
            num_sequences, num_sequences + num_new, numPartitions=num_new // 2**22 + 1
        )
        new_gaps = new_gaps.withColumns(
            {
                "size": F.lit(capacity),
                "is_gap": F.lit(True),
                "row": num_sequences - 1 - F.col("id"),
            }
        )
        items = items.unionByName(new_gaps, allowMissingColumns=True)
        first_run = {
            "part": -1,
            "size": capacity,
            "is_gap": True,
            "count": num_new,
            "first_row": -num_new,
        }
        runs = {
            name: np.insert(column, 0, first_run[name]) for name, column in runs.items()
        }
        num_sequences = num_sequences + num_new
        num_rows = int(runs["count"].sum())

        matches = stage(
            _match_pieces_to_gaps(items, runs, capacity).coalesce(num_tasks), "matches"
        )
        unassigned = matches.where(F.col("sequence_id").isNull()).drop("sequence_id")
        assignments.append(matches.where(F.col("sequence_id").isNotNull()))
        gap_deltas = assignments[-1].select("sequence_id", -F.col("size"))
        gaps_with_deltas = items.where("is_gap").select("id", "size").union(gap_deltas)
        gaps = gaps_with_deltas.groupBy("id").agg(F.sum("size").alias("size"))


def _sort_pieces_and_gaps(
    pieces: DataFrame, gaps: DataFrame, num_tasks: int
) -> DataFrame:
    """Sort pieces and gaps by descending size, adding consecutive ``row`` numbers per partition."""
    items = pieces.withColumn("is_gap", F.lit(False)).unionByName(
        gaps.withColumns({"draw": F.col("id"), "is_gap": F.lit(True)})
    )
    sort_keys = [F.desc("size"), F.desc("is_gap"), "draw", "id"]
    ordered = items.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return stage(
        ordered.withColumn("row", F.monotonically_increasing_id()).coalesce(num_tasks),
        "line",
    )


def _part() -> F.Column:
    """Extract the partition id from the upper bits of ``row``, or -1 if ``row`` is negative."""
    return F.greatest(F.shiftright("row", 33), F.lit(-1)).alias("part")


def _collect_runs(items: DataFrame, capacity: int) -> dict[str, np.ndarray]:
    """Collect a run-length encoding of the sorted items by partition, ``size`` and ``is_gap``.

    Runs are returned in order. There are at most two per size, plus one per partition.
    """
    error = F.raise_error(F.lit(f"every length must be from 1 to {capacity}"))
    size = (
        F.when(F.col("size").between(1, capacity), F.col("size"))
        .otherwise(error)
        .alias("size")
    )
    aggregates = F.count("*").alias("count"), F.min("row").alias("first_row")
    runs = (
        items.groupBy(_part(), size, "is_gap")
        .agg(*aggregates)
        .toArrow()
        .sort_by("first_row")
    )
    return {name: runs[name].to_numpy() for name in runs.column_names}


def _count_additional_sequences(runs: dict[str, np.ndarray], capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed.

    For each size, the pieces at least that long are compared with the gaps by total size and by
    count. Pieces over half the capacity are handled first, so that smaller pieces try the gaps they
    leave before more sequences are opened.
    """
    is_gap = runs["is_gap"]
    gap_sizes = runs["size"][is_gap]
    gap_counts = runs["count"][is_gap]
    sizes = runs["size"][~is_gap]
    counts = runs["count"][~is_gap]
    if 2 * sizes[0] > capacity:
        return int(counts[2 * sizes > capacity].sum())
    num_needed = 0
    for size, total_count, total_size in zip(
        sizes, np.cumsum(counts), np.cumsum(sizes * counts)
    ):
        spare_capacity = (gap_sizes * (gap_sizes >= size)) @ gap_counts - total_size
        spare_slots = (gap_sizes // size) @ gap_counts - total_count
        num_needed = max(
            num_needed,
            -(spare_capacity // capacity),
            -(spare_slots // (capacity // size)),
        )
    return int(num_needed)


def _match_pieces_to_gaps(
    items: DataFrame, runs: dict[str, np.ndarray], capacity: int
) -> DataFrame:
    """Return each piece with the ``sequence_id`` of its matched gap, or null if unmatched."""
    run_depths = items.sparkSession.createDataFrame(
        _compute_bracket_depths(runs, capacity)
    )
    joined = items.select("*", _part()).join(
        F.broadcast(run_depths), ["part", "size", "is_gap"]
    )
    depth_before = F.col("depth") + (F.col("row") - F.col("first_row")) * F.col("step")
    depth_after = depth_before + F.col("step")
    # No piece can match a slot at or below depth ``floor``, so skip generating those levels.
    min_level = F.greatest(F.least(depth_before, depth_after), "floor") + 1
    max_level = F.greatest(depth_before, depth_after)
    level = F.explode(F.sequence(min_level, max_level)).alias("level")
    brackets = joined.where(min_level <= max_level).select(
        "id", "size", "draw", "is_gap", level
    )

    # A level has at most one gap and one piece of each size, so this ordering has no ties.
    level_window = Window.partitionBy("level").orderBy(F.desc("size"), F.desc("is_gap"))
    matched_gap_id = F.lag(F.when(F.col("is_gap"), F.col("id"))).over(level_window)
    matches = brackets.withColumn("sequence_id", matched_gap_id).where(~F.col("is_gap"))
    return matches.select("id", "size", "draw", "sequence_id")


def _compute_bracket_depths(runs: dict[str, np.ndarray], capacity: int) -> pa.Table:
    """Compute each run's initial ``depth``, per-row ``step`` and minimum later depth (``floor``)."""
    size, is_gap = runs["size"], runs["is_gap"]
    piece_sizes = np.unique(size[~is_gap])
    num_fitting_sizes = np.searchsorted(piece_sizes, size, "right")
    max_fitting_size = np.insert(piece_sizes, 0, capacity + 1)[num_fitting_sizes]
    step = np.where(is_gap, size // max_fitting_size, -1)
    depths = ragged.lengths_to_bounds(step * runs["count"])
    suffix_min = np.minimum.accumulate(depths[:0:-1])[::-1]
    return pa.table(runs | {"depth": depths[:-1], "step": step, "floor": suffix_min})
