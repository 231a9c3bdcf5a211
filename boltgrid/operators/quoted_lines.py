"""Reassembly of multiline CSV records (quoted fields containing line breaks) in files of any size.

Whether a line starts inside quotes depends on all preceding lines. However, a line can only preserve, toggle or set
that state, and the same holds for a sequence of lines. The state is therefore computed with a prefix scan, first
within chunks of lines and then across chunks. The scan uses only the ids of lines containing quotes, and only the
lines of multiline records are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boltgrid.functions.csv_text import can_continue_quote, leaves_quote_open
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import stage

_CHUNK_BITS = 18
_SPAN_CELL_BITS = 5


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge physical lines into CSV records, each identified by the id of its first line.

    Input and output both have ``file_name``, ``line_id`` and ``line_text``. A quote that is never properly closed
    merges no lines, so a stray quote cannot consume the rest of the file.
    """
    buckets = F.sequence(
        *(F.shiftright(bound, _SPAN_CELL_BITS) for bound in ("first_id", "last_id"))
    )
    spans = stage(_record_spans(lines).withColumn("cell", F.explode(buckets)))
    bucketed_lines = lines.withColumn("cell", F.shiftright("line_id", _SPAN_CELL_BITS))

    def join_spans(how: str) -> DataFrame:
        in_span = F.col("line_id").between(F.col("first_id"), F.col("last_id"))
        return join_lookup(
            bucketed_lines, spans, ["file_name", "cell"], how, condition=in_span
        )

    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "line_text"))).line_text, "\n"
    )
    merged = (
        join_spans("inner")
        .groupBy("file_name", F.col("first_id").alias("line_id"))
        .agg(text.alias("line_text"))
    )
    return join_spans("left_anti").drop("cell").unionByName(merged)


def _record_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``last_id`` of each multiline record."""
    quote_states = stage(_quote_states(lines))
    inside_before = F.col("inside_before")
    inside_after = F.col("inside_after")
    continues = F.col("continues")
    start_id = F.when(inside_after & ~(inside_before & continues), F.col("line_id"))
    prior_chunks = _across_chunks_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_starts = quote_states.groupBy("file_name", "chunk").agg(
        F.max(F.max(start_id)).over(prior_chunks).alias("carried")
    )
    first_id = F.coalesce(F.max(start_id).over(_within_chunk_window()), "carried")
    with_first_id = quote_states.join(prior_starts, ["file_name", "chunk"]).withColumn(
        "first_id", first_id
    )
    return with_first_id.filter(inside_before & continues & ~inside_after).select(
        "file_name", "first_id", F.col("line_id").alias("last_id")
    )


def _quote_states(lines: DataFrame) -> DataFrame:
    """Determine whether each line containing a quote starts and ends inside a quoted field.

    ``continues`` indicates whether the line is a valid continuation of an open quoted field.
    """
    text = F.col("line_text")
    open_from_outside = F.col("opens")
    quote_flags = stage(
        lines.filter(text.contains('"')).select(
            "file_name",
            "line_id",
            F.shiftright("line_id", _CHUNK_BITS).alias("chunk"),
            leaves_quote_open(text).alias("opens"),
            can_continue_quote(text).alias("continues"),
            leaves_quote_open(F.concat(F.lit('"'), text)).alias("stays"),
        )
    )
    open_from_inside = F.when(F.col("continues"), F.col("stays")).otherwise(
        open_from_outside
    )
    transitions = quote_flags.withColumns(
        {
            "fixed": F.when(open_from_outside == open_from_inside, open_from_outside),
            "flips": open_from_outside & ~open_from_inside,
        }
    )
    cumulative_transitions = _accumulate_transitions(
        transitions, _within_chunk_window()
    )

    chunk_transitions = cumulative_transitions.groupBy("file_name", "chunk").agg(
        *(F.max_by(name, "line_id").alias(name) for name in ("fixed", "flips"))
    )
    initial_state = F.lag(_state_after(F.lit(False)), default=False).over(
        _across_chunks_window()
    )
    chunk_states = _accumulate_transitions(
        chunk_transitions, _across_chunks_window()
    ).select("file_name", "chunk", initial_state.alias("entering"))
    return (
        cumulative_transitions.join(chunk_states, ["file_name", "chunk"])
        .withColumn("inside_after", _state_after(F.col("entering")))
        .withColumn(
            "inside_before",
            F.coalesce(F.lag("inside_after").over(_within_chunk_window()), "entering"),
        )
    )


def _accumulate_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose transitions cumulatively. A non-null ``fixed`` sets the state; otherwise ``flips`` toggles it."""
    with_parity = transitions.withColumn(
        "flips", F.count_if("flips").over(window) % 2 == 1
    )
    last_fixed = F.last(F.col("fixed") != F.col("flips"), ignorenulls=True).over(window)
    return with_parity.withColumn("fixed", last_fixed != F.col("flips"))


def _state_after(initial_state: Column) -> Column:
    return F.coalesce("fixed", initial_state != F.col("flips"))


def _within_chunk_window() -> WindowSpec:
    return Window.partitionBy("file_name", "chunk").orderBy("line_id")


def _across_chunks_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("chunk")
