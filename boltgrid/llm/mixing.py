"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

If a source's target is 1.4 times its size, every document gets one guaranteed copy. The remaining 0.4 is a fixed-size
sample in the same units as the target: documents are ranked by random odds divided by their inclusion odds, and
selected in that order until the sample is full. Only each source's cutoff rank is computed, so documents are not
shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.draws import uniform_from_keys
from boltgrid.llm.columns import packed, unpack_row
from boltgrid.operators.joins import join_lookup, null_safe_join
from boltgrid.sources.scratch import stage


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``total_share`` is the output size relative to the input. ``max_epochs`` caps each source at a multiple of its size.
    A document's inclusion probability scales with its size to the power ``size_exponent``; 0 gives uniform sampling.
    """

    total_share: float = 1.0
    max_epochs: int = 4
    size_exponent: float = 0.5
    seed: int = 0


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and each row's output size ``taken`` and ``copies``.

    ``weights`` must have ``source`` and ``weight`` columns. The budget is allocated by weight, and any excess over a
    source's ``max_epochs`` cap is redistributed to the others. Each source meets its target to within half a document.
    Random draws depend only on the id and seed, so they are deterministic across reruns and task retries.

    Null is treated as a regular source. Sources without a positive weight contribute nothing. Null or negative sizes
    count as 0, and those rows get only the guaranteed copies. Rows with the same source, id and size are sampled
    together. Existing columns with the added names are overwritten, and empty input returns no rows.
    """
    packed_docs = packed(
        docs,
        source=F.col(source_col),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=uniform_from_keys(F.lit(settings.seed), F.col(id_col)),
    )
    draws = stage(packed_docs.drop("row"))
    quotas = stage(_compute_source_quotas(draws, weights, settings))
    cutoffs = _compute_sample_cutoffs(_with_pareto_rank(draws, quotas, settings))
    ranked = _with_pareto_rank(
        packed_docs,
        stage(null_safe_join(quotas, cutoffs, ["source"], "left")),
        settings,
    )

    is_sampled = F.coalesce(
        (F.col("band") < F.col("last_band")) | (F.col("rank") <= F.col("last_rank")),
        F.lit(False),
    )
    copies = F.col("certain_copies") + is_sampled.cast("int")
    return unpack_row(
        ranked,
        "size",
        "source_size",
        "target",
        taken=copies * F.col("size"),
        copies=copies,
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, dropping rows where it is 0 or null."""
    return unpack_row(
        packed(df, copy=F.explode(F.array_repeat(F.lit(True), F.col(count_col))))
    )


def _compute_source_quotas(
    draws: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's target, split into guaranteed copies and a ``sample_size``, and its probability ``scale``.

    The window functions run on aggregated data: one row per source, or one row per distinct size within a source.
    """
    sizes = stage(
        draws.groupBy("source", "size").agg(
            F.count("*").alias("rows"), F.sum("size").alias("amount")
        )
    )
    totals = sizes.groupBy("source").agg(
        F.sum("amount").alias("source_size"),
        F.ceil(F.sqrt(F.sum("rows"))).alias("bands"),
    )
    summed_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(totals, summed_weights, ["source"], "left").withColumns(
        {
            "weight": F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)),
            "room": F.col("source_size") * settings.max_epochs,
            "budget": F.sum("source_size").over(Window.partitionBy())
            * settings.total_share,
        }
    )
    target = F.least("room", F.col("weight") * F.col("level"))
    copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = _with_water_fill_level(sources, [], "source").select(
        "source",
        "source_size",
        "bands",
        target.alias("target"),
        copies.alias("certain_copies"),
        F.greatest(target - copies * F.col("source_size"), F.lit(0.0)).alias(
            "sample_size"
        ),
    )

    size_bins = null_safe_join(sizes, targets, ["source"]).withColumns(
        {
            "weight": F.col("amount") * _sampling_weight(settings),
            "room": F.col("amount"),
            "budget": F.col("sample_size"),
        }
    )
    scales = (
        _with_water_fill_level(size_bins, ["source"], "size")
        .groupBy("source")
        .agg(F.max("level").alias("scale"))
    )
    return null_safe_join(targets, scales, ["source"])


def _with_water_fill_level(
    df: DataFrame, partition_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Add the water-filling ``level`` at which ``least(room, level * weight)`` sums to each group's ``budget``.

    Rows saturate in order of capacity (``room``) per weight. Assuming any prefix of rows is saturated gives a lower
    bound on the level. The correct prefix gives the exact value, so the level is the maximum of these bounds.
    """
    group_window = Window.partitionBy(*partition_cols)
    saturation_level = F.try_divide("room", "weight")
    prefix_window = group_window.orderBy(
        saturation_level.asc_nulls_last(), F.asc(tiebreak_col)
    )
    suffix_window = group_window.orderBy(
        saturation_level.desc_nulls_first(), F.desc(tiebreak_col)
    )
    remaining_budget = F.col("budget") - (
        F.sum("room").over(prefix_window) - F.col("room")
    )
    with_bounds = df.withColumn(
        "guess", F.try_divide(remaining_budget, F.sum("weight").over(suffix_window))
    )
    return with_bounds.withColumn(
        "level", F.coalesce(F.max("guess").over(group_window), F.lit(0.0))
    )


def _with_pareto_rank(
    df: DataFrame, quotas: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add the source's quota, the Pareto ``rank`` and its coarse ``band``.

    The rank is 0 if the inclusion probability is 1, and null if the probability is 0.
    """
    inclusion_prob = F.least(F.col("scale") * _sampling_weight(settings), F.lit(1.0))
    random_odds = F.col("draw") / (1 - F.col("draw"))
    with_quota = join_lookup(df, quotas, ["source"], matching_nulls=True)
    ranked = with_quota.withColumn(
        "rank", random_odds * F.try_divide(1 - inclusion_prob, inclusion_prob)
    )
    return ranked.withColumn(
        "band", F.floor((1 - 1 / (1 + F.col("rank"))) * F.col("bands"))
    )


def _compute_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Compute each source's cutoff band (``last_band``) and the highest rank sampled in it (``last_rank``), if any.

    A source with n rows has sqrt(n) bands. Only band totals and rows in the last band are sorted, avoiding a full sort.
    """
    ranked = ranked.filter(F.col("rank").isNotNull())
    bands = ranked.groupBy("source", "sample_size", "band").agg(
        F.sum("size").alias("amount")
    )
    preceding_size = F.sum("amount").over(
        Window.partitionBy("source").orderBy("band")
    ) - F.col("amount")
    used_bands = bands.withColumn(
        "wanted", F.col("sample_size") - preceding_size
    ).filter(F.col("wanted") > 0)
    last_bands = stage(
        used_bands.groupBy("source").agg(
            F.max("band").alias("band"), F.min("wanted").alias("wanted")
        )
    )

    last_band_rows = join_lookup(
        ranked, last_bands, ["source", "band"], matching_nulls=True
    )
    ranks = last_band_rows.groupBy("source", "band", "wanted", "rank").agg(
        F.sum("size").alias("amount")
    )
    midpoint = (
        F.sum("amount").over(Window.partitionBy("source").orderBy("rank"))
        - F.col("amount") / 2
    )
    flagged = ranks.withColumn(
        "taken_rank", F.when(midpoint <= F.col("wanted"), F.col("rank"))
    )
    return flagged.groupBy("source").agg(
        F.max("band").alias("last_band"), F.max("taken_rank").alias("last_rank")
    )


def _sampling_weight(settings: MixSettings) -> Column:
    return F.when(
        F.col("size") > 0, F.pow("size", F.lit(settings.size_exponent))
    ).otherwise(0.0)
