"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

Each source has a target word count. Its documents are first repeated as many times as the whole
source fits in the target. The remainder is sampled without replacement, with an inclusion
probability that grows with document size. Following Rosén (1997), documents are ranked by the odds
of a uniform draw divided by the odds of their inclusion probability, and the lowest ranks are
selected. The sample size is measured in words: the cutoff is placed as close to the target as
possible, so each source is off by at most half a document.

No source is fully sorted. A histogram of the ranks locates the cutoff bin, and only that bin is
sorted. For a source with n documents, both the histogram and the bin have about sqrt(n) rows.
Sources are never collected into a single task either, so this scales to one source per web host.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloft.functions.text import named
from tallyloft.llm.words import word_count
from tallyloft.operators.joins import lookup_join
from tallyloft.operators.sequence import number_rows
from tallyloft.storage import materialize, materialized

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Document sizes and the per-source sampling rules that determine their copy counts."""

    sizes: DataFrame
    rules: DataFrame
    rank: Column

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_copies: int = 3,
        size_power: float = 0.5,
        seed: int = 0,
    ) -> MixPlan:
        """Plan a mix totalling ``share`` of the words in ``docs`` (``doc_id``, ``text``, ``source``).

        ``weights`` is either a mapping by source, where missing sources get weight 0, or a sequence
        cycled over the sources in code-point order with null last. Each target is capped at
        ``max_copies`` times the source size, and the excess is redistributed by weight. A
        document's inclusion probability is proportional to ``size ** size_power``: 0 is uniform,
        and 1 favours long documents most.

        A null source is treated as a separate source. A null or blank text has size 0 and is only
        included in whole copies of its source. The random draw is a hash of ``seed`` and
        ``doc_id``, so results are deterministic; rows with the same id, including null, share a
        draw. Other columns are ignored, and empty input yields an empty mix.
        """
        sizes = materialize(docs.select(*_document_size_columns()), "sizes")
        size_weight = F.when(F.col("size") > 0, F.pow("size", size_power)).otherwise(
            0.0
        )
        rank = _pareto_rank(F.least(F.col("scale") * size_weight, F.lit(1.0)), seed)
        targets = _compute_targets(sizes, weights, share, max_copies)
        with materialized(
            _with_scales(sizes, targets, size_weight), "targets"
        ) as scaled_targets:
            ranked = _with_rank_bins(sizes, scaled_targets, rank)
            with materialized(_cutoff_bins(ranked), "last-bins") as cutoff_bins:
                rules = lookup_join(
                    scaled_targets, _cutoff_ranks(ranked, cutoff_bins), "source"
                )
                return cls(sizes, materialize(rules, "mix"), rank)

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each input row.

        Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
        """
        return _with_rank_bins(self.sizes, self.rules, self.rank).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of the planned ``docs`` by its copy count, preserving all columns."""
        packed_rows = docs.select(
            F.struct(*map(named, docs.columns)).alias("row"), *_document_size_columns()
        )
        return (
            _with_rank_bins(packed_rows, self.rules, self.rank)
            .select(
                "row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
            )
            .select("row.*")
        )


def _document_size_columns() -> list[Column]:
    source = F.col("source").cast("string")
    return [
        F.col("doc_id"),
        source,
        word_count(F.col("text").cast("string")).alias("size"),
    ]


def _compute_targets(
    sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole`` copies and a remainder (``rest``)."""
    size = F.col("source_size")
    cap = max_copies * F.col("source_size")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("bins")
    )
    sources = materialize(_with_weights(totals, weights), "sources")
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources, share, cap)
    )
    return (
        sources.withColumn("target", target.cast("double"))
        .withColumn(
            "whole", F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
        )
        .withColumn(
            "rest", F.greatest(F.col("target") - F.col("whole") * size, F.lit(0.0))
        )
        .drop("weight")
    )


def _with_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), w)
            for name, w in zip(weights, values)
        )
        return totals.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    single_group = totals.withColumn("corpus", F.lit(0))
    numbered = number_rows(single_group, "corpus", totals.columns, copies=F.lit(1))
    weight = F.lit(values)[((F.col("seq") - 1) % len(values)).cast("int")]
    return numbered.select(*totals.columns, weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, share: float, cap: Column) -> float:
    """Solve for the words per unit weight at which the capped targets sum to the word budget.

    Each iteration redistributes the budget left over by sources that have reached their ``cap``.
    This is Newton's method on a concave function, so the estimate increases monotonically and is
    exact after a few aggregations, regardless of the number of sources.
    """
    estimate = 0.0
    while True:
        is_capped = F.col("weight") * estimate >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (updated := (share * total_words - capped_words) / uncapped_weight)
            <= estimate
        ):
            return estimate
        estimate = updated


def _with_scales(
    sizes: DataFrame, targets: DataFrame, size_weight: Column
) -> DataFrame:
    """Add to ``targets`` the ``scale`` at which the expected sampled word count equals ``rest``.

    Inclusion probabilities are capped at 1. Each distinct size gives a candidate scale, assuming
    all longer documents have probability 1, and the true scale is the largest candidate.
    """
    words = F.col("size") * F.col("count")
    longer_doc_words = (
        F.sum(words).over(Window.partitionBy("source").orderBy(F.desc("size"))) - words
    )
    words_per_scale = F.sum(words * size_weight).over(
        Window.partitionBy("source").orderBy("size")
    )
    by_size = (
        sizes.groupBy("source", "size")
        .count()
        .select(
            "source",
            longer_doc_words.alias("longer"),
            words_per_scale.alias("per_scale"),
        )
    )
    scale = F.max(F.try_divide(F.col("rest") - F.col("longer"), "per_scale"))
    return (
        lookup_join(by_size, targets, "source")
        .groupBy(*targets.columns)
        .agg(F.coalesce(scale, F.lit(0.0)).alias("scale"))
    )


def _pareto_rank(probability: Column, seed: int) -> Column:
    """Return the odds ratio q of a uniform draw to ``probability``, as q / (1 + q) in [0, 1]."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    numerator = draw * (1 - probability)
    return numerator / (numerator + probability * (1 - draw))


def _with_rank_bins(df: DataFrame, rules: DataFrame, rank: Column) -> DataFrame:
    ranked = lookup_join(df, rules, "source").withColumn("rank", rank)
    return ranked.withColumn("bin", F.floor(F.col("rank") * F.col("bins")))


def _cumulative_words(ranked: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    """Sum ``words`` per source and ``key``, with the running total of smaller keys in ``before``."""
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy(key))
    totals = ranked.groupBy("source", key, "rest", *extra_columns).agg(
        F.sum("size").alias("words")
    )
    return totals.withColumn("before", running_total - F.col("words"))


def _cutoff_bins(ranked: DataFrame) -> DataFrame:
    return (
        _cumulative_words(ranked, "bin")
        .filter(F.col("before") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("bin").alias("last_bin"), F.max("before").alias("before_bin"))
    )


def _cutoff_ranks(ranked: DataFrame, cutoff_bins: DataFrame) -> DataFrame:
    cutoff_bin_rows = lookup_join(ranked, cutoff_bins, "source").filter(
        F.col("bin") == F.col("last_bin")
    )
    reduces_error = F.col("before_bin") + F.col("before") + F.col("words") / 2 < F.col(
        "rest"
    )
    return (
        _cumulative_words(cutoff_bin_rows, "rank", "last_bin", "before_bin")
        .groupBy("source", "last_bin")
        .agg(
            F.max(F.when(reduces_error, F.col("rank")).otherwise(-1.0)).alias(
                "last_rank"
            )
        )
    )


def _copy_count() -> Column:
    is_sampled = (F.col("bin") < F.col("last_bin")) | (
        F.col("rank") <= F.col("last_rank")
    )
    return F.col("whole") + (is_sampled & (F.col("size") > 0)).cast("long")
