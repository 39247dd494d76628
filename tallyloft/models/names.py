"""Predict the gender label of a given name from its suffixes.

Each suffix's label probabilities are smoothed toward those of the next shorter suffix, so frequent
long suffixes dominate the prediction and rare ones back off to shorter suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.numbers import sum_or_zero
from tallyloft.operators.joins import lookup_join
from tallyloft.operators.rows import filter_not_null
from tallyloft.storage import materialize

LABELS = ("F", "M", "Unisex")
ENDING_LENGTHS = (1, 2, 3, 4)
# Smoothing pseudo-count: the weight, in examples, of the prior from the next shorter suffix.
PRIOR_EXAMPLES = 10
HOLDOUT_MODULUS = 5


def is_held_out(name_col: str) -> Column:
    """Flag a deterministic fifth of all names as the holdout set for measuring accuracy."""
    code_points = F.transform(F.split(name_col, ""), lambda char: F.ascii(char))
    checksum = F.aggregate(
        code_points, F.lit(0).cast("long"), lambda acc, code: acc + code
    )
    return checksum % HOLDOUT_MODULUS == 0


def predict_genders(train_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add ``predicted_gender`` to ``names_df``, trained on the (name, gender) rows of ``train_df``.

    Training examples are deduplicated: a popular name says no more about its suffix than a rare one.
    """
    ending_counts = materialize(
        filter_not_null(train_df, "name")
        .dropDuplicates(["name", "gender"])
        .groupBy(_name_ending())
        .agg(*(F.count_if(F.col("gender") == label).alias(label) for label in LABELS)),
        "endings",
    )
    totals = ending_counts.agg(*map(sum_or_zero, LABELS)).first()
    suffix_counts = (
        ending_counts.select(_explode_suffixes(), *LABELS)
        .groupBy("suffix")
        .agg(*(F.sum(label).alias(label) for label in LABELS))
    )
    label_scores = [
        F.struct(
            _smoothed_label_share(label, total / max(sum(totals), 1)).alias("share"),
            F.lit(-index).alias("precedence"),
            F.lit(label).alias("label"),
        )
        for index, (label, total) in enumerate(zip(LABELS, totals))
    ]
    endings = (
        names_df.select(_name_ending()).distinct().select("ending", _explode_suffixes())
    )
    predictions = (
        lookup_join(endings, suffix_counts, "suffix", "left")
        .groupBy("ending")
        .agg(F.greatest(*label_scores)["label"].alias("predicted_gender"))
    )
    return lookup_join(
        names_df.select("*", _name_ending()), predictions, "ending"
    ).drop("ending")


def predict_name_genders(df: DataFrame) -> DataFrame:
    """Return each distinct name in ``df`` with its ``held_out`` flag and predicted gender."""
    names_df = filter_not_null(df, "name").select("name").distinct()
    return predict_genders(
        df.filter(~is_held_out("name")),
        names_df.withColumn("held_out", is_held_out("name")),
    )


def _name_ending() -> Column:
    """Return the name's last characters in lowercase, ignoring trailing spaces and punctuation."""
    trimmed_name = F.regexp_replace("name", r"(?<![\s\p{P}])[\s\p{P}]+\z", "")
    return F.lower(F.right(trimmed_name, F.lit(max(ENDING_LENGTHS)))).alias("ending")


def _explode_suffixes() -> Column:
    suffixes = [
        F.struct(
            F.lit(length).alias("length"),
            F.right("ending", F.lit(length)).alias("text"),
        )
        for length in ENDING_LENGTHS
    ]
    return F.explode(F.array(*suffixes)).alias("suffix")


def _smoothed_label_share(label: str, prior: float) -> Column:
    """Return the smoothed probability of ``label``, aggregated over an ending's suffixes."""
    example_count = sum(map(F.col, LABELS))
    share = F.lit(prior)
    for length in ENDING_LENGTHS:
        matches_length = F.col("suffix.length") == length
        share = (
            sum_or_zero(F.when(matches_length, F.col(label))) + PRIOR_EXAMPLES * share
        ) / (sum_or_zero(F.when(matches_length, example_count)) + PRIOR_EXAMPLES)
    return share
