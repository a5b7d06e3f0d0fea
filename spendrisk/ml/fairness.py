"""Audit error rates by gender and age band for the forest, which uses gender as a feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    try_divide,
    when,
)

from spendrisk.columns import GENDER, LABEL, PROBABILITY
from spendrisk.functions.risk import predicted_label
from spendrisk.ml.forest import ImpulseForest
from spendrisk.ml.split import IS_TEST
from spendrisk.operators.patterns import with_age_band

# Confusion matrix cells as (label, prediction) pairs.
_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def fairness_audit(
    forest: ImpulseForest, df: DataFrame, birth_date_col: str = "dob"
) -> DataFrame:
    """Return the group size and test-set error metrics for each gender and age band.

    Each test row is scored as both male and non-male, with other features fixed, giving its actual and
    counterfactual predictions. ``gender_effect`` is the mean male minus non-male difference in score points.
    """
    test_df = df.filter(IS_TEST)
    for name, gender_code in (("if_male", 1), ("if_not", 0)):
        test_df = forest.predict(
            test_df.withColumn("gender_enc", lit(gender_code))
        ).withColumnRenamed(PROBABILITY, name)
    audit_df = with_age_band(
        test_df.unionByName(df.filter(~col(IS_TEST)), allowMissingColumns=True),
        birth_date_col,
    )

    gender = when(col(GENDER).isin("M", "F"), col(GENDER)).otherwise("other")
    groups = explode(create_map(lit("gender"), gender, lit("age"), "age_band")).alias(
        "attribute", "group_name"
    )
    probability = when(col(GENDER) == "M", col("if_male")).otherwise(col("if_not"))
    confusion_counts = (
        count_if(
            col(IS_TEST)
            & (col(LABEL) == label)
            & (predicted_label(probability) == predicted)
        ).alias(name)
        for name, (label, predicted) in _OUTCOMES.items()
    )
    totals = (count("*").alias("n_txns"), F.sum(LABEL).alias("n_impulse"))
    gender_effect = (100 * avg(col("if_male") - col("if_not"))).alias("effect")
    metrics = {
        "false_alarm_rate": try_divide("fp", col("fp") + col("tn")),
        "miss_rate": try_divide("fn", col("fn") + col("tp")),
        "gender_effect": col("effect"),
    }
    grouped = audit_df.select("*", groups).groupBy("attribute", "group_name")
    return (
        grouped.agg(*totals, *confusion_counts, gender_effect)
        .withColumns(metrics)
        .drop("effect")
    )
