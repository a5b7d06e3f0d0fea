"""Group k-fold cross-validation by card.

A row-level split puts the same card in both the train and test sets. Splitting by card measures how
well the random forest generalises to unseen cardholders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendrisk.columns import CARD, LABEL, PROBABILITY, TXN_ID
from spendrisk.config import Forest
from spendrisk.ml.forest import fit_forest
from spendrisk.ml.split import with_card_fold
from spendrisk.runtime import run_concurrently


def out_of_fold_predictions(
    labelled_df: DataFrame, forest: Forest = Forest(), num_folds: int = 3
) -> DataFrame:
    """Return each row's fold and the probability predicted by a forest trained on the other folds.

    ``labelled_df`` should be a materialised table of features and labels.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {num_folds}")
    folds_df = with_card_fold(labelled_df, num_folds, forest.seed)
    fold_counts = folds_df.groupBy("fold", LABEL).count().collect()

    def predict_fold(fold: int) -> DataFrame:
        n_normal, n_impulse = (
            sum(
                row["count"]
                for row in fold_counts
                if row.fold != fold and row[LABEL] == label
            )
            for label in (0, 1)
        )
        model = fit_forest(
            folds_df.filter(col("fold") != fold), (n_normal, n_impulse), forest
        )
        return model.predict(folds_df.filter(col("fold") == fold)).select(
            TXN_ID, CARD, LABEL, "fold", PROBABILITY
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(labelled_df.sparkSession, predict_fold, range(num_folds)),
    )
