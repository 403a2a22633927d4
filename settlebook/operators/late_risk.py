"""Predict the risk that the acquirer pays a receivable late, using features known at sale time.

A logistic regression is fitted on a few low-cardinality features. Receivables with identical
features are aggregated into weighted rows, so the cost per iteration does not grow with the data.
There are too many stores to fit a coefficient for each, so every store gets an offset estimated
from its residuals, shrunk towards 0 when it has little history.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, floor, greatest, lit, log, weekday

from settlebook.functions.terms import (
    ENTRY_ORDER,
    NORMAL_SETTLEMENT,
    RECEIVABLE_KEY,
    has_installments,
)
from settlebook.operators.joins import lookup_join
from settlebook.operators.receivables import get_latest_entries
from settlebook.sources.scratch import materialize

FEATURE_COLUMNS = [
    "brand",
    "product",
    "capture_mode",
    "has_installments",
    "amount_band",
    "due_weekday",
]

_NUM_HASHED_FEATURES = 4_096
_REGULARISATION = 1e-3
# Prior precision (inverse variance) of the store offsets, on the log-odds scale.
_STORE_SHRINKAGE = 2.0


def predict_late_probabilities(
    entries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Score normally settled receivables due in the date range, training on those due earlier."""
    due_date = col("due_date")
    receivables = materialize(
        _build_labelled_features(entries).where(due_date <= end_date)
    )
    train_df = receivables.where(due_date < start_date)
    score_df = receivables.where(due_date >= start_date)
    feature_log_odds = materialize(
        _fit_feature_log_odds(train_df, receivables.select(*FEATURE_COLUMNS).distinct())
    )

    def with_log_odds(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, feature_log_odds, FEATURE_COLUMNS, spread_by=RECEIVABLE_KEY
        )

    offsets = materialize(_fit_store_intercepts(with_log_odds(train_df)))
    log_odds = col("log_odds") + coalesce("store_offset", lit(0.0))
    return lookup_join(
        with_log_odds(score_df),
        offsets,
        ["store_id"],
        "left",
        spread_by=RECEIVABLE_KEY,
        key_source=score_df,
    ).select(*RECEIVABLE_KEY, "was_late", _sigmoid(log_odds).alias("late_probability"))


def _build_labelled_features(entries: DataFrame) -> DataFrame:
    """Return the due date, features and `was_late` label of each normally settled receivable."""
    return get_latest_entries(
        entries.where(col("entry_type") == NORMAL_SETTLEMENT),
        "due_date",
        (col("entry_date") > col("due_date")).alias("was_late"),
        "brand",
        "product",
        "capture_mode",
        has_installments().alias("has_installments"),
        floor(log(4.0, greatest("gross_amt", lit(1)))).alias("amount_band"),
        weekday("due_date").alias("due_weekday"),
    ).drop(*ENTRY_ORDER)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_store_intercepts(predictions: DataFrame) -> DataFrame:
    """Estimate each store's intercept with a single Newton step under a normal prior."""
    probability = _sigmoid(col("log_odds"))
    gradient = F.sum(col("was_late").cast("int") - probability)
    information = F.sum(probability * (1 - probability)) + _STORE_SHRINKAGE
    return predictions.groupBy("store_id").agg(
        (gradient / information).alias("store_offset")
    )


def _fit_feature_log_odds(train_df: DataFrame, combinations: DataFrame) -> DataFrame:
    """Fit on `train_df` and predict the `log_odds` of late payment for each feature combination."""
    label = col("was_late").cast("double").alias("label")
    counts = materialize(train_df.groupBy(*FEATURE_COLUMNS, label).count())
    class_counts = dict(counts.groupBy("label").sum("count").take(2))
    if len(class_counts) < 2:
        # A classifier needs both classes, so fall back to the smoothed base rate.
        odds = (class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)
        return combinations.withColumn("log_odds", lit(math.log(odds)))
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        categoricalCols=FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(hasher.transform(counts))
    return model.transform(hasher.transform(combinations)).select(
        *FEATURE_COLUMNS, vector_to_array("rawPrediction")[1].alias("log_odds")
    )
