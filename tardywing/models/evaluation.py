"""Model evaluation metrics. Unless noted otherwise, scored input may be raw rows or pre-aggregated row counts."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardywing.functions.delays import CATEGORIES, category_name
from tardywing.functions.numbers import ratio_or_zero
from tardywing.models.features import FEATURES, Scaler
from tardywing.models.linear import PROBABILITIES, LinearModel
from tardywing.operators.flights import filter_completed
from tardywing.operators.tally import row_weight, weighted_mean
from tardywing.schemas import DELAY_COLUMNS
from tardywing.session import create_small_df

_METRICS = ("precision", "recall", "f1")


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each observed pair of ``target`` and ``prediction``."""
    return scored.groupBy("target", "prediction").agg(
        F.sum(row_weight(scored)).alias("n")
    )


def accuracy(scored: DataFrame) -> Column:
    """Return an aggregate expression for the fraction of rows where ``prediction`` equals ``target``."""
    return weighted_mean(scored, F.col("prediction") == F.col("target")).alias(
        "accuracy"
    )


def class_report(scored: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, macro and weighted averages, and accuracy. 0/0 is 0."""

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    def build_row(label: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = [value.alias(name) for name, value in zip(_METRICS, metrics)]
        return F.struct(
            F.lit(label).alias("label"), *metric_cols, support.alias("support")
        )

    target = F.col("target")
    prediction = F.col("prediction")
    class_rows = []
    for class_id, name in enumerate(CATEGORIES):
        support, predicted = count_where(target == class_id), count_where(
            prediction == class_id
        )
        true_positives = count_where((target == class_id) & (prediction == class_id))
        ratios = [
            (true_positives, predicted),
            (true_positives, support),
            (2 * true_positives, predicted + support),
        ]
        class_rows.append(
            build_row(name, [ratio_or_zero(*ratio) for ratio in ratios], support).alias(
                name
            )
        )
    totals = confusion_counts(scored).agg(
        *class_rows,
        count_where(target == prediction).alias("hits"),
        count_where(F.lit(True)).alias("rows"),
    )

    classes = [F.col(name) for name in CATEGORIES]
    n = F.col("rows")
    macro = [
        sum(stats[metric] for stats in classes) / len(classes) for metric in _METRICS
    ]
    weighted = [
        ratio_or_zero(sum(stats[metric] * stats["support"] for stats in classes), n)
        for metric in _METRICS
    ]
    micro = [ratio_or_zero(F.col("hits"), n)] * len(_METRICS)
    summary = [
        build_row("macro_avg", macro, n),
        build_row("weighted_avg", weighted, n),
        build_row("accuracy", micro, n),
    ]
    return totals.select(F.inline(F.array(*classes, *summary)))


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Count all rows (``n``) and rows of the class (``hits``) per class and probability bin, including empty bins."""
    class_bins = [
        F.struct(
            (
                class_id * bins + F.least(F.floor(F.col(name) * bins), F.lit(bins - 1))
            ).alias("id"),
            (F.col("target") == class_id).cast("long").alias("is_hit"),
        )
        for class_id, name in enumerate(PROBABILITIES)
    ]
    bin_counts = (
        scored.select(
            F.inline(F.array(*class_bins)), row_weight(scored).alias("weight")
        )
        .groupBy("id")
        .agg(
            F.sum("weight").alias("n"),
            F.sum(F.col("weight") * F.col("is_hit")).alias("hits"),
        )
    )
    bin_id = F.col("id").cast("int")
    return (
        scored.sparkSession.range(len(CATEGORIES) * bins, numPartitions=1)
        .join(bin_counts, "id", "left")
        .select(
            category_name((bin_id / bins).cast("int")).alias("label"),
            (bin_id % bins).alias("bin"),
            "n",
            "hits",
        )
        .fillna(0)
    )


def forecast_metrics(
    forecast: DataFrame, by: str, resolution: int = 10_000
) -> DataFrame:
    """Compute log loss, the best constant baseline's log loss and ``p_late`` AUC per group of raw forecast rows.

    ``late_auc`` is the one-vs-rest ROC AUC for late flights. Probabilities are grouped into bins of width
    1 / ``resolution`` and treated as ties within a bin, which avoids a full sort of each group.
    """
    target_probability = F.get(F.array(*PROBABILITIES), "target")
    binned_df = forecast.groupBy(
        by, F.floor(F.col("p_late") * resolution).alias("step")
    ).agg(
        F.count("*").alias("n"),
        F.sum(-F.log(target_probability)).alias("loss"),
        *[
            F.count_if(F.col("target") == index).cast("double").alias(name)
            for index, name in enumerate(CATEGORIES)
        ],
    )
    negatives = F.col("n") - F.col("late")
    flight_count = F.sum("n")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(by).orderBy("step")) - negatives / 2
    )
    class_priors = [F.sum(name) / flight_count for name in CATEGORIES]
    return (
        binned_df.withColumn("outranked", negatives_below)
        .groupBy(by)
        .agg(
            flight_count.alias("flights"),
            (F.sum("loss") / flight_count).alias("log_loss"),
            sum(F.zeroifnull(-prior * F.log(prior)) for prior in class_priors).alias(
                "constant_log_loss"
            ),
            F.try_divide(
                F.sum(F.col("late") * F.col("outranked")),
                F.sum("late") * F.sum(negatives),
            ).alias("late_auc"),
        )
    )


def drift(flights: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each delay feature's monthly mean and standard deviation, standardised with the training scaler."""
    feature_stats = []
    for name in DELAY_COLUMNS:
        index = FEATURES.index(name)
        feature_stats.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count("*").alias("flights"),
                ((F.avg(name) - scaler.means[index]) / scaler.scales[index]).alias(
                    "mean_shift"
                ),
                (F.stddev_pop(name) / scaler.scales[index]).alias("spread_ratio"),
            )
        )
    monthly_df = (
        filter_completed(flights)
        .groupBy("year", "month")
        .agg(F.array(*feature_stats).alias("features"))
    )
    return monthly_df.select("year", "month", F.inline("features"))


def feature_importances(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return each standardised coefficient with its feature's importance (mean absolute coefficient) and rank."""
    importance = dict(zip(FEATURES, np.abs(model.coefficients).mean(axis=0)))
    ranking = sorted(FEATURES, key=lambda name: (-importance[name], name))
    rows = [
        (label, name, coefficient, importance[name], ranking.index(name) + 1)
        for label, coefficients in zip(CATEGORIES, model.coefficients)
        for name, coefficient in zip(FEATURES, coefficients)
    ]
    return create_small_df(
        spark,
        rows,
        "label string, feature string, coefficient double, importance double, importance_rank int",
    )
