"""Exact delay percentiles per group, without shuffling a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardywing.functions.delays import delay_band
from tardywing.operators.joins import join_null_safe
from tardywing.operators.tally import COPIES_COLUMN, count_by_row
from tardywing.session import checkpoint


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], delay: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's count ``n`` and nearest-rank percentiles ``p<p>``, the delay at rank ceil(p * n / 100).

    Delays are counted per distinct value, then per band. Cumulative counts over a group's bands
    identify the few bands containing the target ranks, and only those bands are sorted.
    """
    delay_counts = checkpoint(
        count_by_row(df.select(*keys, delay.alias("delay")))
    ).withColumn("band", delay_band(F.col("delay")))
    group_window = Window.partitionBy(*keys)
    band_counts = (
        delay_counts.groupBy(*keys, "band")
        .agg(F.sum(COPIES_COLUMN).alias("size"))
        .withColumn("n", F.sum("size").over(group_window))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("band")) - F.col("size")
        )
    )
    target_ranks = {
        percentile: F.expr(f"(n * {percentile:d} + 99) div 100")
        for percentile in percentiles
    }
    has_target_rank = F.exists(
        F.array(*target_ranks.values()),
        lambda rank: (rank - F.col("before")).between(1, F.col("size")),
    )

    band_window = Window.partitionBy(*keys, "band").orderBy("delay")
    ranked = join_null_safe(
        delay_counts, band_counts.where(has_target_rank), [*keys, "band"]
    ).withColumn("through", F.col("before") + F.sum(COPIES_COLUMN).over(band_window))
    return ranked.groupBy(*keys, "n").agg(
        *[
            F.min(F.when(F.col("through") >= rank, F.col("delay"))).alias(
                f"p{percentile}"
            )
            for percentile, rank in target_ranks.items()
        ]
    )
