"""Pearson correlations over pairwise complete rows, in one pass for any number of column pairs."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.functions.numbers import has_value
from tardywing.session import create_small_df


def correlations(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one row per column pair (``first``, ``second``) with ``n`` and ``correlation``.

    ``n`` counts the rows in which neither column is null or NaN. The correlation is null if either
    column is constant over those rows. This is detected by comparing min and max, because a
    floating-point variance may not be exactly zero.
    """
    observations = F.array(
        *[
            F.struct(
                F.lit(index).alias("pair"),
                F.col(first).cast("double").alias("x"),
                F.col(second).cast("double").alias("y"),
            )
            for index, (first, second) in enumerate(column_pairs)
        ]
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
    )
    stats = (
        df.select(F.inline(observations))
        .where(has_value(F.col("x")) & has_value(F.col("y")))
        .groupBy("pair")
        .agg(F.count("*").alias("n"), F.when(both_vary, pearson).alias("r"))
    )

    pair_names = create_small_df(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(column_pairs)],
        "pair int, first string, second string",
    )
    is_perfect = (F.col("first") == F.col("second")) | (F.abs("r") > 1)
    return pair_names.join(stats, "pair", "left").select(
        "first",
        "second",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(is_perfect, F.signum("r")).otherwise(F.col("r")).alias("correlation"),
    )


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the symmetric correlation matrix, with one row and column per ``feature`` in the given order."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    symmetric_pairs = F.array(
        F.struct(F.col("first").alias("feature"), F.col("second").alias("other")),
        F.struct(F.col("second").alias("feature"), F.col("first").alias("other")),
    )
    return (
        upper_triangle.select(F.inline(symmetric_pairs), "correlation")
        .groupBy("feature")
        .agg(
            *[
                F.max(F.when(F.col("other") == name, F.col("correlation"))).alias(name)
                for name in columns
            ]
        )
        .orderBy(F.array_position(F.lit(list(columns)), F.col("feature")))
    )
