"""Distribution summaries and equal-width histograms as distributed aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = [0.25, 0.5, 0.75]


def summary(df: DataFrame, value: str | Column, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row: count, mean, sample std, min, q25, q50, q75, max of the non-null values.

    Quartiles interpolate linearly between closest ranks (1, 2, 3, 10 give
    1.75, 2.5, 4.75). With approx=True they come from Spark's
    Greenwald-Khanna sketch instead, whose rank error is 1/accuracy and whose
    memory stays bounded however many distinct values there are.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast(T.DoubleType())
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    if approx:
        q = F.percentile_approx("v", QUARTILES, accuracy)
    else:
        q = F.percentile("v", F.array(*[F.lit(p) for p in QUARTILES]))
    out = vals.agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        q.alias("_q"),
        F.max("v").alias("max"),
    )
    return out.select(
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
    )


def histogram(df: DataFrame, value: str | Column, bins: int) -> DataFrame:
    """Equal-width histogram of the non-null values: bin, lo, hi, n.

    Bin i covers [lo, hi); the last bin also holds the maximum. When all
    values are equal the range is widened by 0.5 on each side. Empty bins
    are listed with n = 0; no values gives no rows. Only the one-row range
    and the `bins` bin rows are broadcast, so the value side never moves
    except through the final partial aggregation.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast(T.DoubleType())
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("vmin"), F.max("v").alias("vmax")).filter(F.col("vmin").isNotNull())
    rng = rng.select(
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo0"),
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi0"),
    ).select("lo0", ((F.col("hi0") - F.col("lo0")) / F.lit(bins)).alias("width"))
    counts = (
        vals.crossJoin(F.broadcast(rng))
        .select(
            F.least(F.floor((F.col("v") - F.col("lo0")) / F.col("width")) + 1, F.lit(bins)).cast("int").alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("lo0") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
            (F.col("lo0") + F.col("bin") * F.col("width")).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )
