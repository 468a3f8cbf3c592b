"""Light curves made ready for fitting: one series per object, each moment once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvefold.codebook import MERGED_COLUMNS
from curvefold.functions import separation
from curvefold.operators.curves import collect_light_curves, time_slice

# Points of one station within a second of each other are one measurement.
REPEAT_DAYS = 1 / 86400

_FIRST = ("cjd_obs", "csigmapsf", "cmagpsf")
POINT_ORDER = (*_FIRST, *(c for c in MERGED_COLUMNS if c not in _FIRST))


def judge_points(points: DataFrame) -> DataFrame:
    """Light-curve points with the ``reason`` why a fit should not use them, or null.

    In order: 'incomplete' without time, magnitude or band; 'mismatch' if the
    position is off by more than the match tolerance; 'repeat' if the station's
    point before, itself dropped or not, is at most a second older. Points are
    compared per half-year slice, so a busy object is spread over tasks; those
    at the end of a slice are also shown to the next one.
    """
    known = F.col("cjd_obs").isNotNull() & F.col("cmagpsf").isNotNull() & F.col("cfid").isNotNull()
    reason = F.when(~known, "incomplete").when(separation("cdx", "cdy") > F.col("ctol"), "mismatch")
    judged = points.select("name", *MERGED_COLUMNS, reason.alias("reason"))

    own, soon = time_slice(F.col("cjd_obs")), time_slice(F.col("cjd_obs") + 2 * REPEAT_DAYS)
    shown = judged.where("reason is null").select(
        "*", own.alias("_own"), F.explode(F.array_distinct(F.array(own, soon))).alias("_slice"))
    order = Window.partitionBy("name", "ciauobs", "_slice").orderBy(*(F.col(c).asc_nulls_last() for c in POINT_ORDER))
    repeat = F.col("cjd_obs") - F.lag("cjd_obs").over(order) <= F.lit(REPEAT_DAYS)
    compared = shown.withColumn("reason", F.when(repeat, "repeat")).where("_own = _slice").drop("_own", "_slice")
    return judged.where("reason is not null").unionByName(compared)


def write_clean_curves(points: DataFrame, points_path: str, curves_path: str) -> DataFrame:
    """Write judged points and the light curves of those that stay; returns the curves.

    ``points_path`` gets every point, in a folder per ``reason``: the dropped ones
    with name, station (``ciauobs``), time and why, and the others under 'kept'.
    A curve is ordered by time, then station. Objects without a point left have
    none. Both paths must be new.
    """
    spark = points.sparkSession
    (judge_points(points).withColumn("reason", F.coalesce("reason", F.lit("kept")))
     .write.partitionBy("reason").parquet(points_path))
    kept = spark.read.schema(judge_points(points).schema).parquet(points_path).where("reason = 'kept'")
    order = ["cjd_obs", "ciauobs", *(c for c in MERGED_COLUMNS if c not in ("cjd_obs", "ciauobs"))]
    collect_light_curves(kept, ("name",), order).select("name", *MERGED_COLUMNS).write.parquet(curves_path)
    return spark.read.parquet(curves_path)
