"""Input of the spin and shape fits, and the periods in which an object was visible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvefold.operators.common import with_base
from curvefold.operators.curves import CLEAN_POINT_ROWS, time_slice

# Days that light needs for one astronomical unit.
LIGHT_DAYS_PER_AU = 0.0057755

# Arrays of the fit input, in order.
FIT_COLUMNS = ("jd_lc", "mag", "sigma", "fid", "station", "phase", "ra", "dec")
_GEOMETRY = ("r_sun", "r_obs", "phase", "ra", "dec")
_POINT_SCHEMA = ("name string, cjd_obs double, jd_lc double, mag double, sigma double, fid int, station string, "
                 "phase double, ra double, dec double, geometry string")


def _distance(c: str) -> Column:
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def fit_points(points: DataFrame, geometry: DataFrame) -> DataFrame:
    """Clean light-curve points with the brightness they would have at unit distances.

    ``geometry`` gives distances, phase and direction per ``name, station,
    jd_obs``, matched exactly. Rows without two finite, positive distances don't
    count, and of several rows the smallest is taken. ``geometry`` tells in the
    result whether a point 'found' one or is 'missing' it; the latter have null
    ``mag``, ``phase``, ``ra`` and ``dec``. Names, stations and times make up the
    key of the join, so a busy object is spread over tasks.
    """
    usable = geometry.where(_distance("r_sun") & _distance("r_obs"))
    chosen = usable.groupBy("name", F.col("station").alias("ciauobs"), F.col("jd_obs").alias("cjd_obs")).agg(
        F.min(F.struct(*_GEOMETRY)).alias("g"))
    joined = points.select("name", "ciauobs", "cjd_obs", "cjd_lc", "cmagpsf", "csigmapsf", "cfid").join(
        chosen, ["name", "ciauobs", "cjd_obs"], "left")
    return joined.select(
        "name", "cjd_obs",
        F.coalesce("cjd_lc", F.col("cjd_obs") - F.lit(LIGHT_DAYS_PER_AU) * F.col("g.r_obs")).alias("jd_lc"),
        (F.col("cmagpsf") - 5 * F.log10(F.col("g.r_sun") * F.col("g.r_obs"))).alias("mag"),
        F.col("csigmapsf").alias("sigma"), F.col("cfid").alias("fid"), F.col("ciauobs").alias("station"),
        "g.phase", "g.ra", "g.dec", F.when(F.col("g").isNull(), "missing").otherwise("found").alias("geometry"))


def write_fit_input(points: DataFrame, geometry: DataFrame, points_path: str, input_path: str) -> DataFrame:
    """Write the arrays that a fit reads, one row per object; returns them.

    ``points`` are clean light-curve points. ``points_path`` gets them with their
    geometry, those without one in the folder ``geometry=missing`` with name,
    station and time. They are not fitted, and objects with no other points have
    no row. Arrays are ordered by observed time, then station. A curve is sorted
    in half-year slices, which are then put one after another. Both paths must
    be new.
    """
    spark = points.sparkSession
    fit_points(points, geometry).write.partitionBy("geometry").parquet(points_path)
    found = spark.read.schema(_POINT_SCHEMA).parquet(points_path).where("geometry = 'found'")
    point = F.struct("cjd_obs", "station", *(c for c in FIT_COLUMNS if c != "station"))
    slices = found.groupBy("name", time_slice(F.col("cjd_obs")).alias("slice")).agg(
        F.sort_array(F.collect_list(point)).alias("points"))
    curves = slices.groupBy("name").agg(F.flatten(F.sort_array(F.collect_list(F.struct("slice", "points")))["points"]).alias("p"))
    curves.select("name", *(F.col("p")[c].alias(c) for c in FIT_COLUMNS)).write.parquet(input_path)
    return spark.read.parquet(input_path)


def object_apparitions(points: DataFrame, gap_days: float = 90.0) -> DataFrame:
    """Split the points of :func:`fit_points` into separate periods of visibility.

    An apparition ends where the object's next point, of any station, is more
    than ``gap_days`` later. One row per name and ``apparition`` (from 1 on) with
    its first and last time, points, stations, phase angles, and the direction
    at the smallest phase. Points without geometry don't count.

    Points are first summed up in cells of half a gap, which no break can split.
    Only cells, a few per object and year, are then compared in order of time.
    """
    if not gap_days > 0:
        raise ValueError("gap_days must be above 0")
    cells = points.where("geometry = 'found'").groupBy("name", F.floor(F.col("jd_lc") / (gap_days / 2)).alias("cell")).agg(
        F.min("jd_lc").alias("first_jd"), F.max("jd_lc").alias("last_jd"), F.count(F.lit(1)).alias("n_points"),
        F.collect_set("station").alias("stations"), F.min("phase").alias("min_phase"), F.max("phase").alias("max_phase"),
        F.min(F.struct("phase", "jd_lc", "station", "ra", "dec")).alias("best"))
    order = Window.partitionBy("name").orderBy("cell")
    begins = F.coalesce(F.col("first_jd") - F.lag("last_jd").over(order) > F.lit(gap_days), F.lit(True))
    numbered = cells.withColumn("begins", begins.cast("int")).withColumn("apparition", F.sum("begins").over(order).cast("int"))
    return numbered.groupBy("name", "apparition").agg(
        F.min("first_jd").alias("first_jd"), F.max("last_jd").alias("last_jd"), F.sum("n_points").alias("n_points"),
        F.array_size(F.array_distinct(F.flatten(F.collect_list("stations")))).cast("bigint").alias("n_stations"),
        F.min("min_phase").alias("min_phase"), F.max("max_phase").alias("max_phase"), F.min("best").alias("best"),
    ).select("name", "apparition", "first_jd", "last_jd", "n_points", "n_stations", "min_phase", "max_phase", "best.ra", "best.dec")


# Clean points with the first usable geometry of their exact key (DuckDB dialect).
_FIT_POINT_ROWS = CLEAN_POINT_ROWS + f""", geometry AS (
    SELECT * FROM viewing_geometry
    WHERE r_sun > 0 AND r_obs > 0 AND isfinite(r_sun) AND isfinite(r_obs)
    QUALIFY row_number() OVER (PARTITION BY name, station, jd_obs ORDER BY r_sun, r_obs, phase, ra, dec) = 1
), fit_points AS (
    SELECT c.name, c.pos, coalesce(c.cjd_lc, c.cjd_obs - {LIGHT_DAYS_PER_AU} * g.r_obs) AS jd_lc,
           c.cmagpsf - 5 * log10(g.r_sun * g.r_obs) AS mag, c.csigmapsf AS sigma, c.cfid AS fid,
           c.ciauobs AS station, g.phase, g.ra, g.dec
    FROM merged_ordered_clean c
    JOIN geometry g ON c.name = g.name AND c.ciauobs = g.station AND c.cjd_obs = g.jd_obs
)
"""

PREPARE_FIT_INPUT_SQL = with_base(
    _FIT_POINT_ROWS + "SELECT name, " + ", ".join(f"list({c} ORDER BY pos) AS {c}" for c in FIT_COLUMNS)
    + " FROM fit_points GROUP BY name")

OBJECT_APPARITIONS_SQL = with_base(_FIT_POINT_ROWS + """, breaks AS (
    SELECT *, coalesce(jd_lc - lag(jd_lc) OVER (PARTITION BY name ORDER BY jd_lc) > 90, true) AS begins
    FROM fit_points
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY name ORDER BY jd_lc RANGE UNBOUNDED PRECEDING)::INTEGER AS apparition
    FROM breaks
)
SELECT name, apparition, min(jd_lc) AS first_jd, max(jd_lc) AS last_jd, count(*) AS n_points,
       count(DISTINCT station) AS n_stations, min(phase) AS min_phase, max(phase) AS max_phase,
       arg_min(ra, (phase, jd_lc, station)) AS ra, arg_min(dec, (phase, jd_lc, station)) AS dec
FROM numbered GROUP BY name, apparition
""")
