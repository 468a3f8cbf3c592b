"""Survey operations: activity per station, night, month and sky cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.codebook import STATION_PREFIXES
from curvefold.functions import decode_station, is_station_prefix, month_of_mjd, night_of_mjd
from curvefold.operators.common import with_base


def _at_stations(detections: DataFrame) -> DataFrame:
    return (detections.where(is_station_prefix("obs", STATION_PREFIXES))
            .withColumn("station", decode_station("obs")))


def nightly_station_counts(detections: DataFrame) -> DataFrame:
    """Per station and night (floor of MJD): detections, exposures, designations.

    All detections at the primary stations count, named or not.
    """
    rows = _at_stations(detections)
    return rows.groupBy("station", night_of_mjd("MJD_obs").alias("night")).agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count_distinct("obs").alias("n_exposures"),
        F.count_distinct("kast").alias("n_designations"),
    )


def monthly_station_activity(station_rows: DataFrame) -> DataFrame:
    """Per station and calendar month: named detections and distinct objects."""
    return station_rows.groupBy("station", month_of_mjd("MJD_obs").alias("month")).agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count_distinct("name").alias("n_objects"),
    )


def first_detection_by_month(named: DataFrame) -> DataFrame:
    """Objects by the calendar month of their first detection (any station)."""
    first = (named.where(F.col("name").isNotNull())
             .groupBy("name").agg(F.min("MJD_obs").alias("first_mjd")))
    return first.groupBy(month_of_mjd("first_mjd").alias("month")).agg(
        F.count(F.lit(1)).alias("n_objects"))


def sky_density_grid(detections: DataFrame, cell_deg: float = 5.0) -> DataFrame:
    """Detections per station and 5x5 degree sky cell, with distinct designations.

    ``dec_cell`` counts from the south pole; dec = +90 joins the last cell.
    """
    rows = _at_stations(detections).where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    last_dec_cell = int(180 / cell_deg) - 1
    ra_cell = F.floor(F.col("ra") / F.lit(cell_deg)).cast("int")
    dec_cell = F.least(F.floor((F.col("dec") + F.lit(90.0)) / F.lit(cell_deg)),
                       F.lit(last_dec_cell)).cast("int")
    return rows.groupBy("station", ra_cell.alias("ra_cell"), dec_cell.alias("dec_cell")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("kast").alias("n_designations"),
    )


# SQL statements of what the activity reports return (see common.SQL_BASE).

_STATION_CASE = ("CASE substr(obs, 1, 2) WHEN '01' THEN 'T05' WHEN '02' THEN 'T08' "
                 "WHEN '03' THEN 'W68' WHEN '04' THEN 'M22' END")

NIGHTLY_STATION_COUNTS_SQL = with_base(f"""
SELECT {_STATION_CASE} AS station, CAST(floor("MJD_obs") AS BIGINT) AS night,
       count(*) AS n_detections, count(DISTINCT obs) AS n_exposures,
       count(DISTINCT kast) AS n_designations
FROM detections WHERE substr(obs, 1, 2) IN ('01', '02', '03', '04') GROUP BY 1, 2
""")

MONTHLY_STATION_ACTIVITY_SQL = with_base("""
SELECT station,
       strftime(DATE '1970-01-01' + CAST(floor("MJD_obs" - 40587) AS INTEGER), '%Y-%m') AS month,
       count(*) AS n_detections, count(DISTINCT name) AS n_objects
FROM station_rows GROUP BY 1, 2
""")

FIRST_DETECTION_BY_MONTH_SQL = with_base("""
SELECT strftime(DATE '1970-01-01' + CAST(floor(first_mjd - 40587) AS INTEGER), '%Y-%m') AS month,
       count(*) AS n_objects
FROM (SELECT name, min("MJD_obs") AS first_mjd FROM named WHERE name IS NOT NULL GROUP BY name)
GROUP BY 1
""")

SKY_DENSITY_GRID_SQL = with_base(f"""
SELECT {_STATION_CASE} AS station, CAST(floor(ra / 5) AS INTEGER) AS ra_cell,
       CAST(least(floor((dec + 90) / 5), 35) AS INTEGER) AS dec_cell,
       count(*) AS n, count(DISTINCT kast) AS n_designations
FROM detections
WHERE ra IS NOT NULL AND dec IS NOT NULL AND substr(obs, 1, 2) IN ('01', '02', '03', '04')
GROUP BY 1, 2, 3
""")
