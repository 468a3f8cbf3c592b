"""Fast summaries of large catalogues: distinct objects and heavy designations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.operators.reports import PRIMARY_STATIONS, _with_all_stations


def approx_distinct_objects_per_station(station_rows: DataFrame, log_entries: int = 16) -> DataFrame:
    """Distinct objects per primary station: ``station, n_objects``.

    Each task ships one theta sketch per station, however many objects it saw.
    Counts are exact while a station has fewer objects than the sketch has
    entries (2 to the power ``log_entries``), and within about half a percent
    beyond.
    """
    counts = station_rows.groupBy("station").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("name", log_entries)).alias("n_objects"))
    return _with_all_stations(station_rows.sparkSession, counts, PRIMARY_STATIONS, ["n_objects"])


def approx_heavy_designations(detections: DataFrame, share: float = 0.01) -> DataFrame:
    """Designations holding at least ``share`` of all rows: ``kast, n_rows, n_share``.

    Counts are exact; null designations count neither here nor in the total.
    """
    counts = (detections.where(F.col("kast").isNotNull()).groupBy("kast")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    total = detections.agg(F.count("kast")).first()[0]
    return (counts.where(F.col("n_rows") >= F.lit(share * total))
            .select("kast", "n_rows", (F.col("n_rows") / F.lit(float(total))).alias("n_share")))
