"""Matching detections to precomputed ephemerides.

Exact attachment (same JD) is part of building light curves, see
``curves.join_point_ephemerides``. Here detections are matched to the
nearest ephemeris in time within a tolerance: a band join on object,
station and a time bucket twice the tolerance wide, with the ephemeris side
replicated into neighbouring buckets, then the best candidate per detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions import mjd_to_jd
from curvefold.operators.common import with_base


def asof_ephemeris_match(station_rows: DataFrame, ephemerides: DataFrame,
                         tolerance_days: float = 0.5) -> DataFrame:
    """The nearest-in-time ephemeris of each named detection's object and station.

    Columns ``name, station, obs, jd, eph_jd, lag_days, ra_eph, dec_eph``;
    the last four are null when no ephemeris lies within ``tolerance_days``.
    Ties go to the earlier ephemeris, then the smaller RA, then DEC (a
    missing coordinate loses a tie).
    Identical ephemeris rows count once. Detections are first collapsed to
    distinct ``(name, station, obs, jd)`` keys with their multiplicity, and
    repeated detections get repeated output rows at the end.
    """
    width = 2.0 * tolerance_days
    dets = station_rows.groupBy("name", "station", "obs", mjd_to_jd("MJD_obs").alias("jd")).agg(
        F.count(F.lit(1)).alias("_copies"))
    dets = dets.withColumn("_bucket", F.floor(F.col("jd") / F.lit(width)).cast("bigint"))
    eph = (ephemerides.select("name", "station", "jd_obs", "RA", "DEC").distinct()
           .withColumn("_b0", F.floor(F.col("jd_obs") / F.lit(width)).cast("bigint")))
    eph = eph.select(
        F.col("name").alias("_ename"), F.col("station").alias("_estation"),
        "jd_obs", "RA", "DEC",
        F.explode(F.array(F.col("_b0") - 1, F.col("_b0"), F.col("_b0") + 1)).alias("_ebucket"))
    cond = ((F.col("name") == F.col("_ename")) & (F.col("station") == F.col("_estation"))
            & (F.col("_bucket") == F.col("_ebucket"))
            & (F.abs(F.col("jd_obs") - F.col("jd")) <= F.lit(tolerance_days)))
    cand = dets.join(eph, cond, "left")
    # Ties: earlier ephemeris, then smaller RA, then smaller DEC; a missing
    # coordinate never wins a tie against a present one.
    rank = F.struct(F.abs(F.col("jd_obs") - F.col("jd")).alias("d"), F.col("jd_obs"),
                    F.col("RA").isNull().alias("_ra_missing"), F.col("RA"),
                    F.col("DEC").isNull().alias("_dec_missing"), F.col("DEC"))
    best = cand.groupBy("name", "station", "obs", "jd").agg(
        F.first("_copies").alias("_copies"),
        F.min_by(F.struct("jd_obs", "RA", "DEC"),
                 F.when(F.col("jd_obs").isNotNull(), rank)).alias("_m"))
    out = best.select(
        "name", "station", "obs", "jd",
        F.col("_m.jd_obs").alias("eph_jd"),
        (F.col("_m.jd_obs") - F.col("jd")).alias("lag_days"),
        F.col("_m.RA").alias("ra_eph"), F.col("_m.DEC").alias("dec_eph"),
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_r"))
    return out.drop("_r")


def attach_ephemerides(curves: DataFrame, ephemerides: DataFrame,
                       on_conflict: str = "first") -> DataFrame:
    """Add the ten ephemeris arrays to existing light curves, aligned by index.

    For curves already stored as arrays: the JDs are exploded with their
    positions, left-joined to the ephemerides on name, station and exact JD,
    regrouped in position order and joined back. Element i is the ephemeris
    row whose JD equals ``cjd_obs[i]``, or null; no point is added or lost.
    When curves are built from detections, prefer joining before grouping
    (``curves.build_station_light_curves`` with ``ephemerides``), which saves
    two shuffles.
    """
    from curvefold.codebook import EPHEMERIS_COLUMNS
    from curvefold.operators.curves import unique_ephemerides

    eph = unique_ephemerides(ephemerides, on_conflict).withColumnRenamed("jd_obs", "_jd")
    points = curves.select("name", "station", F.posexplode("cjd_obs").alias("_pos", "_jd"))
    joined = points.join(eph, on=["name", "station", "_jd"], how="left")
    entry = F.struct(F.col("_pos"), *[F.col(c) for c in EPHEMERIS_COLUMNS])
    regrouped = joined.groupBy("name", "station").agg(
        F.sort_array(F.collect_list(entry)).alias("_e"))
    arrays = regrouped.select(
        F.col("name").alias("_n"), F.col("station").alias("_s"),
        *[F.col("_e")[c].alias(c) for c in EPHEMERIS_COLUMNS])
    base = curves.drop(*[c for c in EPHEMERIS_COLUMNS if c in curves.columns])
    out = base.join(arrays, (F.col("name") == F.col("_n")) & (F.col("station") == F.col("_s")),
                    "left").drop("_n", "_s")
    empty = F.array().cast("array<double>")
    return out.select(*base.columns, *[
        F.when(F.col("cjd_obs").isNull(), F.lit(None).cast("array<double>"))
        .otherwise(F.coalesce(F.col(c), empty)).alias(c) for c in EPHEMERIS_COLUMNS])


# SQL statement of what the as-of match returns (see common.SQL_BASE).

ASOF_EPHEMERIS_MATCH_SQL = with_base(""",
eph AS (SELECT DISTINCT name, station, jd_obs, "RA", "DEC" FROM ephemerides),
dets AS (SELECT name, station, obs, "MJD_obs" + 2400000.5 AS jd,
                row_number() OVER () AS rid FROM station_rows),
cand AS (
    SELECT d.rid, d.name, d.station, d.obs, d.jd, e.jd_obs, e."RA", e."DEC",
           row_number() OVER (PARTITION BY d.rid ORDER BY abs(e.jd_obs - d.jd), e.jd_obs,
                              e."RA" ASC NULLS LAST, e."DEC" ASC NULLS LAST) AS r
    FROM dets d LEFT JOIN eph e
      ON e.name = d.name AND e.station = d.station AND abs(e.jd_obs - d.jd) <= 0.5
)
SELECT name, station, obs, jd, jd_obs AS eph_jd, jd_obs - jd AS lag_days,
       "RA" AS ra_eph, "DEC" AS dec_eph
FROM cand WHERE r = 1
""")


def primary_position_offsets(points_with_ephemerides: DataFrame) -> DataFrame:
    """Offsets from each primary-station detection to its predicted position.

    For crossmatched points that found an ephemeris: ``name, station,
    jd_obs``, ``dx`` and ``dy`` in arcseconds from the observed (ra, dec) to
    the predicted (RA, DEC), as for partner points, and ``sep``. A map-only
    projection of the flat points: it checks the ephemerides against the
    catalogue's own positions without building any array.
    """
    from curvefold.functions import separation, spherical_offset

    matched = points_with_ephemerides.where(F.col("RA").isNotNull() & F.col("DEC").isNotNull())
    off = spherical_offset("cra", "cdec", "RA", "DEC")
    return matched.select("name", "station", F.col("cjd_obs").alias("jd_obs"),
                          off.alias("_o")).select(
        "name", "station", "jd_obs", F.col("_o.dx").alias("dx"), F.col("_o.dy").alias("dy"),
        separation("_o.dx", "_o.dy").alias("sep"))


PRIMARY_POSITION_OFFSETS_SQL = with_base(""",
unique_eph AS (
    SELECT name, station, jd_obs, "RA" AS ra_t, "DEC" AS dec_t
    FROM (SELECT *, row_number() OVER (PARTITION BY name, station, jd_obs ORDER BY
                 "RA" NULLS LAST, "DEC" NULLS LAST) AS nth FROM ephemerides)
    WHERE nth = 1
), pts AS (
    SELECT p.name, p.station, p."MJD_obs" + 2400000.5 AS jd_obs, p.ra, p.dec, e.ra_t, e.dec_t
    FROM station_points p JOIN unique_eph e
      ON e.name = p.name AND e.station = p.station AND e.jd_obs = p."MJD_obs" + 2400000.5
    WHERE e.ra_t IS NOT NULL AND e.dec_t IS NOT NULL
), geo AS (
    SELECT *, cos(d1) * cos(dd) * cos(d0) + sin(d1) * sin(d0) AS x, cos(d1) * sin(dd) AS y,
           sin(d1) * cos(d0) - cos(d1) * cos(dd) * sin(d0) AS z
    FROM (SELECT *, radians(ra_t - ra) AS dd, radians(dec) AS d0, radians(dec_t) AS d1 FROM pts)
), off AS (
    SELECT name, station, jd_obs, degrees(atan2(y, x)) * 3600 AS dx,
           degrees(atan2(z, sqrt(x * x + y * y))) * 3600 AS dy
    FROM geo
)
SELECT name, station, jd_obs, dx, dy, sqrt(dx * dx + dy * dy) AS sep FROM off
""")
