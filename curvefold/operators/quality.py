"""Data-quality checks on the detection catalogue.

Pair searches (near duplicates, simultaneous observations) are band joins:
rows are keyed by object plus a time bucket twice as wide as the tolerance,
one side is replicated into the neighbouring buckets, and the exact
tolerance is applied after the equi-join. Work is then proportional to the
pairs that are actually close in time, never to all pairs of an object, and
the busiest designation is spread over its time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.codebook import CATALOG_COLUMNS
from curvefold.functions import separation, station_prefix
from curvefold.operators.common import null_safe_join, with_base


def known_prefixes(stations: DataFrame) -> DataFrame:
    """Distinct non-null exposure-id prefixes of the station code book."""
    return stations.where(F.col("prefix").isNotNull()).select("prefix").distinct()


def validate_detections(detections: DataFrame, stations: DataFrame) -> DataFrame:
    """Every detection with ``valid`` and the first failing rule as ``reason``.

    Rules in order: kast_null, band, station, time, position, magnitude,
    phase. The code book join is against distinct prefixes, so no row is
    multiplied; adaptive execution broadcasts it after measuring its size.
    """
    prefixes = known_prefixes(stations).select(
        F.col("prefix").alias("_prefix"), F.lit(True).alias("_known"))
    joined = detections.join(prefixes, station_prefix("obs") == F.col("_prefix"), "left")
    c = F.col
    reason = (
        F.when(c("kast").isNull(), F.lit("kast_null"))
        .when(~F.coalesce(c("filt").isin("o", "c"), F.lit(False)), F.lit("band"))
        .when(c("_known").isNull(), F.lit("station"))
        .when(c("MJD_obs").isNull() | c("MJD_lc").isNull() | (c("MJD_lc") > c("MJD_obs")),
              F.lit("time"))
        .when(c("ra").isNull() | c("dec").isNull() | (c("ra") < 0) | (c("ra") >= 360)
              | (c("dec") < -90) | (c("dec") > 90), F.lit("position"))
        .when(c("m").isNull() | (c("dm").isNotNull() & (c("dm") <= 0)), F.lit("magnitude"))
        .when(c("SOE").isNull() | (c("SOE") < 0) | (c("SOE") > 180), F.lit("phase"))
    )
    return joined.select(*CATALOG_COLUMNS, reason.isNull().alias("valid"),
                         reason.alias("reason"))


def unknown_station_detections(detections: DataFrame, stations: DataFrame) -> DataFrame:
    """Exposure-id prefixes absent from the code book: ``prefix, n_rows, n_kast``.

    Detections are first reduced to ``(prefix, kast)`` counts map-side, so the
    anti-join and final count see one row per pair.
    """
    pairs = detections.groupBy(station_prefix("obs").alias("prefix"), "kast").agg(
        F.count(F.lit(1)).alias("_n"))
    unknown = pairs.join(known_prefixes(stations), on="prefix", how="left_anti")
    return unknown.groupBy("prefix").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count("kast").alias("n_kast"))


def duplicate_detections(detections: DataFrame) -> DataFrame:
    """Groups of identical rows occurring twice or more: the 22 columns and ``copies``."""
    return (detections.groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def exposure_object_counts(detections: DataFrame) -> DataFrame:
    """Per exposure: rows, distinct designations and repeated rows.

    Identical rows are collapsed first (with their counts); the second
    grouping by exposure then gets rows, distinct rows and designations
    from the collapsed rows without another pass.
    """
    rows = detections.groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_obs = rows.groupBy("obs").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("kast").alias("n_kast"),
    )
    return per_obs.select("obs", F.col("n_rows").cast("bigint"), "n_kast",
                          (F.col("n_rows") - F.col("_distinct")).cast("bigint")
                          .alias("n_repeated"))


def _row_order_key(prefix: str, first: Sequence[str]) -> Column:
    """A struct that totally orders rows: ``first`` columns, then all others."""
    rest = [c for c in CATALOG_COLUMNS if c not in first]
    return F.struct(*[F.col(f"{prefix}{c}") for c in list(first) + rest])


def _band_pairs(rows: DataFrame, keys: Sequence[str], bucket_days: float) -> DataFrame:
    """Candidate pairs of rows with equal ``keys`` in the same or adjacent time bucket.

    Returns both orientations of every candidate pair with columns prefixed
    ``a_`` and ``b_``; self pairs included. Callers apply the exact tolerance
    and orientation.
    """
    bucket = F.floor(F.col("MJD_obs") / F.lit(bucket_days)).cast("bigint")
    keyed = rows.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    a = keyed.select(*[F.col(c).alias(f"a_{c}") for c in keyed.columns])
    b = keyed.withColumn("_bucket", F.explode(F.array(
        F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)))
    b = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns])
    cond = [a[f"a_{k}"] == b[f"b_{k}"] for k in list(keys) + ["_bucket"]]
    return a.join(b, cond, "inner")


def near_duplicate_detections(detections: DataFrame, tolerance_days: float = 1 / 86400
                              ) -> DataFrame:
    """Pairs of different rows of one designation at one station within a second.

    Identical rows count once. Each unordered pair appears once, oriented so
    that ``(MJD_obs, obs, m)`` of side a sorts first (then all other columns,
    nulls first).
    """
    rows = (detections.where(F.col("kast").isNotNull()).select(*CATALOG_COLUMNS).distinct()
            .withColumn("_prefix", station_prefix("obs")))
    pairs = _band_pairs(rows, ["kast", "_prefix"], 2 * tolerance_days)
    first = ["MJD_obs", "obs", "m"]
    close = F.abs(F.col("a_MJD_obs") - F.col("b_MJD_obs")) <= F.lit(tolerance_days)
    ordered = _row_order_key("a_", first) < _row_order_key("b_", first)
    return pairs.where(close & ordered).select(
        F.col("a_kast").alias("kast"),
        F.col("a_obs").alias("obs_a"), F.col("b_obs").alias("obs_b"),
        F.col("a_MJD_obs").alias("MJD_obs_a"), F.col("b_MJD_obs").alias("MJD_obs_b"),
        F.col("a_m").alias("m_a"), F.col("b_m").alias("m_b"))


def simultaneous_observations(station_rows: DataFrame, tolerance_days: float = 1 / 24
                              ) -> DataFrame:
    """Pairs of detections of one object at two stations within an hour.

    Identical named rows count once. Each pair appears once, with
    ``station_a < station_b``; ``dt_days = MJD_obs_b - MJD_obs_a``.
    """
    rows = station_rows.select(*CATALOG_COLUMNS, "name", "station").distinct()
    pairs = _band_pairs(rows, ["name"], 2 * tolerance_days)
    close = F.abs(F.col("a_MJD_obs") - F.col("b_MJD_obs")) <= F.lit(tolerance_days)
    ordered = F.col("a_station") < F.col("b_station")
    return pairs.where(close & ordered).select(
        F.col("a_name").alias("name"),
        F.col("a_station").alias("station_a"), F.col("a_obs").alias("obs_a"),
        F.col("a_MJD_obs").alias("MJD_obs_a"), F.col("a_m").alias("m_a"),
        F.col("b_station").alias("station_b"), F.col("b_obs").alias("obs_b"),
        F.col("b_MJD_obs").alias("MJD_obs_b"), F.col("b_m").alias("m_b"),
        (F.col("b_MJD_obs") - F.col("a_MJD_obs")).alias("dt_days"))


def position_offset_outliers(named: DataFrame) -> DataFrame:
    """Named detections whose position residual exceeds their match tolerance."""
    rows = named.where(F.col("name").isNotNull() & F.col("dx").isNotNull()
                       & F.col("dy").isNotNull() & F.col("tol").isNotNull())
    sep = separation("dx", "dy")
    return rows.where(sep > F.col("tol")).select(
        "name", "obs", "MJD_obs", "dx", "dy", "tol", sep.alias("sep"))


def photometric_outliers(station_rows: DataFrame, min_rows: int = 5,
                         n_mad: float = 5.0) -> DataFrame:
    """Detections far from their object's median magnitude at that station and band.

    A row is an outlier when ``|m - median| > n_mad * 1.4826 * MAD`` in a
    group of at least ``min_rows`` rows with MAD > 0. Medians are exact,
    grouped aggregates (partial buffers hold one count per distinct value),
    joined back to the rows; no group is ever gathered into one window.
    """
    keys = ["name", "station", "filt"]
    rows = station_rows.where(F.col("m").isNotNull()).select(*keys, "obs", "MJD_obs", "m")
    med = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                  F.median("m").alias("median_m"))
    med = med.where(F.col("_n") >= min_rows).drop("_n")
    with_med = null_safe_join(rows, med, keys)
    with_dev = with_med.withColumn("_dev", F.abs(F.col("m") - F.col("median_m")))
    mad = with_dev.groupBy(*keys).agg(F.median("_dev").alias("mad"))
    flagged = null_safe_join(with_dev, mad, keys)
    return flagged.where((F.col("mad") > 0)
                         & (F.col("_dev") > F.lit(n_mad * 1.4826) * F.col("mad"))).select(
        *keys, "obs", "MJD_obs", "m", "median_m", "mad")


def astrometric_residual_stats(station_rows: DataFrame) -> DataFrame:
    """Position residuals per station and band, with the share outside tolerance."""
    rows = station_rows.where(F.col("dx").isNotNull() & F.col("dy").isNotNull())
    sep = separation("dx", "dy")
    sq = F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")
    agg = rows.groupBy("station", "filt").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("dx").alias("mean_dx"), F.avg("dy").alias("mean_dy"),
        F.sqrt(F.avg(sq)).alias("rms"),
        F.count_if(F.col("tol").isNotNull() & (sep > F.col("tol"))).alias("n_outside"),
    )
    return agg.withColumn("share_outside", F.col("n_outside") / F.col("n"))


# SQL statements of what the quality checks return (see common.SQL_BASE).

_CATALOG_SQL_COLUMNS = ('"MJD_obs", "MJD_lc", "H", dm, filt, m, "V", "m1AU", delta, "R", "SOE", '
                        'phi0, phi1, x, y, obs, kast, ra, dec, dx, dy, tol')

VALIDATE_DETECTIONS_SQL = with_base(f"""
SELECT {_CATALOG_SQL_COLUMNS}, reason IS NULL AS valid, reason
FROM (
    SELECT d.*, CASE
        WHEN kast IS NULL THEN 'kast_null'
        WHEN filt IS NULL OR filt NOT IN ('o', 'c') THEN 'band'
        WHEN substr(obs, 1, 2) NOT IN (SELECT prefix FROM stations WHERE prefix IS NOT NULL)
             THEN 'station'
        WHEN "MJD_obs" IS NULL OR "MJD_lc" IS NULL OR "MJD_lc" > "MJD_obs" THEN 'time'
        WHEN ra IS NULL OR dec IS NULL OR ra < 0 OR ra >= 360 OR dec < -90 OR dec > 90
             THEN 'position'
        WHEN m IS NULL OR (dm IS NOT NULL AND dm <= 0) THEN 'magnitude'
        WHEN "SOE" IS NULL OR "SOE" < 0 OR "SOE" > 180 THEN 'phase'
    END AS reason
    FROM detections d
)
""")

UNKNOWN_STATION_DETECTIONS_SQL = with_base("""
SELECT substr(obs, 1, 2) AS prefix, count(*) AS n_rows, count(DISTINCT kast) AS n_kast
FROM detections
WHERE substr(obs, 1, 2) NOT IN (SELECT prefix FROM stations WHERE prefix IS NOT NULL)
GROUP BY 1
""")

DUPLICATE_DETECTIONS_SQL = with_base(f"""
SELECT {_CATALOG_SQL_COLUMNS}, count(*) AS copies
FROM detections GROUP BY ALL HAVING count(*) > 1
""")

EXPOSURE_OBJECT_COUNTS_SQL = with_base(f"""
SELECT obs, sum(c) AS n_rows, count(DISTINCT kast) AS n_kast, sum(c) - count(*) AS n_repeated
FROM (SELECT {_CATALOG_SQL_COLUMNS}, count(*) AS c FROM detections GROUP BY ALL)
GROUP BY obs
""")

NEAR_DUPLICATE_DETECTIONS_SQL = with_base(f"""
WITH rows AS (SELECT DISTINCT {_CATALOG_SQL_COLUMNS} FROM detections WHERE kast IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY "MJD_obs" NULLS FIRST, obs NULLS FIRST,
        m NULLS FIRST, "MJD_lc" NULLS FIRST, "H" NULLS FIRST, dm NULLS FIRST,
        filt NULLS FIRST, "V" NULLS FIRST, "m1AU" NULLS FIRST, delta NULLS FIRST,
        "R" NULLS FIRST, "SOE" NULLS FIRST, phi0 NULLS FIRST, phi1 NULLS FIRST,
        x NULLS FIRST, y NULLS FIRST, kast NULLS FIRST, ra NULLS FIRST, dec NULLS FIRST,
        dx NULLS FIRST, dy NULLS FIRST, tol NULLS FIRST) AS rid
    FROM rows
)
SELECT a.kast, a.obs AS obs_a, b.obs AS obs_b, a."MJD_obs" AS "MJD_obs_a",
       b."MJD_obs" AS "MJD_obs_b", a.m AS m_a, b.m AS m_b
FROM ranked a JOIN ranked b
  ON a.kast = b.kast AND substr(a.obs, 1, 2) = substr(b.obs, 1, 2)
 AND abs(a."MJD_obs" - b."MJD_obs") <= 1.0 / 86400 AND a.rid < b.rid
""")

SIMULTANEOUS_OBSERVATIONS_SQL = with_base(f"""
WITH rows AS (SELECT DISTINCT {_CATALOG_SQL_COLUMNS}, name, station FROM station_rows)
SELECT a.name, a.station AS station_a, a.obs AS obs_a, a."MJD_obs" AS "MJD_obs_a", a.m AS m_a,
       b.station AS station_b, b.obs AS obs_b, b."MJD_obs" AS "MJD_obs_b", b.m AS m_b,
       b."MJD_obs" - a."MJD_obs" AS dt_days
FROM rows a JOIN rows b
  ON a.name = b.name AND a.station < b.station
 AND abs(a."MJD_obs" - b."MJD_obs") <= 1.0 / 24
""")

POSITION_OFFSET_OUTLIERS_SQL = with_base("""
SELECT name, obs, "MJD_obs", dx, dy, tol, sqrt(dx * dx + dy * dy) AS sep
FROM named
WHERE name IS NOT NULL AND dx IS NOT NULL AND dy IS NOT NULL AND tol IS NOT NULL
  AND sqrt(dx * dx + dy * dy) > tol
""")

PHOTOMETRIC_OUTLIERS_SQL = with_base("""
WITH rows AS (SELECT * FROM station_rows WHERE m IS NOT NULL),
med AS (
    SELECT name, station, filt, median(m) AS median_m FROM rows
    GROUP BY ALL HAVING count(*) >= 5
), dev AS (
    SELECT r.*, d.median_m, abs(r.m - d.median_m) AS ad
    FROM rows r JOIN med d
      ON r.name = d.name AND r.station = d.station AND r.filt IS NOT DISTINCT FROM d.filt
), mad AS (
    SELECT name, station, filt, median(ad) AS mad FROM dev GROUP BY ALL
)
SELECT v.name, v.station, v.filt, v.obs, v."MJD_obs", v.m, v.median_m, a.mad
FROM dev v JOIN mad a
  ON v.name = a.name AND v.station = a.station AND v.filt IS NOT DISTINCT FROM a.filt
WHERE a.mad > 0 AND v.ad > 5 * 1.4826 * a.mad
""")

ASTROMETRIC_RESIDUAL_STATS_SQL = with_base("""
SELECT station, filt, count(*) AS n, avg(dx) AS mean_dx, avg(dy) AS mean_dy,
       sqrt(avg(dx * dx + dy * dy)) AS rms,
       count(*) FILTER (WHERE tol IS NOT NULL AND sqrt(dx * dx + dy * dy) > tol) AS n_outside,
       count(*) FILTER (WHERE tol IS NOT NULL AND sqrt(dx * dx + dy * dy) > tol) / count(*)
           AS share_outside
FROM station_rows WHERE dx IS NOT NULL AND dy IS NOT NULL GROUP BY station, filt
""")
