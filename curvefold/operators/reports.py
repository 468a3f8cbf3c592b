"""Coverage and sanity reports on station and merged light curves.

Reports take flat points (see ``merge.merged_points``) rather than arrays:
counting points per station or per object is then a partial aggregation
that runs map-side, so no object's points are ever gathered in one task
and no array is built only to be counted. Per-station reports list every
code of the code book, keeping zeros for idle stations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvefold.codebook import PARTNER_STATION, STATION_ORDER, STATION_PREFIXES
from curvefold.functions import night_of_jd, normalise_name, station_prefix
from curvefold.operators.common import with_base
from curvefold.operators.names import alias_lookup

PRIMARY_STATIONS = tuple(STATION_PREFIXES.values())
ALL_STATIONS_SORTED = tuple(sorted(STATION_ORDER))


def station_list(spark: SparkSession, codes: Sequence[str]) -> DataFrame:
    """A one-column ``station`` table of the given codes (a code book)."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in codes])).alias("station"))


def _with_all_stations(spark: SparkSession, counts: DataFrame, codes: Sequence[str],
                       value_cols: Sequence[str]) -> DataFrame:
    base = station_list(spark, codes)
    joined = base.join(counts, on="station", how="left")
    return joined.select(
        "station", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols])


def raw_observations_per_station(station_rows: DataFrame) -> DataFrame:
    """Named detections per primary station before the crossmatch: ``station, n``."""
    spark = station_rows.sparkSession
    counts = station_rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    return _with_all_stations(spark, counts, PRIMARY_STATIONS, ["n"])


def objects_per_station(station_points: DataFrame) -> DataFrame:
    """Crossmatched objects per primary station: ``station, n``."""
    spark = station_points.sparkSession
    pairs = station_points.select("name", F.col("ciauobs").alias("station")).distinct()
    counts = pairs.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    return _with_all_stations(spark, counts, PRIMARY_STATIONS, ["n"])


def unique_objects_across_stations(station_points: DataFrame) -> DataFrame:
    """Distinct objects with a light curve at any primary station: one row ``n``."""
    names = station_points.select("name").distinct()
    return names.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def crossmatch_coverage(partner_keys: DataFrame, station_points: DataFrame) -> DataFrame:
    """Share of partner objects with a counterpart: one row ``total, matched, rate``.

    Both sides are reduced to distinct names and combined by one grouping
    (no join), then summed.
    """
    tagged = (partner_keys.select("name", F.lit(1).alias("_p"), F.lit(0).alias("_m"))
              .unionByName(station_points.select("name", F.lit(0).alias("_p"),
                                                 F.lit(1).alias("_m"))))
    per_name = tagged.groupBy("name").agg(F.max("_p").alias("_p"), F.max("_m").alias("_m"))
    sums = per_name.agg(
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.col("_p") * F.col("_m")), F.lit(0)).cast("bigint").alias("matched"),
    )
    return sums.select("total", "matched",
                       F.try_divide(F.col("matched").cast("double"),
                                    F.col("total").cast("double")).alias("rate"))


def total_observations(points: DataFrame) -> DataFrame:
    """All points of the merged light curves: one row ``n`` (0 when empty)."""
    return points.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def merged_observations_per_station(points: DataFrame) -> DataFrame:
    """Points per station in the merged curves: ``station, n`` for all five codes."""
    spark = points.sparkSession
    counts = points.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    return _with_all_stations(spark, counts, STATION_ORDER, ["n"])


def coverage_report(points: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects and points per station, plus an ``ALL`` row: ``station, objects, points``.

    One grouping by (object, station) of the points and object markers feeds
    both the per-station rows and the overall row.
    """
    spark = points.sparkSession
    per_obj_station = _with_objects(points, objects).groupBy("name", "station").agg(
        F.count_if("_pt").alias("_n"))
    per_station = (per_obj_station.where(F.col("station").isNotNull())
                   .groupBy("station").agg(F.count(F.lit(1)).alias("objects"),
                                           F.sum("_n").alias("points")))
    stations = _with_all_stations(spark, per_station, STATION_ORDER, ["objects", "points"])
    per_name = per_obj_station.groupBy("name").agg(F.sum("_n").alias("_p"))
    totals = per_name.agg(
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("points"),
    ).select(F.lit("ALL").alias("station"), "objects", "points")
    return stations.unionByName(totals)


def _with_objects(points: DataFrame, objects: DataFrame) -> DataFrame:
    """Points plus one marker row (``_pt`` false, nulls elsewhere) per object name.

    ``objects`` lists names that belong to the merged table even without
    points (they may repeat or overlap the points). Aggregating this union
    by name gives every object, zero-point ones included, in one grouping
    instead of a distinct list joined back.
    """
    cols = ["station", "jd_obs", "mag", "fid"]
    real = points.select("name", *cols, F.lit(True).alias("_pt"))
    marks = objects.select("name", *[F.lit(None).cast(points.schema[c].dataType).alias(c)
                                     for c in cols], F.lit(False).alias("_pt"))
    return real.unionByName(marks)


def _stations_per_object(points: DataFrame, objects: DataFrame) -> DataFrame:
    """``name, stations``: sorted distinct non-null codes (empty for no points).

    An object has at most a handful of codes, so the set stays small.
    """
    return _with_objects(points, objects).groupBy("name").agg(
        F.array_sort(F.collect_set("station")).alias("stations"))


def trace_detection_fate(detections: DataFrame, designations: DataFrame, partner: DataFrame,
                         strict_names: bool = True) -> DataFrame:
    """How many detections reach the merged light curves, and where the others are lost.

    Per exposure-id ``prefix`` and ``fate``: ``n_detections``, ``n_designations``
    and the ``share`` of the prefix's detections. A detection's fate is the first
    step that drops it: 'no_designation', 'unresolved', 'unknown_station',
    'not_in_partner', 'no_predictions'; otherwise 'merged'. All detections of a
    designation at a station share their fate, so they are counted first and the
    joins see one row for each.
    """
    used = detections.groupBy(station_prefix("obs").alias("prefix"), "kast").agg(F.count("*").alias("n"))
    names = alias_lookup(designations, strict_names).withColumnRenamed("alias", "kast")
    listed = (partner.groupBy(normalise_name("name").alias("name"))
              .agg(F.max(F.col("RA").isNotNull()).alias("predicted")))
    fate = (F.when(F.col("kast").isNull(), "no_designation").when(F.col("name").isNull(), "unresolved")
            .when(~F.col("prefix").isin(*STATION_PREFIXES), "unknown_station")
            .when(F.col("predicted").isNull(), "not_in_partner").when(~F.col("predicted"), "no_predictions")
            .otherwise("merged"))
    counts = (used.join(names, "kast", "left").join(listed, "name", "left").groupBy("prefix", fate.alias("fate"))
              .agg(F.sum("n").alias("n_detections"), F.count("kast").alias("n_designations")))
    whole = F.sum("n_detections").over(Window.partitionBy("prefix"))
    return counts.withColumn("share", F.col("n_detections") / whole)


def station_multiplicity_histogram(points: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects by number of distinct stations: ``nstations, count``, ascending."""
    per_obj = _stations_per_object(points, objects)
    counts = (per_obj.groupBy(F.array_size("stations").cast("int").alias("nstations"))
              .agg(F.count(F.lit(1)).alias("count")))
    # At most one row per possible station count, so one sorted partition.
    return counts.coalesce(1).sortWithinPartitions("nstations")


def station_pair_overlap(points: DataFrame, objects: DataFrame,
                         codes: Sequence[str] = ALL_STATIONS_SORTED) -> DataFrame:
    """Objects seen by both stations of each pair: ``station_a, station_b, n_objects``.

    One global aggregation with one conditional count per pair (each object
    holds at most five codes), then unpivoted; all pairs appear, zeros kept.
    """
    per_obj = _stations_per_object(points, objects)
    pairs = list(combinations(sorted(codes), 2))
    sums = per_obj.agg(*[
        F.count_if(F.array_contains("stations", a) & F.array_contains("stations", b))
        .alias(f"{a}_{b}") for a, b in pairs])
    stack = ", ".join(f"'{a}', '{b}', `{a}_{b}`" for a, b in pairs)
    return sums.selectExpr(f"stack({len(pairs)}, {stack}) as (station_a, station_b, n_objects)")


def station_points_per_object(points: DataFrame) -> DataFrame:
    """Points per object and station, long form: ``name, station, n_points``."""
    return (points.where(F.col("station").isNotNull())
            .groupBy("name", "station").agg(F.count(F.lit(1)).alias("n_points")))


def object_station_matrix(points: DataFrame, objects: DataFrame,
                          codes: Sequence[str] = STATION_ORDER) -> DataFrame:
    """One row per object with a point count per station and the total.

    Columns ``name, n_<code>...`` for each code, then ``total``.
    """
    counts = _with_objects(points, objects).groupBy("name").agg(
        *[F.count_if(F.col("_pt") & (F.col("station") == F.lit(c))).alias(f"n_{c}")
          for c in codes],
        F.count_if("_pt").alias("total"))
    return counts.select("name", *[F.col(f"n_{c}").cast("bigint") for c in codes],
                         F.col("total").cast("bigint"))


def station_gaps(points: DataFrame, objects: DataFrame,
                 codes: Sequence[str] = ALL_STATIONS_SORTED) -> DataFrame:
    """Objects lacking one or more stations: ``name, missing, n_missing``."""
    per_obj = _stations_per_object(points, objects)
    everything = F.array(*[F.lit(c) for c in sorted(codes)])
    missing = F.array_sort(F.array_except(everything, F.col("stations")))
    return (per_obj.select("name", missing.alias("missing"))
            .where(F.array_size("missing") > 0)
            .select("name", "missing", F.array_size("missing").cast("int").alias("n_missing")))


def top_observed_objects(points: DataFrame, objects: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` objects with most points: ``rank, name, n_points, n_stations``.

    A top-k: each partition keeps its best k, then they are merged, so only
    k rows ever meet in one place; ranks are numbered over those k rows.
    """
    counts = _with_objects(points, objects).groupBy("name").agg(
        F.count_if("_pt").cast("int").alias("n_points"),
        F.array_size(F.collect_set("station")).cast("int").alias("n_stations"))
    top = counts.orderBy(F.col("n_points").desc(), F.col("name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_points").desc(), F.col("name").asc()))
    return top.select(rank.cast("int").alias("rank"), "name", "n_points", "n_stations")


def object_light_curve_summary(points: DataFrame, objects: DataFrame) -> DataFrame:
    """Per object: points, stations, bands, first and last JD, arc and nights."""
    jd = F.col("jd_obs")
    agg = _with_objects(points, objects).groupBy("name").agg(
        F.count_if("_pt").alias("n_points"),
        F.array_size(F.collect_set("station")).alias("n_stations"),
        F.array_size(F.collect_set("fid")).alias("n_bands"),
        F.min(jd).alias("first_jd"),
        F.max(jd).alias("last_jd"),
        F.array_size(F.collect_set(night_of_jd(jd))).alias("n_nights"),
    )
    return agg.select(
        "name",
        F.col("n_points").cast("int"), F.col("n_stations").cast("int"),
        F.col("n_bands").cast("int"), "first_jd", "last_jd",
        (F.col("last_jd") - F.col("first_jd")).alias("arc_days"),
        F.col("n_nights").cast("bigint"),
    )


def observation_cadence(points: DataFrame, objects: DataFrame) -> DataFrame:
    """Per object: distinct nights and the mean and largest gap between them.

    Points are first reduced to distinct (object, night) pairs, so the
    window that measures gaps sees at most one row per night of an object;
    objects without points enter as one row with a null night.
    """
    nights = (_with_objects(points, objects)
              .select("name", night_of_jd("jd_obs").alias("night")).distinct())
    w = Window.partitionBy("name").orderBy("night")
    gaps = nights.withColumn("_gap", (F.col("night") - F.lag("night").over(w)).cast("double"))
    agg = gaps.groupBy("name").agg(
        F.count("night").alias("n_nights"),
        F.min("night").alias("_first"), F.max("night").alias("_last"),
        F.max("_gap").alias("max_gap_days"))
    n = F.col("n_nights").cast("bigint")
    return agg.select(
        "name", n.alias("n_nights"),
        F.when(n >= 2, (F.col("_last") - F.col("_first")).cast("double") / (n - 1))
        .alias("mean_gap_days"),
        F.when(n >= 2, F.col("max_gap_days")).alias("max_gap_days"),
    )


def station_time_span(points: DataFrame) -> DataFrame:
    """Per station: first and last JD, active nights and points."""
    valid = points.where(F.col("station").isNotNull() & F.col("jd_obs").isNotNull())
    return valid.groupBy("station").agg(
        F.min("jd_obs").alias("first_jd"),
        F.max("jd_obs").alias("last_jd"),
        F.count_distinct(night_of_jd("jd_obs")).alias("n_nights"),
        F.count(F.lit(1)).alias("n_points"),
    )


def band_counts_per_station(points: DataFrame) -> DataFrame:
    """Points per (station, band id), null band id as its own group."""
    return points.groupBy("station", F.col("fid").cast("int").alias("fid")).agg(
        F.count(F.lit(1)).alias("n_points"))


def partner_vs_primary_offset(points: DataFrame) -> DataFrame:
    """Per object: median magnitude of partner and of primary points, and their difference.

    Exact medians whose aggregation buffer holds one count per distinct
    magnitude, so it merges partially and stays small for busy objects.
    """
    mag = F.col("mag")
    is_partner = F.col("station") == F.lit(PARTNER_STATION)
    is_primary = F.col("station").isin(*PRIMARY_STATIONS)
    agg = points.where(mag.isNotNull()).groupBy("name").agg(
        F.count_if(is_partner).alias("n_partner"),
        F.count_if(is_primary).alias("n_primary"),
        F.median(F.when(is_partner, mag)).alias("median_partner"),
        F.median(F.when(is_primary, mag)).alias("median_primary"),
    )
    return agg.where((F.col("n_partner") > 0) & (F.col("n_primary") > 0)).select(
        "name", "n_partner", "n_primary", "median_partner", "median_primary",
        (F.col("median_partner") - F.col("median_primary")).alias("diff"))


def light_curve_length_stats(curve_lengths: DataFrame) -> DataFrame:
    """Per station: number of curves and min, max, mean and median length.

    ``curve_lengths`` has one row per light curve: ``station, length``.
    """
    length = F.col("length")
    return curve_lengths.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
        F.avg(length).cast("double").alias("mean_len"),
        F.median(length).cast("double").alias("median_len"),
    )


def ephemeris_coverage(points_with_ephemerides: DataFrame) -> DataFrame:
    """Per primary station: points, points with a predicted position, share,
    and curves with at least one unmatched point."""
    spark = points_with_ephemerides.sparkSession
    per_curve = points_with_ephemerides.groupBy("name", "ciauobs").agg(
        F.count(F.lit(1)).alias("_n"), F.count("RA").alias("_m"))
    per_station = per_curve.groupBy(F.col("ciauobs").alias("station")).agg(
        F.sum("_n").alias("n_points"), F.sum("_m").alias("n_matched"),
        F.count_if(F.col("_m") < F.col("_n")).alias("n_objects_incomplete"))
    full = _with_all_stations(spark, per_station, PRIMARY_STATIONS,
                              ["n_points", "n_matched", "n_objects_incomplete"])
    return full.select(
        "station", "n_points", "n_matched",
        F.try_divide(F.col("n_matched").cast("double"),
                     F.col("n_points").cast("double")).alias("share"),
        "n_objects_incomplete")


# SQL statements of what the reports return (see common.SQL_BASE).

RAW_OBSERVATIONS_PER_STATION_SQL = with_base("""
SELECT c.station, count(r.station) AS n
FROM primary_codes c LEFT JOIN station_rows r ON r.station = c.station GROUP BY c.station
""")

OBJECTS_PER_STATION_SQL = with_base("""
SELECT c.station, count(DISTINCT p.name) AS n
FROM primary_codes c LEFT JOIN station_points p ON p.station = c.station GROUP BY c.station
""")

UNIQUE_OBJECTS_ACROSS_STATIONS_SQL = with_base("""
SELECT count(DISTINCT name) AS n FROM station_points
""")

CROSSMATCH_COVERAGE_SQL = with_base("""
SELECT count(*) AS total,
       count(*) FILTER (WHERE name IN (SELECT name FROM station_points)) AS matched,
       CASE WHEN count(*) > 0 THEN
            count(*) FILTER (WHERE name IN (SELECT name FROM station_points)) / count(*) END
            AS rate
FROM partner_keys
""")

TOTAL_OBSERVATIONS_SQL = with_base("""
SELECT count(*) AS n FROM merged_points
""")

MERGED_OBSERVATIONS_PER_STATION_SQL = with_base("""
SELECT c.station, count(p.station) AS n
FROM station_codes c LEFT JOIN merged_points p ON p.station = c.station GROUP BY c.station
""")

COVERAGE_REPORT_SQL = with_base("""
SELECT c.station, count(DISTINCT p.name) AS objects, count(p.name) AS points
FROM station_codes c LEFT JOIN merged_points p ON p.station = c.station GROUP BY c.station
UNION ALL
SELECT 'ALL', (SELECT count(*) FROM merged_objects), (SELECT count(*) FROM merged_points)
""")

STATION_MULTIPLICITY_HISTOGRAM_SQL = with_base("""
SELECT CAST(coalesce(s.k, 0) AS INTEGER) AS nstations, count(*) AS count
FROM merged_objects o
LEFT JOIN (SELECT name, count(DISTINCT station) AS k FROM merged_points GROUP BY name) s
       ON o.name = s.name
GROUP BY 1 ORDER BY 1
""")

STATION_PAIR_OVERLAP_SQL = with_base("""
SELECT a.station AS station_a, b.station AS station_b,
       (SELECT count(*) FROM merged_objects o
        WHERE EXISTS (SELECT 1 FROM merged_points p WHERE p.name = o.name
                      AND p.station = a.station)
          AND EXISTS (SELECT 1 FROM merged_points p WHERE p.name = o.name
                      AND p.station = b.station)) AS n_objects
FROM station_codes a JOIN station_codes b ON a.station < b.station
""")

STATION_POINTS_PER_OBJECT_SQL = with_base("""
SELECT name, station, count(*) AS n_points FROM merged_points
WHERE station IS NOT NULL GROUP BY name, station
""")

OBJECT_STATION_MATRIX_SQL = with_base("""
SELECT o.name,
       count(p.name) FILTER (WHERE p.station = 'T05') AS "n_T05",
       count(p.name) FILTER (WHERE p.station = 'T08') AS "n_T08",
       count(p.name) FILTER (WHERE p.station = 'W68') AS "n_W68",
       count(p.name) FILTER (WHERE p.station = 'M22') AS "n_M22",
       count(p.name) FILTER (WHERE p.station = 'I41') AS "n_I41",
       count(p.name) AS total
FROM merged_objects o LEFT JOIN merged_points p ON p.name = o.name GROUP BY o.name
""")

STATION_GAPS_SQL = with_base("""
SELECT o.name, list_sort(list(c.station)) AS missing, CAST(count(*) AS INTEGER) AS n_missing
FROM merged_objects o, station_codes c
WHERE NOT EXISTS (SELECT 1 FROM merged_points p WHERE p.name = o.name AND p.station = c.station)
GROUP BY o.name
""")

TOP_OBSERVED_OBJECTS_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY count(p.name) DESC, o.name) AS INTEGER) AS rank,
       o.name, CAST(count(p.name) AS INTEGER) AS n_points,
       CAST(count(DISTINCT p.station) AS INTEGER) AS n_stations
FROM merged_objects o LEFT JOIN merged_points p ON p.name = o.name
GROUP BY o.name ORDER BY rank LIMIT 100
""")

OBJECT_LIGHT_CURVE_SUMMARY_SQL = with_base("""
SELECT o.name, CAST(count(p.name) AS INTEGER) AS n_points,
       CAST(count(DISTINCT p.station) AS INTEGER) AS n_stations,
       CAST(count(DISTINCT p.fid) AS INTEGER) AS n_bands,
       min(p.jd_obs) AS first_jd, max(p.jd_obs) AS last_jd,
       max(p.jd_obs) - min(p.jd_obs) AS arc_days,
       count(DISTINCT CAST(floor(p.jd_obs - 2400000.5) AS BIGINT)) AS n_nights
FROM merged_objects o LEFT JOIN merged_points p ON p.name = o.name GROUP BY o.name
""")

OBSERVATION_CADENCE_SQL = with_base("""
WITH nights AS (
    SELECT DISTINCT name, CAST(floor(jd_obs - 2400000.5) AS BIGINT) AS night
    FROM merged_points WHERE jd_obs IS NOT NULL
), gaps AS (
    SELECT name, night, night - lag(night) OVER (PARTITION BY name ORDER BY night) AS gap
    FROM nights
)
SELECT o.name, count(g.night) AS n_nights,
       CASE WHEN count(g.night) >= 2 THEN (max(g.night) - min(g.night)) / (count(g.night) - 1)
       END AS mean_gap_days,
       CASE WHEN count(g.night) >= 2 THEN CAST(max(g.gap) AS DOUBLE) END AS max_gap_days
FROM merged_objects o LEFT JOIN gaps g ON g.name = o.name GROUP BY o.name
""")

STATION_TIME_SPAN_SQL = with_base("""
SELECT station, min(jd_obs) AS first_jd, max(jd_obs) AS last_jd,
       count(DISTINCT CAST(floor(jd_obs - 2400000.5) AS BIGINT)) AS n_nights,
       count(*) AS n_points
FROM merged_points WHERE station IS NOT NULL AND jd_obs IS NOT NULL GROUP BY station
""")

BAND_COUNTS_PER_STATION_SQL = with_base("""
SELECT station, CAST(fid AS INTEGER) AS fid, count(*) AS n_points
FROM merged_points GROUP BY station, fid
""")

PARTNER_VS_PRIMARY_OFFSET_SQL = with_base("""
SELECT name, n_partner, n_primary, median_partner, median_primary,
       median_partner - median_primary AS diff
FROM (
    SELECT name,
           count(*) FILTER (WHERE station = 'I41') AS n_partner,
           count(*) FILTER (WHERE station IN ('T05', 'T08', 'W68', 'M22')) AS n_primary,
           median(mag) FILTER (WHERE station = 'I41') AS median_partner,
           median(mag) FILTER (WHERE station IN ('T05', 'T08', 'W68', 'M22')) AS median_primary
    FROM merged_points WHERE mag IS NOT NULL GROUP BY name
) WHERE n_partner > 0 AND n_primary > 0
""")

LIGHT_CURVE_LENGTH_STATS_SQL = with_base("""
WITH lengths AS (
    SELECT station, count(*) AS len FROM station_points GROUP BY name, station
    UNION ALL
    SELECT 'I41', len(cjd) FROM partner_prepared
)
SELECT station, count(*) AS n_objects, CAST(min(len) AS INTEGER) AS min_len,
       CAST(max(len) AS INTEGER) AS max_len, avg(len) AS mean_len,
       CAST(median(len) AS DOUBLE) AS median_len
FROM lengths GROUP BY station
""")

EPHEMERIS_COVERAGE_SQL = with_base("""
WITH eph AS (
    SELECT name, station, jd_obs, min("RA") AS ra_e
    FROM ephemerides GROUP BY name, station, jd_obs
), pts AS (
    SELECT p.name, p.station, e.ra_e
    FROM station_points p LEFT JOIN eph e
      ON e.name = p.name AND e.station = p.station AND e.jd_obs = p."MJD_obs" + 2400000.5
), curves AS (
    SELECT name, station, count(*) AS n, count(ra_e) AS m FROM pts GROUP BY name, station
)
SELECT c.station, coalesce(sum(v.n), 0) AS n_points, coalesce(sum(v.m), 0) AS n_matched,
       CASE WHEN coalesce(sum(v.n), 0) > 0 THEN sum(v.m) / sum(v.n) END AS share,
       count(v.name) FILTER (WHERE v.m < v.n) AS n_objects_incomplete
FROM primary_codes c LEFT JOIN curves v ON v.station = c.station GROUP BY c.station
""")

TRACE_DETECTION_FATE_SQL = with_base("""
WITH all_partner AS (
    SELECT replace(name, ' ', '_') AS name, count("RA") AS predicted FROM partner_curves GROUP BY 1
), fates AS (
    SELECT substr(d.obs, 1, 2) AS prefix, d.kast,
           CASE WHEN d.kast IS NULL THEN 'no_designation' WHEN l.name IS NULL THEN 'unresolved'
                WHEN substr(d.obs, 1, 2) NOT IN ('01', '02', '03', '04') THEN 'unknown_station'
                WHEN p.name IS NULL THEN 'not_in_partner' WHEN p.predicted = 0 THEN 'no_predictions'
                ELSE 'merged' END AS fate
    FROM detections d LEFT JOIN lookup l ON d.kast = l.alias LEFT JOIN all_partner p ON l.name = p.name
)
SELECT prefix, fate, count(*) AS n_detections, count(DISTINCT kast) AS n_designations,
       count(*) / sum(count(*)) OVER (PARTITION BY prefix) AS share
FROM fates GROUP BY prefix, fate
""")
