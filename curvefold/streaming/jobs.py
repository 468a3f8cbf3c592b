"""Streaming jobs over catalogue drops.

Each job runs a drop stream (see :mod:`curvefold.streaming.drops`) to the
end of the available drops and returns its result table. Static inputs
(the alias lookup, names absent from the catalogue, reference magnitudes)
are written to a fresh snapshot folder each time the stream starts, so
every micro-batch joins a materialised table instead of recomputing its
lineage, and no earlier run's files are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvefold.codebook import CATALOG_COLUMNS, STATION_PREFIXES
from curvefold.functions import decode_station, is_station_prefix
from curvefold.operators.common import null_safe_join, with_base
from curvefold.operators.names import alias_lookup, attach_names, resolve_names
from curvefold.sources.catalog_text import JUDGED_LINES_SQL
from curvefold.streaming import keyed_state as K
from curvefold.streaming.drops import (
    DROP_ORDER,
    DropFolders,
    bad_lines,
    latest_rows,
    read_batches,
    read_nights,
    run_drop_stream,
    write_batch,
    write_nights,
)

# ------------------------------------------------------------- ingest


def stream_ingest_catalog(lines: DataFrame, out_root: str,
                          available_now: bool = True) -> DataFrame:
    """Append each new good detection once; quarantine bad lines.

    Writes ``detections`` (one partition per micro-batch) and ``quarantine``
    under ``out_root``, with the stream checkpoint beside them. Returns the
    detections table: ``file_name, line_no, received_at`` and the 22
    catalogue columns.
    """
    folders = DropFolders(out_root)

    def handle(fresh: DataFrame, batch: DataFrame, batch_id: int, f: DropFolders) -> None:
        write_batch(fresh.drop("_key"), f.path("detections"), batch_id)
        write_batch(bad_lines(batch), f.path("quarantine"), batch_id)

    run_drop_stream(lines, folders, handle, available_now)
    spark = lines.sparkSession
    return spark.read.parquet(folders.path("detections")).select(
        "file_name", "line_no", "received_at", *CATALOG_COLUMNS)


# ------------------------------------------------ station night counts

_MAX_SCHEMA = T.StructType([T.StructField("received_at", T.TimestampType()), T.StructField("max_mjd", T.DoubleType())])
_COUNTED_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("night", T.LongType()),
    T.StructField("kast", T.StringType()), T.StructField("_night", T.LongType())])


def stream_station_night_counts(lines: DataFrame, out_root: str, lateness_days: float = 60.0,
                                available_now: bool = True) -> DataFrame:
    """Running detections and designations per station and night, bounding lateness.

    A line is too late, and not counted, when its MJD_obs is more than
    ``lateness_days`` below the largest MJD_obs of counted lines received
    strictly earlier. Lines below that maximum never raise it, so the
    threshold is the running maximum over all eligible earlier lines. Each batch
    stores the maximum of every arrival time (there are few, one per drop), so
    that a drop split over two batches doesn't judge itself.

    Each batch appends its counted ``(station, night, kast)`` rows, ordered by
    night, and counts the nights it touched anew from all their rows. It
    writes those counts as an upsert log; the result is the newest row per
    ``(station, night)``.
    """
    folders = DropFolders(out_root)

    def handle(fresh: DataFrame, batch: DataFrame, batch_id: int, f: DropFolders) -> None:
        spark = fresh.sparkSession
        rows = (fresh.where(is_station_prefix("obs", STATION_PREFIXES))
                .select("received_at", "MJD_obs", "kast",
                        decode_station("obs").alias("station"),
                        F.floor("MJD_obs").cast("bigint").alias("night")))
        own_max = rows.groupBy("received_at").agg(F.max("MJD_obs").alias("max_mjd"))
        write_batch(own_max, f.path("_max"), batch_id)
        known = read_batches(spark, f.path("_max"), _MAX_SCHEMA, before=batch_id + 1)
        per_time = known.groupBy("received_at").agg(F.max("max_mjd").alias("_m"))
        earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        thresholds = per_time.select("received_at", F.max("_m").over(earlier).alias("_threshold"))
        judged = rows.join(thresholds, on="received_at")
        counted = judged.where(F.col("_threshold").isNull() | F.col("MJD_obs").isNull()
                               | (F.col("MJD_obs") >= F.col("_threshold")
                                  - F.lit(lateness_days)))
        counted = counted.select("station", "night", "kast", F.coalesce("night", F.lit(-1)).alias("_night")).persist()
        write_nights(counted, f.path("counted"), batch_id)
        history = read_nights(spark, f.path("counted"), _COUNTED_SCHEMA, counted, before=batch_id + 1)
        relevant = null_safe_join(history, counted.select("station", "night").distinct(), ["station", "night"], "left_semi")
        nights = relevant.groupBy("station", "night").agg(
            F.count(F.lit(1)).alias("n_detections"),
            F.count_distinct("kast").alias("n_designations"))
        write_batch(nights, f.path("nights"), batch_id)
        counted.unpersist()

    run_drop_stream(lines, folders, handle, available_now)
    spark = lines.sparkSession
    table = spark.read.parquet(folders.path("nights"))
    return latest_rows(table, ["station", "night"]).select(
        "station", "night", F.col("n_detections").cast("bigint"),
        F.col("n_designations").cast("bigint"))


# ------------------------------------------------------- new objects

_ALERT_COLUMNS = ("name", "first_file_name", "first_line_no", "first_received_at", "first_mjd_obs")


def _named_lines(fresh: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stream lines with the canonical name of their designation (null kast dropped)."""
    return attach_names(fresh, lookup)


def stream_new_objects(lines: DataFrame, detections: DataFrame, designations: DataFrame,
                       out_root: str, available_now: bool = True) -> DataFrame:
    """Alert once on each object first seen in the stream and absent from the catalogue.

    ``alerts`` gets an object in the batch where its name first appears. Its
    earliest line and number of lines are kept as keyed state, and every batch
    writes those of the objects it touches. Lines of catalogued objects are
    left out before any state is kept. Returns ``name, first_file_name,
    first_line_no, first_received_at, first_mjd_obs, n_lines``.
    """
    spark = lines.sparkSession
    folders = DropFolders(out_root)
    absent_path = f"{folders.static_snapshot()}/absent_names"
    known = resolve_names(detections, designations).where(F.col("name").isNotNull()).select("name").distinct()
    alias_lookup(designations).join(known, on="name", how="left_anti").write.parquet(absent_path)
    absent = spark.read.parquet(absent_path)
    new = _named_lines(K.first_deliveries(lines, absent), absent)
    objects = new.groupBy("name").transformWithState(K.NewObject(), K.NEW_OBJECT, "Append", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("first_received_at", F.timestamp_micros("first_received_us")).persist()
        write_batch(rows.drop("is_alert", "first_received_us"), folders.path("objects"), batch_id)
        write_batch(rows.where("is_alert").select(*_ALERT_COLUMNS), folders.path("alerts"), batch_id)
        rows.unpersist()

    K.run_keyed_stream(objects, folders.checkpoint, write, available_now)
    return latest_rows(spark.read.parquet(folders.path("objects")), ["name"]).select(*_ALERT_COLUMNS, "n_lines")


# ------------------------------------------------------ object state


def stream_object_state(lines: DataFrame, designations: DataFrame, out_root: str,
                        available_now: bool = True) -> DataFrame:
    """A per-object state table upserted on every drop.

    Per name: detections, first and last MJD_obs, the set of primary stations and
    the latest arrival, kept as keyed state. Every batch writes the new rows of
    the names it touches as its partition of an upsert log. Returns ``name,
    n_detections, first_mjd_obs, last_mjd_obs, n_stations, last_received_at``.
    """
    spark = lines.sparkSession
    folders = DropFolders(out_root)
    lookup_path = f"{folders.static_snapshot()}/lookup"
    alias_lookup(designations).write.parquet(lookup_path)
    named = _named_lines(K.first_deliveries(lines), spark.read.parquet(lookup_path))
    seen = named.where(F.col("name").isNotNull() & is_station_prefix("obs", STATION_PREFIXES)).select(
        "name", "MJD_obs", "received_us", decode_station("obs").alias("station"))
    states = seen.groupBy("name").transformWithState(K.ObjectState(), K.OBJECT_STATE, "Append", "None")
    K.run_keyed_stream(states, folders.checkpoint,
                       lambda batch, batch_id: write_batch(batch, folders.path("state"), batch_id), available_now)
    state = latest_rows(spark.read.parquet(folders.path("state")), ["name"])
    return state.select("name", "n_detections", "first_mjd_obs", "last_mjd_obs",
                        F.array_size("stations").cast("bigint").alias("n_stations"),
                        F.timestamp_micros("last_received_us").alias("last_received_at"))


# -------------------------------------------------- magnitude alerts


def reference_magnitudes(named: DataFrame) -> DataFrame:
    """Per (name, filt): rows with a magnitude and their median magnitude."""
    rows = named.where(F.col("name").isNotNull() & F.col("m").isNotNull())
    return rows.groupBy("name", "filt").agg(F.count(F.lit(1)).alias("ref_n"),
                                            F.median("m").alias("ref_median"))


def stream_magnitude_alerts(lines: DataFrame, detections: DataFrame,
                            designations: DataFrame, out_root: str,
                            threshold: float = 1.0, min_reference: int = 5,
                            available_now: bool = True) -> DataFrame:
    """Alert on new detections far from their object's catalogue median in that band.

    Reference medians come from the named catalogue and are materialised
    once. Alerts are appended per batch. Returns ``file_name, line_no, name,
    filt, m, ref_median, diff``.
    """
    spark = lines.sparkSession
    folders = DropFolders(out_root)
    static = folders.static_snapshot()
    lookup_path, ref_path = f"{static}/lookup", f"{static}/reference"
    alias_lookup(designations).write.parquet(lookup_path)
    (reference_magnitudes(resolve_names(detections, designations))
     .where(F.col("ref_n") >= min_reference)
     .write.parquet(ref_path))

    def handle(fresh: DataFrame, batch: DataFrame, batch_id: int, f: DropFolders) -> None:
        s = fresh.sparkSession
        named = _named_lines(fresh, s.read.parquet(lookup_path)).where(
            F.col("name").isNotNull() & F.col("m").isNotNull())
        joined = null_safe_join(named.select("file_name", "line_no", "name", "filt", "m"),
                                s.read.parquet(ref_path), ["name", "filt"])
        diff = F.col("m") - F.col("ref_median")
        alerts = joined.where(F.abs(diff) > F.lit(threshold)).select(
            "file_name", "line_no", "name", "filt", "m", "ref_median", diff.alias("diff"))
        write_batch(alerts, f.path("alerts"), batch_id)

    run_drop_stream(lines, folders, handle, available_now)
    return spark.read.parquet(folders.path("alerts")).drop("batch_id")


# SQL statements of the final results of the streams (DuckDB dialect).

_FIRST_GOOD_SQL = "WITH " + JUDGED_LINES_SQL + """,
good AS (
    SELECT *, regexp_replace(line, '\\s+\\z', '') AS text FROM parsed_lines WHERE kind = 'good'
), firsts AS (
    SELECT text, arg_min(file_name, (received_at, file_name, line_no)) AS f,
           arg_min(line_no, (received_at, file_name, line_no)) AS l
    FROM good GROUP BY text
), stream_lines AS (
    SELECT g.* FROM good g JOIN firsts x ON g.text = x.text AND g.file_name = x.f
                                        AND g.line_no = x.l
), stream_lookup AS (
    SELECT alias, min(name) AS name FROM designations WHERE name IS NOT NULL GROUP BY alias
), stream_named AS (
    SELECT s.*, k.name FROM stream_lines s LEFT JOIN stream_lookup k ON s.kast = k.alias
    WHERE s.kast IS NOT NULL
)"""

STREAM_INGEST_CATALOG_SQL = _FIRST_GOOD_SQL + """
SELECT file_name, line_no, received_at, """ + ", ".join(f'"{c}"' for c in CATALOG_COLUMNS) + """
FROM stream_lines
"""

STREAM_STATION_NIGHT_COUNTS_SQL = _FIRST_GOOD_SQL + """,
eligible AS (
    SELECT received_at, "MJD_obs", kast,
           CASE substr(obs, 1, 2) WHEN '01' THEN 'T05' WHEN '02' THEN 'T08'
                                  WHEN '03' THEN 'W68' WHEN '04' THEN 'M22' END AS station
    FROM stream_lines WHERE substr(obs, 1, 2) IN ('01', '02', '03', '04')
), per_time AS (
    SELECT received_at, max("MJD_obs") AS m FROM eligible GROUP BY received_at
), thresholds AS (
    SELECT received_at, max(m) OVER (ORDER BY received_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t
    FROM per_time
)
SELECT e.station, CAST(floor(e."MJD_obs") AS BIGINT) AS night, count(*) AS n_detections,
       count(DISTINCT e.kast) AS n_designations
FROM eligible e JOIN thresholds t ON e.received_at = t.received_at
WHERE t.t IS NULL OR e."MJD_obs" IS NULL OR e."MJD_obs" >= t.t - 60
GROUP BY 1, 2
"""

STREAM_NEW_OBJECTS_SQL = with_base("") + ", " + _FIRST_GOOD_SQL[len("WITH "):] + """
SELECT name,
       arg_min(file_name, (received_at, file_name, line_no)) AS first_file_name,
       arg_min(line_no, (received_at, file_name, line_no)) AS first_line_no,
       min(received_at) AS first_received_at,
       arg_min("MJD_obs", (received_at, file_name, line_no)) AS first_mjd_obs,
       count(*) AS n_lines
FROM stream_named
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM named WHERE name IS NOT NULL)
GROUP BY name
"""

STREAM_OBJECT_STATE_SQL = _FIRST_GOOD_SQL + """
SELECT name, count(*) AS n_detections, min("MJD_obs") AS first_mjd_obs,
       max("MJD_obs") AS last_mjd_obs, count(DISTINCT substr(obs, 1, 2)) AS n_stations,
       max(received_at) AS last_received_at
FROM stream_named
WHERE name IS NOT NULL AND substr(obs, 1, 2) IN ('01', '02', '03', '04')
GROUP BY name
"""

STREAM_MAGNITUDE_ALERTS_SQL = with_base("") + ", " + _FIRST_GOOD_SQL[len("WITH "):] + """,
reference AS (
    SELECT name, filt, count(*) AS ref_n, median(m) AS ref_median
    FROM named WHERE name IS NOT NULL AND m IS NOT NULL GROUP BY name, filt
)
SELECT s.file_name, s.line_no, s.name, s.filt, s.m, r.ref_median, s.m - r.ref_median AS diff
FROM stream_named s JOIN reference r ON s.name = r.name AND s.filt IS NOT DISTINCT FROM r.filt
WHERE s.name IS NOT NULL AND s.m IS NOT NULL AND r.ref_n >= 5 AND abs(s.m - r.ref_median) > 1.0
"""
