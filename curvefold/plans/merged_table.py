"""The merged light curves as a stored table that is updated in place of rebuilds.

The table keeps one row per object, station and half-year slice, so that no row
grows with the survey. Rows lie in buckets by year and name. An update writes
only the buckets it changes and then a manifest that names the folder of every
bucket; older versions stay readable, since their folders are never touched.
Whole light curves are put together on reading.

Layout under the table's folder:

- ``data/<update>/bucket=<year>_<n>/``: rows written by one update;
- ``versions/version=<v>/``: the manifest of a version, one small file. Its
  ``source`` rows name what that version added, such as drop files, and its
  ``withdrawn`` rows the exposures that it took out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvefold.codebook import CURVE_COLUMNS, EPHEMERIS_COLUMNS, MERGED_COLUMNS, PARTNER_STATION
from curvefold.operators import curves as C
from curvefold.operators import merge as M
from curvefold.operators import names as N
from curvefold.schemas import curve_element_type
from curvefold.session import scratch_path
from curvefold.sources import write_per_station

KEYS = ["name", "station", "slice"]
SLICES = ("name string, station string, slice bigint, n_points bigint, "
          + ", ".join(f"{c} array<{curve_element_type(c).simpleString()}>" for c in MERGED_COLUMNS))
_MANIFEST = "kind string, key string, folder string"


class MergedTable:
    """Versions of the merged light curves under ``root``.

    A year's rows are spread over ``per_year`` buckets, which must stay the same
    for the life of a table. Choose it so that a bucket holds a few GB.
    """

    def __init__(self, spark: SparkSession, root: str, per_year: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.per_year = per_year

    def bucket(self) -> Column:
        """Key of the bucket that holds a row; partner curves count as a year of their own."""
        return F.concat(F.floor(F.col("slice") / 2), F.lit("_"), F.pmod(F.xxhash64("name"), F.lit(self.per_year)))

    def buckets_of(self, rows: DataFrame) -> list[str]:
        return [r[0] for r in rows.select(self.bucket()).distinct().collect()]

    def _manifests(self) -> DataFrame:
        return self.spark.read.schema(f"{_MANIFEST}, version bigint").parquet(f"{self.root}/versions")

    def latest(self) -> int | None:
        """The newest version; none before the first commit."""
        try:
            return self._manifests().agg(F.max("version")).first()[0]
        except AnalysisException:
            return None

    def _folders(self, version: int | None) -> dict[str, str]:
        """The folder of every bucket: a few hundred, however large the table is."""
        if version is None:
            return {}
        rows = self._manifests().where((F.col("version") == version) & (F.col("kind") == "bucket")).collect()
        return {r["key"]: r["folder"] for r in rows}

    def _noted(self, kind: str) -> DataFrame:
        if self.latest() is None:
            return self.spark.createDataFrame([], "key string")
        return self._manifests().where(F.col("kind") == kind).select("key")

    def sources(self) -> DataFrame:
        """``key`` of everything that any version added, such as drop files."""
        return self._noted("source")

    def withdrawn(self) -> DataFrame:
        """``obs`` of every exposure whose detections were taken out."""
        return self._noted("withdrawn").withColumnRenamed("key", "obs")

    def standing(self, detections: DataFrame) -> DataFrame:
        """Detections without those of withdrawn exposures."""
        return detections.join(self.withdrawn(), "obs", "left_anti").select(*detections.columns)

    def slices(self, version: int | None = None, buckets: Iterable[str] | None = None) -> DataFrame:
        """Stored rows of a version (the latest by default), or only of some buckets."""
        folders = self._folders(self.latest() if version is None else version)
        paths = [folders[b] for b in (folders if buckets is None else buckets) if b in folders]
        if not paths:
            return self.spark.createDataFrame([], SLICES)
        return self.spark.read.schema(SLICES).parquet(*paths)

    def curves(self, version: int | None = None) -> DataFrame:
        """One whole light curve per object."""
        return M.merge_light_curves([self.slices(version)])

    def commit(self, rows: DataFrame, replaced: Iterable[str], noted: DataFrame | None = None,
               kind: str = "source") -> int:
        """Store ``rows`` in place of the ``replaced`` buckets as a new version.

        The manifest notes each ``key`` of ``noted``, by default as a source.
        Rows of other buckets must not be among them. Two commits at once can't
        both succeed: the second finds its version taken and fails.
        """
        version, update = self.latest(), f"{self.root}/data/{uuid.uuid4().hex[:12]}"
        (rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(update))
        stored = self.spark.read.schema("name string, bucket string").parquet(update)
        written = [r[0] for r in stored.select("bucket").distinct().collect()]
        gone = set(replaced)
        folders = {b: f for b, f in self._folders(version).items() if b not in gone}
        folders |= {b: f"{update}/bucket={b}" for b in written}
        manifest = self.spark.createDataFrame(
            [("update", None, update), *(("bucket", b, f) for b, f in sorted(folders.items()))], _MANIFEST)
        if noted is not None:
            manifest = manifest.unionByName(noted.select(
                F.lit(kind).alias("kind"), "key", F.lit(None).cast("string").alias("folder")))
        new = 0 if version is None else version + 1
        manifest.coalesce(1).write.parquet(f"{self.root}/versions/version={new}")
        return new


def _rows(slices: DataFrame) -> DataFrame:
    return slices.select(*KEYS, F.array_size("cjd_obs").cast("bigint").alias("n_points"), *MERGED_COLUMNS)


def partner_slices(partner: DataFrame) -> DataFrame:
    """Prepared partner curves as rows of the table; a snapshot's curves are one slice."""
    blocks = M.as_block(C.prepare_partner_curves(partner), MERGED_COLUMNS)
    return _rows(blocks.withColumns({"station": F.lit(PARTNER_STATION), "slice": F.lit(-1).cast("bigint")}))


def primary_slices(points: DataFrame, ephemerides: DataFrame | None) -> DataFrame:
    """Flat points of the primary stations, with their ephemerides, as rows of the table."""
    if ephemerides is None:
        points = points.withColumns({c: F.lit(None).cast("double") for c in EPHEMERIS_COLUMNS})
    else:
        points = C.join_point_ephemerides(points, ephemerides)
    return _rows(C.light_curve_slices(points, ("name", "station"), MERGED_COLUMNS))


def create_merged_table(table: MergedTable, detections: DataFrame, designations: DataFrame, partner: DataFrame,
                        ephemerides: DataFrame | None) -> int:
    """Store the merged light curves of a catalogue and a partner snapshot as version 0."""
    named = C.station_detections(N.resolve_names(detections, designations))
    points = C.curve_points(C.crossmatch_objects(named, partner))
    return table.commit(primary_slices(points, ephemerides).unionByName(partner_slices(partner)), [])


def add_detections(table: MergedTable, new_rows: DataFrame, designations: DataFrame, partner: DataFrame,
                   ephemerides: DataFrame | None) -> int:
    """Fold newly delivered detections into the stored light curves.

    ``new_rows`` carry ``file_name`` and the 22 catalogue columns. Drop files that
    a version has added before are skipped, so repeating an update changes
    nothing. Detections of withdrawn exposures stay out. New points go into the
    slices of their time; only buckets that hold such slices are written. Returns
    the latest version.
    """
    spark, root = table.spark, scratch_path(table.spark, "update")
    fresh = new_rows.join(table.sources().withColumnRenamed("key", "file_name"), "file_name", "left_anti")
    files = fresh.select(F.col("file_name").alias("key")).distinct()
    files.write.parquet(f"{root}/files")
    files = spark.read.parquet(f"{root}/files")
    if files.isEmpty():
        return table.latest()
    named = C.station_detections(N.resolve_names(table.standing(fresh), designations))
    points = C.curve_points(C.crossmatch_objects(named, partner))
    if ephemerides is not None:
        ephemerides = ephemerides.join(points.select("name").distinct(), "name", "left_semi")
    primary_slices(points, ephemerides).write.parquet(f"{root}/slices")
    new = spark.read.parquet(f"{root}/slices")
    touched = table.buckets_of(new)

    old_points, new_points = (F.arrays_zip(*(F.col(f"{side}.{c}").alias(c) for c in MERGED_COLUMNS)) for side in ("o", "n"))
    both = table.slices(buckets=touched).alias("o").join(new.alias("n"), KEYS, "full")
    merged = F.when(F.col("n.n_points").isNull(), old_points).when(F.col("o.n_points").isNull(), new_points).otherwise(
        F.sort_array(F.concat(old_points, new_points)))
    rows = both.select(*KEYS, merged.alias("p")).select(*KEYS, *(F.col("p")[c].alias(c) for c in MERGED_COLUMNS))
    return table.commit(_rows(rows), touched, files)


def _digests(partner_rows: DataFrame) -> DataFrame:
    """Per name a digest of its partner curves; of an object listed twice, of both, in any order."""
    row = F.struct(F.xxhash64(*MERGED_COLUMNS).alias("a"), F.xxhash64(F.lit(1), *reversed(MERGED_COLUMNS)).alias("b"))
    return partner_rows.groupBy("name").agg(F.sort_array(F.collect_list(row)).alias("curves"))


def snapshot_changes(table: MergedTable, partner: DataFrame) -> DataFrame:
    """``name, change`` of objects that a partner snapshot changes in the stored light curves.

    'entered' and 'left' refer to the crossmatch, which takes objects with
    predicted positions; 'changed' objects stay in it with other curves.
    """
    stored = table.slices()
    was = stored.select("name").distinct().join(
        _digests(stored.where(F.col("station") == PARTNER_STATION)).withColumnRenamed("curves", "old"), "name", "left")
    now = C.partner_keys(partner).distinct().join(
        _digests(partner_slices(partner)).withColumnRenamed("curves", "new"), "name", "left")
    both = was.withColumn("had", F.lit(True)).join(now.withColumn("has", F.lit(True)), "name", "full")
    change = (F.when(F.col("had").isNull(), "entered").when(F.col("has").isNull(), "left")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return both.select("name", change.alias("change")).where("change is not null")


def refresh_partner_snapshot(table: MergedTable, partner: DataFrame, detections: DataFrame, designations: DataFrame,
                             ephemerides: DataFrame | None) -> int:
    """Move the stored light curves to another partner snapshot.

    Objects that leave the crossmatch disappear, and objects that enter it bring
    all their ``detections``. Partner curves of changed objects are replaced, and
    everything else stays as it is. The snapshot is compared with what is stored,
    so running this again changes nothing and writes no version. Returns the
    latest version. It equals a table built on the new snapshot.
    """
    spark, root = table.spark, scratch_path(table.spark, "snapshot")
    snapshot_changes(table, partner).write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    entered, left, changed = (changes.where(F.col("change") == c).select("name") for c in ("entered", "left", "changed"))

    named = C.station_detections(N.resolve_names(table.standing(detections), designations))
    points = C.curve_points(named.join(entered, "name", "left_semi"))
    if ephemerides is not None:
        ephemerides = ephemerides.join(entered, "name", "left_semi")
    (primary_slices(points, ephemerides)
     .unionByName(partner_slices(partner).join(entered.unionByName(changed), "name", "left_semi"))
     .write.parquet(f"{root}/added"))
    added = spark.read.schema(SLICES).parquet(f"{root}/added")

    replaced = F.col("station") == PARTNER_STATION
    gone = table.slices().select("name", "station", "slice").join(
        left.withColumn("all", F.lit(True)).unionByName(changed.withColumn("all", F.lit(False))), "name").where(F.col("all") | replaced)
    touched = table.buckets_of(added.select(KEYS).unionByName(gone.select(KEYS)))
    if not touched:
        return table.latest()
    stored = table.slices(buckets=touched).join(left, "name", "left_anti")
    kept = stored.where(~replaced).unionByName(stored.where(replaced).join(changed, "name", "left_anti"))
    return table.commit(kept.unionByName(added), touched)


def refresh_resolver_names(table: MergedTable, old: DataFrame, new: DataFrame, partner: DataFrame,
                           detections: DataFrame, ephemerides: DataFrame | None, changes_path: str) -> int:
    """Move the stored light curves from ``old`` resolver answers to ``new`` ones.

    Aliases with another answer are written to ``changes_path`` (a new folder) with
    their old and new name. The primary curves of all those names are built again
    from ``detections``, so points move between objects, appear or go, and take
    the predicted positions of their new name. Only buckets with slices that
    differ from the stored ones are written; without any, no version is. Returns
    the latest version. It equals a table built with the new answers.
    """
    spark, root = table.spark, scratch_path(table.spark, "names")
    N.changed_answers(old, new).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    affected = changes.select(F.explode(F.array("old_name", "new_name")).alias("name")).where("name is not null").distinct()

    named = C.station_detections(N.resolve_names(table.standing(detections), new)).join(affected, "name", "left_semi")
    if ephemerides is not None:
        ephemerides = ephemerides.join(affected, "name", "left_semi")
    primary_slices(C.curve_points(C.crossmatch_objects(named, partner)), ephemerides).write.parquet(f"{root}/built")
    built = spark.read.schema(SLICES).parquet(f"{root}/built")

    def own(slices: DataFrame) -> DataFrame:
        return slices.where(F.col("station") != PARTNER_STATION).join(affected, "name", "left_semi")

    row = F.struct(*MERGED_COLUMNS)
    pairs = own(table.slices()).select(*KEYS, row.alias("was")).join(built.select(*KEYS, row.alias("now")), KEYS, "full")
    touched = table.buckets_of(pairs.where(~F.col("was").eqNullSafe(F.col("now"))))
    if not touched:
        return table.latest()
    stored = table.slices(buckets=touched)
    partner_rows = F.col("station") == PARTNER_STATION
    kept = stored.where(partner_rows).unionByName(stored.where(~partner_rows).join(affected, "name", "left_anti"))
    return table.commit(kept.unionByName(built.where(table.bucket().isin(touched))), touched)


def withdraw_exposures(table: MergedTable, exposures: DataFrame, detections: DataFrame, designations: DataFrame,
                       removed_path: str) -> int:
    """Take the detections of withdrawn exposures out of the stored light curves.

    ``exposures`` lists their ids as ``obs``; ``detections`` are those the table
    was built from. Stored points carry no exposure id. So each withdrawn
    detection takes out one point of its object, station and slice with the same
    values, and an equal point of another exposure stays. What was taken out is
    written to ``removed_path`` (a new folder) with name, station, time and
    exposure.

    The table remembers the ids: withdrawing them again changes nothing, and
    later updates leave their detections out. Returns the latest version.
    """
    spark, root = table.spark, scratch_path(table.spark, "withdrawal")
    exposures.select("obs").where("obs is not null").distinct().join(table.withdrawn(), "obs", "left_anti").write.parquet(
        f"{root}/exposures")
    listed = spark.read.parquet(f"{root}/exposures")
    named = C.station_detections(N.resolve_names(detections.join(listed, "obs", "left_semi"), designations))
    (named.select("name", "station", "obs", *C.curve_point_fields())
     .withColumn("slice", C.time_slice(F.col("cjd_obs"))).write.parquet(f"{root}/lost"))
    lost = spark.read.parquet(f"{root}/lost")
    touched = table.buckets_of(lost)
    stored, hit = table.slices(buckets=touched), lost.select(KEYS).distinct()

    points = stored.join(hit, KEYS, "left_semi").select(*KEYS, F.inline(F.arrays_zip(*MERGED_COLUMNS)))
    both = points.withColumn("obs", F.lit(None).cast("string")).unionByName(lost, allowMissingColumns=True)
    equal = [*KEYS, *CURVE_COLUMNS]
    held = F.col("obs").isNull()
    alike, side = Window.partitionBy(equal), Window.partitionBy(*equal, held).orderBy("obs", *EPHEMERIS_COLUMNS)
    partners = F.when(held, F.count("obs").over(alike)).otherwise(F.count(F.when(held, 1)).over(alike))
    both.withColumn("removed", F.row_number().over(side) <= partners).write.parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    (judged.where("removed and obs is not null").select("name", "station", F.col("cjd_obs").alias("jd_obs"), "obs")
     .write.parquet(removed_path))

    left = _rows(C.light_curve_slices(judged.where("not removed and obs is null"), ("name", "station"), MERGED_COLUMNS))
    if listed.isEmpty():
        return table.latest()
    return table.commit(stored.join(hit, KEYS, "left_anti").unionByName(left), touched,
                        listed.withColumnRenamed("obs", "key"), "withdrawn")


def grown_objects(table: MergedTable, before: int, after: int) -> DataFrame:
    """Objects whose light curve has more points in one version than in an earlier one.

    ``name, is_new, n_before, n_after, stations_added``. Only names, stations and
    stored counts are read, and they are added up before any shuffle.
    """
    counts = [table.slices(v).where("n_points > 0").groupBy("name", "station").agg(F.sum("n_points").alias("n"))
              .withColumn("after", F.lit(v == after)) for v in (before, after)]
    known = table.slices(before).select("name").distinct().withColumn("had", F.lit(True))
    both = counts[0].unionByName(counts[1]).groupBy("name").agg(
        F.coalesce(F.sum(F.when(~F.col("after"), F.col("n"))), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum(F.when(F.col("after"), F.col("n"))), F.lit(0)).alias("n_after"),
        F.array_sort(F.array_except(F.collect_set(F.when(F.col("after"), F.col("station"))),
                                    F.collect_set(F.when(~F.col("after"), F.col("station"))))).alias("stations_added"))
    return (both.where("n_after > n_before").join(known, "name", "left")
            .select("name", F.col("had").isNull().alias("is_new"), "n_before", "n_after", "stations_added"))


def request_missing_ephemerides(table: MergedTable, out_root: str) -> DataFrame:
    """Write the times that lack a predicted position, as one dataset per station.

    Per ``name`` and ``station``: ``jd_obs``, the distinct times in ascending order
    at which a point has no RA or DEC, and their number ``n_times``. A time that
    the ephemerides have answered is not asked for again, once its points are
    stored with the answer.
    """
    open_points = F.filter(F.arrays_zip("cjd_obs", "RA", "DEC"), lambda p: p["cjd_obs"].isNotNull() & (
        p["RA"].isNull() | p["DEC"].isNull()))
    times = (table.slices().select("name", "station", F.array_distinct(open_points["cjd_obs"]).alias("jd"))
             .where(F.size("jd") > 0).groupBy("name", "station")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("jd")))).alias("jd_obs")))
    write_per_station(times.withColumn("n_times", F.array_size("jd_obs")), out_root)
    return table.spark.read.schema("name string, jd_obs array<double>, n_times int, station string").parquet(
        out_root).select("name", "station", "jd_obs", "n_times")
