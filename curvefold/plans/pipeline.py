"""The light-curve pipeline as stages that read and write Parquet.

Each stage takes its inputs and output locations as arguments, writes its
result (refusing to overwrite an existing output) and returns the written
table read back, so the next stage starts from storage rather than from a
long lineage, and a lost executor never forces a recomputation across
stages. :func:`build_merged_light_curves` chains them all.

Stages: ingest catalogue text, attach names, build per-station curves,
attach ephemerides, prepare partner curves, and merge all stations. Updates of
a stored merged table are in :mod:`curvefold.plans.merged_table`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.codebook import CATALOG_COLUMNS, CURVE_COLUMNS, MERGED_COLUMNS, STATION_ORDER
from curvefold.operators import curves as C
from curvefold.operators import merge as M
from curvefold.operators import names as N
from curvefold.operators import quality as Q
from curvefold.operators import reports as R
from curvefold.operators.ephemerides import attach_ephemerides
from curvefold.plans.catalogue import Catalogue
from curvefold.sources import (
    read_station_datasets,
    write_parquet,
    write_per_station,
    write_rebalanced,
)
from curvefold.sources.catalog_text import classify_lines, parse_catalog_lines

LOG = logging.getLogger(__name__)


def ingest_catalog(spark: SparkSession, lines: DataFrame, out_path: str, quarantine_path: str,
                   partitions: int | None = None) -> DataFrame:
    """Parse catalogue lines into typed detections.

    ``lines`` is either the delivered-lines table (``file_name, line_no,
    received_at, line``) or raw text files read by
    ``sources.read_catalog_text`` (``file_name, line``). Good lines go to
    ``out_path`` (the location columns present, then the 22 columns), spread
    evenly over files; unparsable data lines go to ``quarantine_path`` with
    their reason. Both refuse to overwrite.
    """
    where = [c for c in ("file_name", "line_no") if c in lines.columns]
    write_rebalanced(parse_catalog_lines(lines, keep=where), out_path, partitions)
    judged = classify_lines(lines).where(F.col("kind") == "bad")
    write_parquet(judged.select(*where, F.col("n_tokens").cast("int"), "reason", "line"),
                  quarantine_path)
    return spark.read.parquet(out_path)


def resolve_names(spark: SparkSession, detections: DataFrame, designations: DataFrame,
                  out_path: str, strict: bool = True) -> DataFrame:
    """Attach canonical names and write the named detections."""
    write_parquet(N.resolve_names(detections, designations, strict), out_path)
    return spark.read.parquet(out_path)


def build_station_light_curves(spark: SparkSession, named: DataFrame, partner: DataFrame,
                               out_root: str) -> DataFrame:
    """Write per-station light curves of crossmatched objects, partitioned by station.

    Logs the named detections per station before the crossmatch.
    """
    _log_station_counts(named)
    write_per_station(C.build_station_light_curves(named, partner), out_root)
    return spark.read.parquet(out_root)


def _log_station_counts(named: DataFrame) -> None:
    """Log the named detections per primary station (a four-row result)."""
    for row in R.raw_observations_per_station(C.station_detections(named)).collect():
        LOG.warning("%s: %d named observations", row["station"], row["n"])


def attach_ephemerides_stage(spark: SparkSession, curves: DataFrame, ephemerides: DataFrame,
                             out_root: str, on_conflict: str = "first") -> DataFrame:
    """Write station curves with ephemeris arrays, one dataset per station."""
    write_per_station(attach_ephemerides(curves, ephemerides, on_conflict), out_root)
    return spark.read.parquet(out_root)


def build_curves_with_ephemerides(spark: SparkSession, cat: Catalogue, out_root: str) -> DataFrame:
    """Write station curves with ephemerides, joined before any grouping.

    Logs how many ephemeris keys hold more than one different row.
    """
    keys = cat.ephemerides.distinct().groupBy("name", "station", "jd_obs").count()
    LOG.warning("%d ephemeris keys have differing rows", keys.where("count > 1").count())
    write_per_station(cat.station_curves_with_ephemerides, out_root)
    return spark.read.parquet(out_root)


def build_slices_with_ephemerides(spark: SparkSession, cat: Catalogue, out_root: str) -> DataFrame:
    """Write the same light curves in half-year slices, so that no row holds a busy curve."""
    write_per_station(C.light_curve_slices(cat.station_points_with_ephemerides, columns=MERGED_COLUMNS), out_root)
    return spark.read.parquet(out_root)


def prepare_partner_curves(spark: SparkSession, partner: DataFrame, out_path: str) -> DataFrame:
    """Write the cleaned partner curves (station I41) with their offsets."""
    write_parquet(C.prepare_partner_curves(partner), out_path)
    return spark.read.parquet(out_path)


def merge_surveys(spark: SparkSession, station_root: str, partner_path: str,
                  out_path: str) -> DataFrame:
    """Read the station datasets (whole curves or slices) and the partner curves, merge and write them."""
    stations = read_station_datasets(spark, station_root, STATION_ORDER[:-1])
    blocks = list(stations.values()) + [spark.read.parquet(partner_path)]
    write_parquet(M.merge_light_curves(blocks), out_path)
    return spark.read.parquet(out_path)


@dataclass
class PipelineOutputs:
    """Output locations of a full pipeline run, under one root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def named(self) -> str:
        return self.path("named_detections")

    @property
    def station_slices(self) -> str:
        return self.path("station_slices")

    @property
    def partner(self) -> str:
        return self.path("partner_curves")

    @property
    def merged(self) -> str:
        return self.path("merged")


def build_merged_light_curves(spark: SparkSession, detections: DataFrame,
                              designations: DataFrame, partner: DataFrame,
                              ephemerides: DataFrame | None, out_root: str,
                              on_conflict: str = "first") -> DataFrame:
    """Run every stage from typed detections to the merged table.

    Writes named detections, per-station light curves in half-year slices (with
    ephemerides, when given), prepared partner curves and the merged table under
    ``out_root``; an existing output stops the run. Without ephemerides the
    ten ephemeris arrays are nulls of the right length. A busy object's points
    come together in one row only in the merged table.
    """
    out = PipelineOutputs(out_root)
    named = resolve_names(spark, detections, designations, out.named)
    _log_station_counts(named)
    points = C.curve_points(C.crossmatch_objects(C.station_detections(named), partner))
    columns = CURVE_COLUMNS
    if ephemerides is not None:
        points, columns = C.join_point_ephemerides(points, ephemerides, on_conflict), MERGED_COLUMNS
    write_per_station(C.light_curve_slices(points, columns=columns), out.station_slices)
    prepare_partner_curves(spark, partner, out.partner)
    return merge_surveys(spark, out.station_slices, out.partner, out.merged)


def validate_detections(spark: SparkSession, detections: DataFrame, stations: DataFrame,
                        clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid detections to a clean table and the rest, with reasons, to a quarantine."""
    checked = Q.validate_detections(detections, stations)
    write_parquet(checked.where(F.col("valid")).select(*CATALOG_COLUMNS), clean_path)
    write_parquet(checked.where(~F.col("valid")).select(*CATALOG_COLUMNS, "reason"),
                  quarantine_path)
    clean, bad = (spark.read.parquet(p) for p in (clean_path, quarantine_path))
    return (clean.withColumns({"valid": F.lit(True), "reason": F.lit(None).cast("string")})
            .unionByName(bad.withColumn("valid", F.lit(False))).select(checked.columns))


def first_good_deliveries(lines: DataFrame) -> DataFrame:
    """Good lines of delivered drops without redeliveries: the earliest
    delivery (received_at, file_name, line_no) of each text, with
    ``file_name, line_no, received_at`` and the 22 columns."""
    from curvefold.operators.drops import first_deliveries

    firsts = first_deliveries(lines, good_only=True)
    own = (F.col("file_name") == F.col("first_file_name")) & (
        F.col("line_no") == F.col("first_line_no"))
    return firsts.where(own).select("file_name", "line_no", "received_at", *CATALOG_COLUMNS)
