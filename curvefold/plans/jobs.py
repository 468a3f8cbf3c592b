"""Ready-to-run jobs: each takes a session and a folder of input tables.

Every job reads the whole tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table) and returns a lazy DataFrame; the caller
decides whether to show, collect or write it. Jobs that must also write
stage outputs take their output folders as arguments in
:mod:`curvefold.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curvefold.codebook import CURVE_COLUMNS, MERGED_COLUMNS
from curvefold.operators import curves as C
from curvefold.operators import merge as M
from curvefold.operators import names as N
from curvefold.operators import reports as R
from curvefold.plans import merged_table as T
from curvefold.plans import pipeline as P
from curvefold.plans.catalogue import Catalogue
from curvefold.session import scratch_path

# ------------------------------------------------------------ names


def resolve_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the detections with their canonical object name."""
    cat = Catalogue(spark, tables_dir)
    return P.resolve_names(spark, cat.detections, cat.designations, scratch_path(spark, "named"), cat.strict_names)


def distinct_designations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each designation the catalogue uses, with its row count."""
    return N.distinct_designations(Catalogue(spark, tables_dir).detections)


def name_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of detections whose designation resolves to a name."""
    cat = Catalogue(spark, tables_dir)
    return N.name_resolution_rate(cat.detections, cat.designations, cat.strict_names)


def unresolved_designations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designations in use that resolve to no name, with their row counts."""
    cat = Catalogue(spark, tables_dir)
    return N.unresolved_designations(cat.detections, cat.designations)


def alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases the resolver maps to more than one name."""
    return N.alias_conflicts(Catalogue(spark, tables_dir).designations)


def designations_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: aliases pointing to it, designations and rows in use."""
    cat = Catalogue(spark, tables_dir)
    return N.designations_per_object(cat.named, cat.designations)


def alias_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected sets of identifiers through alias-to-name links."""
    return N.alias_graph_components(Catalogue(spark, tables_dir).designations)


# ----------------------------------------------------------- curves


def build_station_light_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write per-(name, station) light curves of crossmatched objects by station."""
    cat = Catalogue(spark, tables_dir)
    stored = P.build_station_light_curves(spark, cat.named, cat.partner, scratch_path(spark, "curves"))
    return stored.select("name", "station", *CURVE_COLUMNS)


def attach_ephemerides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write station light curves with the ten predicted-geometry arrays by station."""
    stored = P.build_curves_with_ephemerides(spark, Catalogue(spark, tables_dir),
                                             scratch_path(spark, "curves"))
    return stored.select("name", "station", *MERGED_COLUMNS)


def prepare_partner_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the partner curves cleaned, renamed and given offsets, as station I41."""
    return P.prepare_partner_curves(spark, Catalogue(spark, tables_dir).partner,
                                    scratch_path(spark, "partner"))


def merge_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one merged light curve per object from five stored station datasets."""
    cat, root = Catalogue(spark, tables_dir), scratch_path(spark, "merge")
    P.build_slices_with_ephemerides(spark, cat, f"{root}/stations")
    P.prepare_partner_curves(spark, cat.partner, f"{root}/partner")
    return P.merge_surveys(spark, f"{root}/stations", f"{root}/partner", f"{root}/merged")


def flatten_merged_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged light curves as one flat row per point (no arrays are built)."""
    cat = Catalogue(spark, tables_dir)
    return M.flatten_merged_points(cat.station_points_with_ephemerides, cat.prepared_partner)


def partner_position_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared partner point with its offset to the predicted position."""
    from pyspark.sql import functions as F

    from curvefold.functions import separation

    pts = C.partner_points(Catalogue(spark, tables_dir).prepared_partner)
    return pts.select("name", F.col("pos").cast("int").alias("pos"),
                      F.col("cjd_obs").alias("jd_obs"), "cdx", "cdy",
                      separation("cdx", "cdy").alias("sep"))


def misaligned_partner_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner objects whose observed and predicted arrays differ in length."""
    return C.misaligned_partner_curves(Catalogue(spark, tables_dir).partner)


def partner_without_ephemerides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner objects without predicted positions."""
    return C.partner_without_ephemerides(Catalogue(spark, tables_dir).partner)


def sample_whole_objects(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """All named detections of the n smallest names."""
    return C.sample_whole_objects(Catalogue(spark, tables_dir).named, n)


# ---------------------------------------------------------- reports


def raw_observations_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named detections per primary station, before the crossmatch."""
    return R.raw_observations_per_station(Catalogue(spark, tables_dir).station_rows)


def objects_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossmatched objects per primary station."""
    return R.objects_per_station(Catalogue(spark, tables_dir).station_points)


def unique_objects_across_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct objects with a light curve at any primary station."""
    return R.unique_objects_across_stations(Catalogue(spark, tables_dir).station_points)


def crossmatch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of partner objects with a primary-station counterpart."""
    cat = Catalogue(spark, tables_dir)
    return R.crossmatch_coverage(cat.partner_keys, cat.station_points)


def total_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All points of the merged light curves."""
    return R.total_observations(Catalogue(spark, tables_dir).merged_points)


def merged_observations_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per station in the merged light curves."""
    return R.merged_observations_per_station(Catalogue(spark, tables_dir).merged_points)


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and points per station and overall."""
    cat = Catalogue(spark, tables_dir)
    return R.coverage_report(cat.merged_points, cat.merged_objects)


def station_multiplicity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged objects by number of distinct stations that saw them."""
    cat = Catalogue(spark, tables_dir)
    return R.station_multiplicity_histogram(cat.merged_points, cat.merged_objects)


def station_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged objects seen by both stations of each pair."""
    cat = Catalogue(spark, tables_dir)
    return R.station_pair_overlap(cat.merged_points, cat.merged_objects)


def station_points_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per object and station, long form."""
    return R.station_points_per_object(Catalogue(spark, tables_dir).merged_points)


def object_station_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object with a point count per station."""
    cat = Catalogue(spark, tables_dir)
    return R.object_station_matrix(cat.merged_points, cat.merged_objects)


def station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged objects missing one or more stations."""
    cat = Catalogue(spark, tables_dir)
    return R.station_gaps(cat.merged_points, cat.merged_objects)


def top_observed_objects(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k objects with most points."""
    cat = Catalogue(spark, tables_dir)
    return R.top_observed_objects(cat.merged_points, cat.merged_objects, k)


def object_light_curve_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged object: points, stations, bands, time span and nights."""
    cat = Catalogue(spark, tables_dir)
    return R.object_light_curve_summary(cat.merged_points, cat.merged_objects)


def observation_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged object: distinct nights and gaps between them."""
    cat = Catalogue(spark, tables_dir)
    return R.observation_cadence(cat.merged_points, cat.merged_objects)


def station_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: first and last observation, nights and points."""
    return R.station_time_span(Catalogue(spark, tables_dir).merged_points)


def band_counts_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged points per station and band id."""
    return R.band_counts_per_station(Catalogue(spark, tables_dir).merged_points)


def partner_vs_primary_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: partner minus primary median magnitude."""
    return R.partner_vs_primary_offset(Catalogue(spark, tables_dir).merged_points)


def light_curve_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: light-curve length statistics."""
    return R.light_curve_length_stats(Catalogue(spark, tables_dir).curve_lengths)


def ephemeris_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per primary station: share of points with a predicted position."""
    return R.ephemeris_coverage(Catalogue(spark, tables_dir).station_points_with_ephemerides)


# ---------------------------------------------------------- quality


def validate_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection with its validity and first failing rule."""
    from curvefold.operators import quality as Q

    cat = Catalogue(spark, tables_dir)
    return Q.validate_detections(cat.detections, cat.stations)


def unknown_station_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections whose exposure prefix is not in the station code book."""
    from curvefold.operators import quality as Q

    cat = Catalogue(spark, tables_dir)
    return Q.unknown_station_detections(cat.detections, cat.stations)


def duplicate_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rows occurring more than once."""
    from curvefold.operators import quality as Q

    return Q.duplicate_detections(Catalogue(spark, tables_dir).detections)


def exposure_object_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exposure: rows, designations and repeated rows."""
    from curvefold.operators import quality as Q

    return Q.exposure_object_counts(Catalogue(spark, tables_dir).detections)


def near_duplicate_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of detections of one designation and station within a second."""
    from curvefold.operators import quality as Q

    return Q.near_duplicate_detections(Catalogue(spark, tables_dir).detections)


def simultaneous_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of detections of one object at two stations within an hour."""
    from curvefold.operators import quality as Q

    return Q.simultaneous_observations(Catalogue(spark, tables_dir).station_rows)


def position_offset_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named detections whose residual exceeds their tolerance."""
    from curvefold.operators import quality as Q

    return Q.position_offset_outliers(Catalogue(spark, tables_dir).named)


def photometric_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections far from their object's median magnitude."""
    from curvefold.operators import quality as Q

    return Q.photometric_outliers(Catalogue(spark, tables_dir).station_rows)


def astrometric_residual_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position residual statistics per station and band."""
    from curvefold.operators import quality as Q

    return Q.astrometric_residual_stats(Catalogue(spark, tables_dir).station_rows)


# --------------------------------------------------------- activity


def nightly_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections, exposures and designations per station and night."""
    from curvefold.operators import activity as A

    return A.nightly_station_counts(Catalogue(spark, tables_dir).detections)


def monthly_station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named detections and objects per station and month."""
    from curvefold.operators import activity as A

    return A.monthly_station_activity(Catalogue(spark, tables_dir).station_rows)


def first_detection_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects by the month of their first detection."""
    from curvefold.operators import activity as A

    return A.first_detection_by_month(Catalogue(spark, tables_dir).named)


def sky_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per station on a 5 by 5 degree sky grid."""
    from curvefold.operators import activity as A

    return A.sky_density_grid(Catalogue(spark, tables_dir).detections)


# -------------------------------------------------------- photometry


def per_band_magnitude_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude statistics per object, station and band."""
    from curvefold.operators import photometry as Ph

    return Ph.per_band_magnitude_stats(Catalogue(spark, tables_dir).station_rows)


def phase_curve_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduced magnitudes binned by phase angle per object and band."""
    from curvefold.operators import photometry as Ph

    return Ph.phase_curve_bins(Catalogue(spark, tables_dir).named)


def sigma_clipped_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust mean magnitudes after iterative three-sigma clipping."""
    from curvefold.operators import photometry as Ph

    return Ph.sigma_clipped_magnitudes(Catalogue(spark, tables_dir).station_rows)


def hg_phase_curve_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H and G of the two-parameter phase curve per object and band."""
    from curvefold.operators import photometry as Ph

    return Ph.hg_phase_curve_fit(Catalogue(spark, tables_dir).named)


def station_zero_point_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photometric zero-point offset of each station per band."""
    from curvefold.operators import photometry as Ph

    return Ph.station_zero_point_offsets(Catalogue(spark, tables_dir).station_rows)


def _reduced_merged_points(cat: Catalogue) -> DataFrame:
    from curvefold.operators import rotation

    return rotation.reduced_points(cat.merged_points, cat.table("viewing_geometry"))


def rotation_period_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most likely rotation period of each merged light curve."""
    from curvefold.operators import rotation

    cat = Catalogue(spark, tables_dir)
    return rotation.with_all_objects(rotation.rotation_period_search(_reduced_merged_points(cat)), cat.merged_objects)


def approx_magnitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude percentiles per station and band, from quantile sketches."""
    from curvefold.operators import photometry as Ph

    return Ph.approx_magnitude_quantiles(Catalogue(spark, tables_dir).station_rows)


def approx_distinct_objects_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct objects per primary station."""
    from curvefold.operators import approx as X

    return X.approx_distinct_objects_per_station(Catalogue(spark, tables_dir).station_rows)


def approx_heavy_designations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designations holding a large share of catalogue rows."""
    from curvefold.operators import approx as X

    return X.approx_heavy_designations(Catalogue(spark, tables_dir).detections)


# ---------------------------------------------------- ephemerides


def asof_ephemeris_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-in-time ephemeris of each named detection."""
    from curvefold.operators import ephemerides as E

    cat = Catalogue(spark, tables_dir)
    return E.asof_ephemeris_match(cat.station_rows, cat.ephemerides)


# ------------------------------------------------------- drop files


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed detections parsed from the delivered catalogue lines."""
    from curvefold.sources.catalog_text import parse_catalog_lines

    return parse_catalog_lines(Catalogue(spark, tables_dir).catalog_lines)


def catalog_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue data lines that cannot be parsed, with the reason."""
    from curvefold.operators import drops as D

    return D.catalog_parse_errors(Catalogue(spark, tables_dir).catalog_lines)


def drop_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop file: lines by kind, failures and designations."""
    from curvefold.operators import drops as D

    return D.drop_ingest_summary(Catalogue(spark, tables_dir).catalog_lines)


def late_lines_per_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop file: late detections and the largest delay."""
    from curvefold.operators import drops as D

    return D.late_lines_per_drop(Catalogue(spark, tables_dir).catalog_lines)


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue data lines delivered again after an earlier delivery."""
    from curvefold.operators import drops as D

    return D.redelivered_lines(Catalogue(spark, tables_dir).catalog_lines)


# ------------------------------------------------ jobs that write outputs
#
# These run a writing stage into a fresh folder under the session's shared
# checkpoint folder and return the written table read back.


def ingest_catalog_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the delivered lines, writing typed detections and a quarantine."""

    root = scratch_path(spark, "ingest")
    lines = Catalogue(spark, tables_dir).catalog_lines
    return P.ingest_catalog(spark, lines, f"{root}/detections", f"{root}/quarantine")


def validate_detections_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every detection, writing clean rows and a quarantine with reasons."""

    cat = Catalogue(spark, tables_dir)
    root = scratch_path(spark, "validate")
    return P.validate_detections(spark, cat.detections, cat.stations, f"{root}/clean",
                                 f"{root}/quarantine")


def build_merged_light_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage to the merged table, writing each stage's output."""

    cat = Catalogue(spark, tables_dir)
    return P.build_merged_light_curves(spark, cat.detections, cat.designations, cat.partner,
                                       cat.ephemerides, scratch_path(spark, "merged"),
                                       on_conflict=cat.on_conflict)


def upsert_merged_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the merged table, then fold in the newly delivered detections."""

    return _updated_table(spark, Catalogue(spark, tables_dir)).curves()


def _stored_table(spark: SparkSession, cat: Catalogue) -> T.MergedTable:
    """The merged light curves of the catalogue as a new stored table."""
    table = T.MergedTable(spark, scratch_path(spark, "merged-table"))
    T.create_merged_table(table, cat.detections, cat.designations, cat.partner, cat.ephemerides)
    return table


def _updated_table(spark: SparkSession, cat: Catalogue) -> T.MergedTable:
    """The same after all delivered drop files were folded in."""
    table = _stored_table(spark, cat)
    T.add_detections(table, P.first_good_deliveries(cat.catalog_lines), cat.designations, cat.partner, cat.ephemerides)
    return table


def objects_to_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose light curve grew when the delivered detections were folded in."""
    return T.grown_objects(_updated_table(spark, Catalogue(spark, tables_dir)), 0, 1)


def request_missing_ephemerides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the times of light-curve points that still lack a predicted position."""
    table = _updated_table(spark, Catalogue(spark, tables_dir))
    return T.request_missing_ephemerides(table, scratch_path(spark, "requests"))


def clean_merged_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged light curves without repeated, re-reported and mismatched points."""
    from curvefold.operators import cleaning

    root = scratch_path(spark, "clean")
    return cleaning.write_clean_curves(Catalogue(spark, tables_dir).merged_elements, f"{root}/points", f"{root}/curves")


def prepare_fit_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean light curves with distance-reduced magnitudes, angles and directions."""
    from curvefold.operators import fit_input

    cat, root = Catalogue(spark, tables_dir), scratch_path(spark, "fit-input")
    return fit_input.write_fit_input(cat.clean_points, cat.table("viewing_geometry"), f"{root}/points", f"{root}/input")


def object_apparitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's separate periods of visibility, with its direction in each."""
    from curvefold.operators import fit_input

    cat = Catalogue(spark, tables_dir)
    return fit_input.object_apparitions(fit_input.fit_points(cat.clean_points, cat.table("viewing_geometry")))


def reconcile_partner_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner objects under an outdated name; writes all partner curves under corrected names."""
    cat, root = Catalogue(spark, tables_dir), scratch_path(spark, "partner-names")
    N.reconcile_partner_names(cat.partner, cat.station_rows, cat.designations, cat.strict_names).write.parquet(f"{root}/names")
    names = spark.read.parquet(f"{root}/names")
    N.rename_partner_curves(cat.partner, names).write.parquet(f"{root}/curves")
    return names


def trace_detection_fate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every detection ends: in the merged light curves, or lost at which step."""
    cat = Catalogue(spark, tables_dir)
    return R.trace_detection_fate(cat.detections, cat.designations, cat.partner, cat.strict_names)


def brightness_outbursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of observed nights on which an object was clearly brighter than predicted."""
    from curvefold.operators import photometry as Ph

    return Ph.brightness_outbursts(Catalogue(spark, tables_dir).named)


def primary_position_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets from primary-station detections to their predicted positions."""
    from curvefold.operators import ephemerides as E

    return E.primary_position_offsets(
        Catalogue(spark, tables_dir).station_points_with_ephemerides)


def spin_shape_phase_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint fit of spin axis, shape and phase slope to each merged light curve."""
    from curvefold.operators import rotation

    cat = Catalogue(spark, tables_dir)
    return rotation.with_all_objects(rotation.spin_shape_phase_fit(_reduced_merged_points(cat)), cat.merged_objects)


def object_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: median reduced magnitude per band and the c - o colour."""
    from curvefold.operators import photometry as Ph

    return Ph.object_colours(Catalogue(spark, tables_dir).named)
