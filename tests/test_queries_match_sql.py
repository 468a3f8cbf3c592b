"""Every query with a SQL statement of its result returns the same rows.

The statements run in DuckDB over the same Parquet tables and work on flat
rows, independently of the Spark plans.
"""

from __future__ import annotations

import functools
import os

import pytest

from tables import tables
from compare import assert_same_rows, duckdb_views, spark_rows, sql_rows
from curvefold.operators import activity as A
from curvefold.operators import curves as C
from curvefold.operators import drops as D
from curvefold.operators import ephemerides as E
from curvefold.operators import fit_input as I
from curvefold.operators import names as N
from curvefold.operators import photometry as P
from curvefold.operators import quality as Q
from curvefold.operators import reports as R
from curvefold.plans import jobs
from curvefold.plans.catalogue import Catalogue
from curvefold.sources import catalog_text as T

CASES = {
    "resolve_names": (jobs.resolve_names, N.RESOLVE_NAMES_SQL),
    "distinct_designations": (jobs.distinct_designations, N.DISTINCT_DESIGNATIONS_SQL),
    "name_resolution_rate": (jobs.name_resolution_rate, N.NAME_RESOLUTION_RATE_SQL),
    "unresolved_designations": (jobs.unresolved_designations, N.UNRESOLVED_DESIGNATIONS_SQL),
    "alias_conflicts": (jobs.alias_conflicts, N.ALIAS_CONFLICTS_SQL),
    "designations_per_object": (jobs.designations_per_object, N.DESIGNATIONS_PER_OBJECT_SQL),
    "reconcile_partner_names": (jobs.reconcile_partner_names, N.RECONCILE_PARTNER_NAMES_SQL),
    "prepare_fit_input": (jobs.prepare_fit_input, I.PREPARE_FIT_INPUT_SQL),
    "object_apparitions": (jobs.object_apparitions, I.OBJECT_APPARITIONS_SQL),
    "alias_graph_components": (jobs.alias_graph_components, N.ALIAS_GRAPH_COMPONENTS_SQL),
    "build_station_light_curves": (jobs.build_station_light_curves,
                                   C.BUILD_STATION_LIGHT_CURVES_SQL),
    "attach_ephemerides": (jobs.attach_ephemerides, C.ATTACH_EPHEMERIDES_SQL),
    "prepare_partner_curves": (jobs.prepare_partner_curves, C.PREPARE_PARTNER_CURVES_SQL),
    "merge_surveys": (jobs.merge_surveys, C.MERGE_SURVEYS_SQL),
    "clean_merged_curves": (jobs.clean_merged_curves, C.CLEAN_MERGED_CURVES_SQL),
    "trace_detection_fate": (jobs.trace_detection_fate, R.TRACE_DETECTION_FATE_SQL),
    "brightness_outbursts": (jobs.brightness_outbursts, P.BRIGHTNESS_OUTBURSTS_SQL),
    "flatten_merged_curves": (jobs.flatten_merged_curves, C.FLATTEN_MERGED_CURVES_SQL),
    "partner_position_offsets": (jobs.partner_position_offsets, C.PARTNER_POSITION_OFFSETS_SQL),
    "misaligned_partner_curves": (jobs.misaligned_partner_curves,
                                  C.MISALIGNED_PARTNER_CURVES_SQL),
    "partner_without_ephemerides": (jobs.partner_without_ephemerides,
                                    C.PARTNER_WITHOUT_EPHEMERIDES_SQL),
    "sample_whole_objects": (jobs.sample_whole_objects, C.SAMPLE_WHOLE_OBJECTS_SQL),
    "asof_ephemeris_match": (jobs.asof_ephemeris_match, E.ASOF_EPHEMERIS_MATCH_SQL),
    "primary_position_offsets": (jobs.primary_position_offsets,
                                 E.PRIMARY_POSITION_OFFSETS_SQL),
    "raw_observations_per_station": (jobs.raw_observations_per_station,
                                     R.RAW_OBSERVATIONS_PER_STATION_SQL),
    "objects_per_station": (jobs.objects_per_station, R.OBJECTS_PER_STATION_SQL),
    "unique_objects_across_stations": (jobs.unique_objects_across_stations,
                                       R.UNIQUE_OBJECTS_ACROSS_STATIONS_SQL),
    "crossmatch_coverage": (jobs.crossmatch_coverage, R.CROSSMATCH_COVERAGE_SQL),
    "total_observations": (jobs.total_observations, R.TOTAL_OBSERVATIONS_SQL),
    "merged_observations_per_station": (jobs.merged_observations_per_station,
                                        R.MERGED_OBSERVATIONS_PER_STATION_SQL),
    "coverage_report": (jobs.coverage_report, R.COVERAGE_REPORT_SQL),
    "station_multiplicity_histogram": (jobs.station_multiplicity_histogram,
                                       R.STATION_MULTIPLICITY_HISTOGRAM_SQL),
    "station_pair_overlap": (jobs.station_pair_overlap, R.STATION_PAIR_OVERLAP_SQL),
    "station_points_per_object": (jobs.station_points_per_object,
                                  R.STATION_POINTS_PER_OBJECT_SQL),
    "object_station_matrix": (jobs.object_station_matrix, R.OBJECT_STATION_MATRIX_SQL),
    "station_gaps": (jobs.station_gaps, R.STATION_GAPS_SQL),
    "top_observed_objects": (jobs.top_observed_objects, R.TOP_OBSERVED_OBJECTS_SQL),
    "object_light_curve_summary": (jobs.object_light_curve_summary,
                                   R.OBJECT_LIGHT_CURVE_SUMMARY_SQL),
    "observation_cadence": (jobs.observation_cadence, R.OBSERVATION_CADENCE_SQL),
    "station_time_span": (jobs.station_time_span, R.STATION_TIME_SPAN_SQL),
    "band_counts_per_station": (jobs.band_counts_per_station, R.BAND_COUNTS_PER_STATION_SQL),
    "partner_vs_primary_offset": (jobs.partner_vs_primary_offset,
                                  R.PARTNER_VS_PRIMARY_OFFSET_SQL),
    "light_curve_length_stats": (jobs.light_curve_length_stats,
                                 R.LIGHT_CURVE_LENGTH_STATS_SQL),
    "ephemeris_coverage": (jobs.ephemeris_coverage, R.EPHEMERIS_COVERAGE_SQL),
    "validate_detections": (jobs.validate_detections, Q.VALIDATE_DETECTIONS_SQL),
    "unknown_station_detections": (jobs.unknown_station_detections,
                                   Q.UNKNOWN_STATION_DETECTIONS_SQL),
    "duplicate_detections": (jobs.duplicate_detections, Q.DUPLICATE_DETECTIONS_SQL),
    "exposure_object_counts": (jobs.exposure_object_counts, Q.EXPOSURE_OBJECT_COUNTS_SQL),
    "near_duplicate_detections": (jobs.near_duplicate_detections,
                                  Q.NEAR_DUPLICATE_DETECTIONS_SQL),
    "simultaneous_observations": (jobs.simultaneous_observations,
                                  Q.SIMULTANEOUS_OBSERVATIONS_SQL),
    "position_offset_outliers": (jobs.position_offset_outliers,
                                 Q.POSITION_OFFSET_OUTLIERS_SQL),
    "photometric_outliers": (jobs.photometric_outliers, Q.PHOTOMETRIC_OUTLIERS_SQL),
    "astrometric_residual_stats": (jobs.astrometric_residual_stats,
                                   Q.ASTROMETRIC_RESIDUAL_STATS_SQL),
    "nightly_station_counts": (jobs.nightly_station_counts, A.NIGHTLY_STATION_COUNTS_SQL),
    "monthly_station_activity": (jobs.monthly_station_activity,
                                 A.MONTHLY_STATION_ACTIVITY_SQL),
    "first_detection_by_month": (jobs.first_detection_by_month,
                                 A.FIRST_DETECTION_BY_MONTH_SQL),
    "sky_density_grid": (jobs.sky_density_grid, A.SKY_DENSITY_GRID_SQL),
    "per_band_magnitude_stats": (jobs.per_band_magnitude_stats,
                                 P.PER_BAND_MAGNITUDE_STATS_SQL),
    "phase_curve_bins": (jobs.phase_curve_bins, P.PHASE_CURVE_BINS_SQL),
    "object_colours": (jobs.object_colours, P.OBJECT_COLOURS_SQL),
    "ingest_catalog": (jobs.ingest_catalog, T.INGEST_CATALOG_SQL),
    "catalog_parse_errors": (jobs.catalog_parse_errors, D.CATALOG_PARSE_ERRORS_SQL),
    "drop_ingest_summary": (jobs.drop_ingest_summary, D.DROP_INGEST_SUMMARY_SQL),
    "late_lines_per_drop": (jobs.late_lines_per_drop, D.LATE_LINES_PER_DROP_SQL),
    "redelivered_lines": (jobs.redelivered_lines, D.REDELIVERED_LINES_SQL),
}

ORDERED = {"station_multiplicity_histogram", "top_observed_objects"}

# Queries that never look a designation up. The odd tables map one alias to
# two names, which must stop every query that resolves names.
WITHOUT_NAMES = {
    "distinct_designations", "alias_conflicts", "alias_graph_components", "prepare_partner_curves",
    "partner_position_offsets", "misaligned_partner_curves", "partner_without_ephemerides",
    "validate_detections", "unknown_station_detections", "duplicate_detections",
    "exposure_object_counts", "near_duplicate_detections", "nightly_station_counts",
    "sky_density_grid", "ingest_catalog", "catalog_parse_errors", "drop_ingest_summary",
    "late_lines_per_drop", "redelivered_lines",
}

_cons = {}


def _con(folder: str):
    if folder not in _cons:
        _cons[folder] = duckdb_views(folder)
    return _cons[folder]


def _check(spark, scale: str, name: str) -> None:
    folder = tables(scale)
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    want = sql_rows(_con(folder), sql)
    assert_same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name):
    _check(spark, "sf0.01", name)


@pytest.mark.skipif(not os.path.isdir(tables("odd")), reason="no odd tables")
@pytest.mark.parametrize("name", sorted(WITHOUT_NAMES))
def test_query_matches_sql_on_odd_rows(spark, name):
    _check(spark, "odd", name)


@pytest.mark.skipif(not os.path.isdir(tables("odd")), reason="no odd tables")
@pytest.mark.parametrize("name", sorted(set(CASES) - WITHOUT_NAMES))
def test_odd_rows_with_lenient_names(spark, monkeypatch, name):
    """With the smallest name winning for conflicting aliases (as the SQL
    lookup does), every query handles the odd rows' nulls and repeats."""
    monkeypatch.setattr(jobs, "Catalogue", functools.partial(Catalogue, strict_names=False))
    _check(spark, "odd", name)


@pytest.mark.skipif(not os.path.isdir(tables("odd")), reason="no odd tables")
def test_alias_with_two_names_stops_resolution(spark):
    conflicts = spark_rows(jobs.alias_conflicts(spark, tables("odd")))
    assert conflicts, "the odd tables hold an alias with two names"
    with pytest.raises(Exception, match="alias resolves to two names"):
        jobs.resolve_names(spark, tables("odd")).collect()
