"""Writing stages, the full pipeline and the incremental update."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tables import tables
from curvefold.codebook import MERGED_COLUMNS
from curvefold.plans import pipeline as P
from curvefold.plans.catalogue import Catalogue
from curvefold.sources.catalog_text import classify_lines


def _rows(df):
    return sorted(map(tuple, df.select("name", *MERGED_COLUMNS).collect()))


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, tables("sf0.01"))


def test_full_pipeline_writes_every_stage_and_refuses_to_overwrite(spark, cat, scratch):
    root = os.path.join(scratch, "run")
    merged = P.build_merged_light_curves(spark, cat.detections, cat.designations, cat.partner,
                                         cat.ephemerides, root, on_conflict="first")
    for sub in ("named_detections", "station_slices", "partner_curves", "merged"):
        assert os.path.isdir(os.path.join(root, sub))
    stations = sorted(d for d in os.listdir(os.path.join(root, "station_slices"))
                      if d.startswith("station="))
    assert stations == ["station=M22", "station=T05", "station=T08", "station=W68"]
    assert _rows(merged) == _rows(cat.merged)
    with pytest.raises(Exception):
        P.build_merged_light_curves(spark, cat.detections, cat.designations, cat.partner,
                                    cat.ephemerides, root, on_conflict="first")


def test_pipeline_without_ephemerides_pads_with_nulls(spark, cat, scratch):
    merged = P.build_merged_light_curves(spark, cat.detections, cat.designations, cat.partner,
                                         None, os.path.join(scratch, "noeph"))
    for r in merged.select("cfid", "RA", "vz").collect():
        assert len(r.RA) == len(r.cfid) and all(v is None for v in r.RA + r.vz)


@pytest.mark.parametrize("stage", ["resolve_names", "merge_surveys", "prepare_partner_curves"])
def test_stages_write_their_result_and_refuse_to_overwrite(spark, cat, scratch, stage):
    out = os.path.join(scratch, stage)
    run = {
        "resolve_names": lambda: P.resolve_names(spark, cat.detections, cat.designations, out),
        "prepare_partner_curves": lambda: P.prepare_partner_curves(spark, cat.partner, out),
        "merge_surveys": lambda: P.build_curves_with_ephemerides(spark, cat, out),
    }[stage]
    assert run().count() == spark.read.parquet(out).count() > 0
    with pytest.raises(Exception, match="already exists"):
        run()


def test_ingest_writes_detections_and_quarantine(spark, cat, scratch):
    out, bad = os.path.join(scratch, "det"), os.path.join(scratch, "bad")
    got = P.ingest_catalog(spark, cat.catalog_lines, out, bad)
    quarantined = spark.read.parquet(bad)
    judged = classify_lines(cat.catalog_lines)
    assert got.count() == judged.where(F.col("kind") == "good").count()
    assert quarantined.count() == judged.where(F.col("kind") == "bad").count()
    with pytest.raises(Exception):
        P.ingest_catalog(spark, cat.catalog_lines, out, os.path.join(scratch, "bad2"))


def test_validation_splits_clean_and_quarantined_rows(spark, cat, scratch):
    clean, bad = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    checked = P.validate_detections(spark, cat.detections, cat.stations, clean, bad)
    assert spark.read.parquet(clean).count() == checked.where("valid").count()
    assert spark.read.parquet(bad).where("reason is null").count() == 0
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == \
        cat.detections.count()


def test_station_datasets_are_read_by_partition_pruning(spark, cat, scratch):
    from curvefold.sources import read_station_datasets, write_per_station

    root = os.path.join(scratch, "curves")
    write_per_station(cat.station_curves, root)
    datasets = read_station_datasets(spark, root, ["T05", "M22"])
    plan = datasets["T05"]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(station" in plan and "T05" in plan
    got = {r.station for r in datasets["T05"].select("station").distinct().collect()}
    assert got == {"T05"}
    assert datasets["M22"].count() == cat.station_curves.where("station = 'M22'").count()
