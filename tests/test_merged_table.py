"""The stored merged light curves: updates, snapshots, change lists and requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curvefold.codebook import MERGED_COLUMNS
from curvefold.plans import merged_table as T
from curvefold.plans import pipeline as P
from curvefold.plans.catalogue import Catalogue
from tables import tables


def rows(df):
    return sorted(map(tuple, df.select("name", *MERGED_COLUMNS).collect()), key=repr)


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, tables("sf0.01"))


@pytest.fixture(scope="module")
def lines(cat):
    return P.first_good_deliveries(cat.catalog_lines).persist()


def stored(spark, cat, scratch, partner=None):
    table = T.MergedTable(spark, f"{scratch}/table")
    T.create_merged_table(table, cat.detections, cat.designations, partner or cat.partner, cat.ephemerides)
    return table


def folders(table, version):
    return table._folders(version)


def test_stored_table_equals_the_merge_and_survives_an_empty_catalogue(spark, cat, scratch):
    table = stored(spark, cat, scratch)
    assert table.latest() == 0 and rows(table.curves()) == rows(cat.merged)
    most = table.slices().agg(F.max("n_points")).first()[0]
    assert most < cat.merged.agg(F.max(F.size("cfid"))).first()[0] / 2
    empty = T.MergedTable(spark, f"{scratch}/empty")
    T.create_merged_table(empty, cat.detections.limit(0), cat.designations, cat.partner.limit(0), None)
    assert empty.latest() == 0 and empty.curves().count() == 0


def test_updates_one_by_one_equal_a_rebuild(spark, cat, lines, scratch):
    table = stored(spark, cat, scratch)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    add = lambda new: T.add_detections(table, new, cat.designations, cat.partner, cat.ephemerides)
    assert add(lines.where(F.col("file_name") == files[0])) == 1
    changed = {b for b, f in folders(table, 1).items() if folders(table, 0).get(b) != f}
    assert 0 < len(changed) < len(folders(table, 0)) / 2
    assert add(lines) == 2 and add(lines) == 2
    everything = cat.detections.unionByName(lines.drop("file_name", "line_no", "received_at"))
    rebuilt = P.build_merged_light_curves(spark, everything, cat.designations, cat.partner, cat.ephemerides,
                                          f"{scratch}/all")
    assert rows(table.curves()) == rows(rebuilt)
    assert rows(table.curves(0)) == rows(cat.merged)

    grown = {r.name: r for r in T.grown_objects(table, 0, 2).collect()}
    points = lambda v: {r.name: r.ciauobs for r in table.curves(v).select("name", "ciauobs").collect()}
    before, after = points(0), points(2)
    want = {n for n in after if len(after[n]) > len(before.get(n, []))}
    assert set(grown) == want and want
    for name, r in grown.items():
        old = before.get(name, [])
        assert (r.is_new, r.n_before, r.n_after) == (name not in before, len(old), len(after[name]))
        assert r.stations_added == sorted(set(after[name]) - set(old))


def test_answered_times_are_not_requested_again(spark, cat, scratch):
    table = stored(spark, cat, scratch)
    got = {(r.name, r.station): r.jd_obs for r in T.request_missing_ephemerides(table, f"{scratch}/r1").collect()}
    want = {}
    for r in cat.merged.collect():
        for jd, station, ra, dec in zip(r.cjd_obs, r.ciauobs, r.RA, r.DEC):
            if jd is not None and (ra is None or dec is None):
                want.setdefault((r.name, station), set()).add(jd)
    assert got == {k: sorted(v) for k, v in want.items()}
    (name, station), times = next((k, v) for k, v in got.items() if k[1] != "I41")
    # A made-up answer of the ephemeris job for one of the times.
    answer = cat.ephemerides.limit(1).withColumns(
        {"name": F.lit(name), "station": F.lit(station), "jd_obs": F.lit(times[0])})
    answered = T.MergedTable(spark, f"{scratch}/answered")
    T.create_merged_table(answered, cat.detections, cat.designations, cat.partner, cat.ephemerides.unionByName(answer))
    again = {(r.name, r.station): r.jd_obs for r in T.request_missing_ephemerides(answered, f"{scratch}/r2").collect()}
    assert again.get((name, station), []) == times[1:]


def test_snapshot_refresh_equals_a_rebuild(spark, cat, scratch):
    """The old snapshot is made up: objects missing, shorter, without predictions, and extra ones."""
    kind = F.pmod(F.hash("name"), F.lit(7))
    short = {c: F.when(kind == 1, F.slice(c, 1, 2)).otherwise(F.col(c)) for c in (
        "cjd", "cmagpsf", "csigmapsf", "cfid", "cra", "cdec", "RA", "DEC")}
    extra = cat.named_only.select("name").distinct().join(accepted_names(cat), "name", "left_anti").limit(5)
    old = (cat.partner.where(kind != 0).withColumns(short)
           .withColumn("RA", F.when(kind != 2, F.col("RA"))))
    old = old.unionByName(old.limit(1).drop("name").crossJoin(extra))
    table = stored(spark, cat, scratch, old)
    assert {r.change for r in T.snapshot_changes(table, cat.partner).select("change").distinct().collect()} == {
        "entered", "left", "changed"}
    before = rows(table.curves())
    move = lambda: T.refresh_partner_snapshot(table, cat.partner, cat.detections, cat.designations, cat.ephemerides)
    assert move() == 1 and rows(table.curves()) == rows(cat.merged) != before
    assert move() == 1 and rows(table.curves(0)) == before


def accepted_names(cat):
    return cat.partner_keys.distinct()


def test_withdrawn_exposures_take_out_one_point_each(spark, cat, lines, scratch):
    one = cat.station_points.join(cat.station_rows.select("obs", "name", "station", (F.col("MJD_obs") + 2400000.5).alias("cjd_obs")),
                                  ["name", "station", "cjd_obs"]).select("obs").orderBy("obs").first().obs
    # A made-up second exposure reports every detection of the first one again.
    twin = cat.detections.where(F.col("obs") == one).withColumn("obs", F.concat("obs", F.lit("x")))
    everything = cat.detections.unionByName(twin)
    build = lambda rows, label: P.build_merged_light_curves(
        spark, rows, cat.designations, cat.partner, cat.ephemerides, f"{scratch}/{label}")
    table = T.MergedTable(spark, f"{scratch}/table")
    T.create_merged_table(table, everything, cat.designations, cat.partner, cat.ephemerides)
    before = rows(table.curves())
    take = lambda ids, label: T.withdraw_exposures(
        table, spark.createDataFrame([(i,) for i in ids], "obs string"), everything, cat.designations, f"{scratch}/{label}")
    assert take([one, one, "unknown"], "removed") == 1 and take([one], "again") == 1
    assert rows(table.curves()) == rows(build(everything.where(F.col("obs") != one), "rest")) != before
    removed = spark.read.parquet(f"{scratch}/removed")
    points = lambda v: table.slices(v).agg(F.sum("n_points")).first()[0]
    assert removed.count() == points(0) - points(1) > 0 and {r.obs for r in removed.collect()} == {one}
    assert spark.read.parquet(f"{scratch}/again").count() == 0 and rows(table.curves(0)) == before

    # Detections of the exposure stay out when a later drop file holds them.
    late = cat.detections.where(F.col("obs") == one).withColumn("file_name", F.lit("late"))
    T.add_detections(table, late, cat.designations, cat.partner, cat.ephemerides)
    assert points(table.latest()) == points(1)


def test_new_resolver_answers_equal_a_rebuild(spark, cat, scratch):
    """The old answers are made up: other names, split objects, and aliases without a name."""
    kind, part = F.pmod(F.hash("name"), F.lit(9)), F.pmod(F.hash("alias"), F.lit(9))
    name = (F.when(part == 1, None).when(kind == 0, F.concat(F.lit("Old_"), "name")).when(kind == 1, "Shared")
            .when((kind == 2) & (part > 4), F.concat(F.lit("Part_"), "name")).otherwise(F.col("name")))
    old = cat.designations.where(part != 0).select("alias", name.alias("name"))
    table = T.MergedTable(spark, f"{scratch}/table")
    T.create_merged_table(table, cat.detections, old, cat.partner, cat.ephemerides)
    before = rows(table.curves())
    move = lambda label: T.refresh_resolver_names(
        table, old, cat.designations, cat.partner, cat.detections, cat.ephemerides, f"{scratch}/{label}")
    assert move("changes") == 1 and rows(table.curves()) == rows(cat.merged) != before
    assert move("again") == 1 and rows(table.curves(0)) == before

    answers = lambda df: {r.alias: r.name for r in df.where("name is not null").collect()}
    was, now = answers(old), answers(cat.designations)
    want = {(a, was.get(a), now.get(a)) for a in was.keys() | now.keys() if was.get(a) != now.get(a)}
    assert set(map(tuple, spark.read.parquet(f"{scratch}/changes").collect())) == want
