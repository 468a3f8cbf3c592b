"""Light-curve building, ephemerides and the merge, on rows built here and test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import tables
from curvefold.codebook import CATALOG_COLUMNS, EPHEMERIS_COLUMNS, MERGED_COLUMNS
from curvefold.operators import curves as C
from curvefold.operators import merge as M
from curvefold.operators import names as N
from curvefold.operators.ephemerides import attach_ephemerides
from curvefold.plans.catalogue import Catalogue

DDL = ", ".join(f"{c} {'string' if c in ('filt', 'obs', 'kast') else 'double'}"
                for c in CATALOG_COLUMNS)


def _detection(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(CATALOG_COLUMNS)
        base.update(r)
        full.append(tuple(base[c] for c in CATALOG_COLUMNS))
    return spark.createDataFrame(full, DDL)


def test_curves_keep_nulls_in_place(spark):
    dets = _detection(spark, [
        {"MJD_obs": 2.0, "dm": 0.1, "filt": "o", "obs": "01a2", "kast": "k"},
        {"MJD_obs": 1.0, "dm": None, "filt": "c", "obs": "01a1", "kast": "k"},
    ]).withColumn("name", F.lit("A")).withColumn("station", F.lit("T05"))
    curve = C.collect_light_curves(C.curve_points(dets)).first()
    assert curve.cjd_obs == [2400001.5, 2400002.5]
    assert curve.csigmapsf == [None, 0.1]
    assert curve.cfid == [4, 3]


def test_resolution_keeps_unknown_and_drops_null_designations(spark):
    dets = _detection(spark, [{"MJD_obs": 1.0, "obs": "01a", "kast": "x"},
                              {"MJD_obs": 2.0, "obs": "01a", "kast": None},
                              {"MJD_obs": 3.0, "obs": "01a", "kast": "k1"}])
    aliases = spark.createDataFrame([("k1", "A"), ("k1", "A"), ("k2", None)],
                                    "alias string, name string")
    got = sorted((r.kast, r.name) for r in N.resolve_names(dets, aliases).collect())
    assert got == [("k1", "A"), ("x", None)]
    twice = spark.createDataFrame([("k1", "A"), ("k1", "B")], "alias string, name string")
    with pytest.raises(Exception, match="two names"):
        N.resolve_names(dets, twice).collect()


def test_crossmatch_never_multiplies_rows(spark):
    rows = spark.createDataFrame([("A_B", 1), ("A_B", 2), ("C", 3)], "name string, v int")
    partner = spark.createDataFrame(
        [("A B", [1.0]), ("A B", [1.0]), ("C", None)], "name string, RA array<double>")
    got = sorted(r.v for r in C.crossmatch_objects(rows, partner).collect())
    assert got == [1, 2]


def _curve(spark, rows, with_tol=True):
    ddl = "name string, station string, cjd_obs array<double>, ciauobs array<string>"
    if with_tol:
        ddl += ", ctol array<double>"
    return spark.createDataFrame(rows, ddl)


def test_merge_concatenates_in_station_order_and_pads(spark):
    left = _curve(spark, [("a", "T05", [1.0], ["T05"], [5.0]),
                          ("b", "T08", [2.0], ["T08"], [6.0])])
    right = _curve(spark, [("b", "T05", [3.0, 4.0], ["T05", "T05"]),
                           ("c", "I41", [7.0], ["I41"])], with_tol=False)
    merged = {r.name: r for r in M.merge_light_curves([left, right],
                                                      ["cjd_obs", "ciauobs", "ctol"]).collect()}
    assert merged["a"].cjd_obs == [1.0] and merged["a"].ctol == [5.0]
    assert merged["b"].cjd_obs == [3.0, 4.0, 2.0]
    assert merged["b"].ctol == [None, None, 6.0]
    assert merged["c"].ctol == [None]
    single = M.merge_light_curves([left], ["cjd_obs", "ciauobs", "ctol"]).collect()
    assert sorted(r.name for r in single) == ["a", "b"]


def test_an_array_of_another_length_shifts_no_later_point(spark):
    blocks = _curve(spark, [("a", "T05", [1.0, 2.0], ["T05"] * 2, [5.0]),
                            ("a", "T08", [3.0], ["T08"], [6.0, 7.0]), ("a", "W68", [4.0], ["W68"], [8.0])])
    merged = M.merge_light_curves([blocks], ["cjd_obs", "ciauobs", "ctol"]).first()
    assert merged.ctol == [5.0, None, 6.0, 8.0]


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, tables("sf0.01"))


def test_attaching_to_stored_curves_equals_joining_before_grouping(cat):
    stored = cat.station_curves
    late = attach_ephemerides(stored, cat.ephemerides, on_conflict="first")
    early = cat.station_curves_with_ephemerides
    cols = ["name", "station", *MERGED_COLUMNS]
    assert sorted(map(tuple, late.select(*cols).collect())) == \
        sorted(map(tuple, early.select(*cols).collect()))


def test_ephemeris_conflicts_can_stop_the_job(cat):
    with pytest.raises(Exception, match="two ephemerides"):
        attach_ephemerides(cat.station_curves, cat.ephemerides, on_conflict="fail").collect()


def test_first_of_two_ephemerides_is_attached_by_default(spark):
    """Made-up predictions: the smaller RA wins, a missing one comes last."""
    eph = spark.createDataFrame(
        [("A", "T05", 1.5, None, 1.0), ("A", "T05", 1.5, 9.0, 1.0), ("A", "T05", 1.5, 8.0, 2.0)],
        "name string, station string, jd_obs double, RA double, DEC double")
    eph = eph.withColumns({c: F.lit(0.0) for c in EPHEMERIS_COLUMNS if c not in ("RA", "DEC")})
    assert [(r.RA, r.DEC) for r in C.unique_ephemerides(eph).collect()] == [(8.0, 2.0)]


def test_merged_arrays_are_aligned_and_conserve_points(cat):
    merged = cat.merged
    sizes = merged.select(*[F.array_size(c).alias(c) for c in MERGED_COLUMNS]).collect()
    for row in sizes:
        assert len(set(row)) == 1
    total = merged.agg(F.sum(F.array_size("cfid"))).first()[0]
    assert total == cat.merged_points.count()
    names = cat.merged_points.select("name").unionByName(cat.merged_objects).distinct()
    assert merged.count() == names.count()


def test_flatten_then_regroup_gives_arrays_back(cat):
    flat = M.flatten_merged_curves(cat.merged)
    regrouped = flat.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("pos", "jd_obs", "station"))).alias("p"))
    back = {r.name: ([x.jd_obs for x in r.p], [x.station for x in r.p])
            for r in regrouped.collect()}
    for r in cat.merged.select("name", "cjd_obs", "ciauobs").collect():
        if r.cjd_obs:
            assert back[r.name] == (r.cjd_obs, r.ciauobs)


def test_results_ignore_input_partitioning(spark, cat):
    from curvefold.operators import reports as R

    spread = cat.merged_points.repartition(13)
    a = sorted(map(tuple, R.station_points_per_object(cat.merged_points).collect()))
    b = sorted(map(tuple, R.station_points_per_object(spread).collect()))
    assert a == b


def test_slices_of_a_dominant_object_equal_one_sort(spark, cat):
    points = cat.station_points_with_ephemerides
    columns = list(MERGED_COLUMNS)
    busiest = points.groupBy("name").count().orderBy(F.desc("count")).first().name
    rows = [tuple(r) for r in points.where(F.col("name") == busiest)
            .select("station", *columns).collect()]
    in_order = lambda r: tuple((v is not None, v) for v in r)
    for days in (7.0, 180.0):
        for r in C.collect_light_curves(points, columns=columns, slice_days=days).where(
                F.col("name") == busiest).collect():
            want = sorted((x[1:] for x in rows if x[0] == r.station), key=in_order)
            assert list(zip(*[r[c] for c in columns])) == want


def test_flat_positions_equal_exploded_arrays(cat):
    flat = M.flatten_merged_points(cat.station_points_with_ephemerides, cat.prepared_partner)
    exploded = M.flatten_merged_curves(cat.merged)
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, exploded.collect()))


def test_merge_conserves_points_on_random_curves(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    curve = st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["T05", "W68", "I41"]),
                      st.lists(st.floats(0, 10, allow_nan=False), min_size=0, max_size=4))

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(curve, min_size=1, max_size=12))
    def check(curves):
        rows = [(n, s, jd, [s] * len(jd)) for n, s, jd in curves]
        df = spark.createDataFrame(
            rows, "name string, station string, cjd_obs array<double>, ciauobs array<string>")
        merged = M.merge_light_curves([df], ["cjd_obs", "ciauobs"]).collect()
        assert sorted(r.name for r in merged) == sorted({n for n, _, _ in curves})
        for r in merged:
            assert len(r.cjd_obs) == len(r.ciauobs)
            want = sorted(x for n, _, jd in curves if n == r.name for x in jd)
            assert sorted(r.cjd_obs) == want
            order = ["T05", "W68", "I41"]
            ranks = [order.index(s) for s in r.ciauobs]
            assert ranks == sorted(ranks)

    check()
