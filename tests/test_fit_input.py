"""Fit input, apparitions and partner names on rows made up for the tests."""

from __future__ import annotations

import math

import pytest

from curvefold.operators import fit_input as I
from curvefold.operators import names as N

POINTS = "name string, ciauobs string, cjd_obs double, cjd_lc double, cmagpsf double, csigmapsf double, cfid int"
GEOMETRY = "name string, station string, jd_obs double, r_sun double, r_obs double, phase double, ra double, dec double"


def test_fit_input_takes_the_first_usable_geometry(spark, scratch):
    points = spark.createDataFrame([
        ("A", "T08", 20.0, None, 16.0, None, 3), ("A", "T05", 10.0, 9.5, 15.0, 0.1, 4), ("A", "I41", 10.0, 9.4, 15.5, 0.2, 1),
        ("A", "T05", 30.0, 29.5, 15.0, 0.1, 4), ("B", "T05", 10.0, 9.5, 15.0, 0.1, 4)], POINTS)
    geometry = spark.createDataFrame([
        ("A", "T05", 10.0, 2.0, 1.0, 5.0, 1.0, 2.0), ("A", "T05", 10.0, 2.0, 1.0, 5.0, 1.0, 2.0),
        ("A", "T05", 10.0, 3.0, 1.0, 4.0, 1.0, 2.0), ("A", "I41", 10.0, 2.0, 2.0, 6.0, 3.0, 4.0),
        ("A", "T08", 20.0, 0.0, 1.0, 1.0, 1.0, 1.0), ("A", "T08", 20.0, 2.0, 4.0, 7.0, 5.0, 6.0),
        ("A", "T05", 30.0, math.inf, 1.0, 1.0, 1.0, 1.0), ("A", "T05", 30.0, math.nan, 1.0, 1.0, 1.0, 1.0),
        ("B", "T08", 10.0, 2.0, 1.0, 5.0, 1.0, 2.0)], GEOMETRY)
    got = I.write_fit_input(points, geometry, f"{scratch}/points", f"{scratch}/input").collect()
    assert [r.name for r in got] == ["A"]
    r = got[0]
    assert r.station == ["I41", "T05", "T08"] and r.fid == [1, 4, 3] and r.sigma == [0.2, 0.1, None]
    assert r.jd_lc == pytest.approx([9.4, 9.5, 20 - 4 * 0.0057755]) and r.phase == [6.0, 5.0, 7.0]
    assert r.mag == pytest.approx([15.5 - 5 * math.log10(4), 15 - 5 * math.log10(2), 16 - 5 * math.log10(8)])
    missing = spark.read.parquet(f"{scratch}/points").where("geometry = 'missing'").collect()
    assert {(m.name, m.station, m.cjd_obs) for m in missing} == {("A", "T05", 30.0), ("B", "T05", 10.0)}


def test_apparitions_break_only_at_long_gaps(spark):
    schema = "name string, jd_lc double, station string, phase double, ra double, dec double, geometry string"
    times = [0.0, 90.0, 180.0, 270.5, 271.0, 500.0]
    points = [("A", t, "T05" if i % 2 else "T08", 10.0 - i % 3, float(i), -float(i), "found") for i, t in enumerate(times)]
    points += [("A", 400.0, "T05", 0.0, 0.0, 0.0, "missing"), ("B", 1.0, "T05", 3.0, 1.0, 1.0, "found"),
               ("B", 1.0, "I41", 3.0, 2.0, 2.0, "found")]
    rows = I.object_apparitions(spark.createDataFrame(points, schema)).orderBy("name", "apparition").collect()
    assert [tuple(r) for r in rows] == [
        ("A", 1, 0.0, 180.0, 3, 2, 8.0, 10.0, 2.0, -2.0), ("A", 2, 270.5, 271.0, 2, 2, 9.0, 10.0, 4.0, -4.0),
        ("A", 3, 500.0, 500.0, 1, 1, 8.0, 8.0, 5.0, -5.0), ("B", 1, 1.0, 1.0, 2, 2, 3.0, 3.0, 2.0, 2.0)]
    with pytest.raises(ValueError):
        I.object_apparitions(spark.createDataFrame(points, schema), 0)


def test_partner_names_are_corrected_by_number(spark):
    partner = spark.createDataFrame([
        ("Ceres", "1", 1), ("Ceres", "1", 2), ("2001 AB", "7", 3), ("Odd ", None, 4), ("New", "07", 5)],
        "name string, ssnamenr string, row int")
    answers = spark.createDataFrame([("1", "Ceres"), ("1", "Ceres"), ("7", "Named"), ("9", None)], "alias string, name string")
    named = spark.createDataFrame([("Ceres",), ("Named",), ("Named",), ("2001_AB",)], "name string")
    got = N.reconcile_partner_names(partner, named, answers)
    assert set(map(tuple, got.collect())) == {
        ("Ceres", "1", "Ceres", "Ceres", "same", 1, 1), ("2001 AB", "7", "2001_AB", "Named", "renamed", 1, 2),
        ("Odd ", None, "Odd_", "Odd_", "unconfirmed", 0, 0), ("New", "07", "New", "New", "unconfirmed", 0, 0)}
    renamed = N.rename_partner_curves(partner, got)
    assert set(map(tuple, renamed.collect())) == {
        ("Ceres", "1", 1), ("Ceres", "1", 2), ("Named", "7", 3), ("Odd_", None, 4), ("New", "07", 5)}
