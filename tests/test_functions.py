"""Column functions on small rows built here."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from curvefold import functions as fn

# (observed RA, Dec), (predicted RA, Dec), expected dx, dy in arcseconds.
OFFSET_CASES = [
    ((10, 20), (10, 20), 0.0, 0.0),
    ((10, 0), (10.001, 0), 3.6, 0.0),
    ((10, 20), (10, 20.001), 0.0, 3.6),
    ((10, 60), (10.001, 60), 1.8, 0.000014),
    ((359.9995, 0), (0.0005, 0), 3.6, 0.0),
    ((0, 89.999), (180, 89.999), 0.0, 7.2),
    ((10, 60), (40, 60), 52208.893859, 11972.700765),
]


def test_spherical_offsets_known_cases(spark):
    rows = [(float(a), float(b), float(c), float(d)) for (a, b), (c, d), _, _ in OFFSET_CASES]
    df = spark.createDataFrame(rows, "ra0 double, dec0 double, ra double, dec double")
    got = df.select(fn.spherical_offset("ra0", "dec0", "ra", "dec").alias("o")).collect()
    for row, (_, _, dx, dy) in zip(got, OFFSET_CASES):
        assert round(row.o.dx, 6) + 0.0 == pytest.approx(dx, abs=2e-6)
        assert round(row.o.dy, 6) + 0.0 == pytest.approx(dy, abs=2e-6)


def test_spherical_offsets_arrays_keep_nulls(spark):
    df = spark.createDataFrame(
        [([10.0, 10.0, None], [0.0, 20.0, 1.0], [10.001, 10.0, 2.0], [0.0, 20.001, 1.0])],
        "a array<double>, d array<double>, ta array<double>, td array<double>")
    row = df.select(fn.spherical_offsets(ra="a", dec="d", ra_target="ta",
                                         dec_target="td").alias("o")).first()
    assert row.o[0].dx == pytest.approx(3.6, abs=1e-6)
    assert row.o[1].dy == pytest.approx(3.6, abs=1e-6)
    assert row.o[2].dx is None and row.o[2].dy is None


def test_time_scales(spark):
    df = spark.createDataFrame([([60000.0],), ([],), (None,)], "m array<double>")
    got = [r.j for r in df.select(fn.mjd_to_jd_array("m").alias("j")).collect()]
    assert got == [[2460000.5], [], None]
    one = spark.createDataFrame([(40587.0, 59214.99)], "a double, b double").select(
        fn.month_of_mjd("a").alias("a"), fn.month_of_mjd("b").alias("b"),
        fn.night_of_mjd("b").alias("n")).first()
    assert (one.a, one.b, one.n) == ("1970-01", "2020-12", 59214)


def test_mjd_of_timestamp(spark):
    ts = datetime.datetime(1970, 1, 2, 0, 0, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(fn.mjd_of_timestamp("t").alias("m")).first().m == pytest.approx(40588.0)


def test_band_and_station_code_books(spark):
    df = spark.createDataFrame([(["o", "c"], ["01a1", "04a2"])], "f array<string>, o array<string>")
    row = df.select(fn.encode_bands("f").alias("f"), fn.decode_stations("o").alias("o")).first()
    assert row.f == [3, 4] and row.o == ["T05", "M22"]
    lenient = spark.createDataFrame([(["x"],)], "f array<string>").select(
        fn.encode_bands("f", strict=False).alias("f")).first()
    assert lenient.f == [None]
    with pytest.raises(Exception, match="unknown band letter"):
        spark.createDataFrame([(["x"],)], "f array<string>").select(
            fn.encode_bands("f").alias("f")).collect()


def test_normalise_name_only_replaces_spaces(spark):
    df = spark.createDataFrame([("2001 AB 3",), (" Ceres ",)], "n string")
    got = [r.n for r in df.select(fn.normalise_name("n").alias("n")).collect()]
    assert got == ["2001_AB_3", "_Ceres_"]


def test_misaligned_and_station_helpers(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0], [1.0, 2.0]), ([1.0], [1.0, 2.0]), (None, [1.0]), ([], [])],
        "a array<double>, b array<double>")
    got = [r.f for r in df.select(fn.flag_misaligned("a", "b").alias("f")).collect()]
    assert got == [0, 1, 1, 0]
    codes = spark.createDataFrame([(["T05", "I41", "T05", None],)], "c array<string>").select(
        F.array_sort(fn.distinct_stations("c")).alias("d"),
        fn.filter_points_by_station("c", "T05").alias("t")).first()
    assert codes.d == ["I41", "T05"] and codes.t == ["T05", "T05"]


def _offsets_by_projection(ra0, dec0, ra, dec):
    """Offsets from projecting the target on the origin's local east/north/radial axes."""
    import numpy as np

    a0, d0, a, d = map(np.radians, (ra0, dec0, ra, dec))
    target = np.array([np.cos(d) * np.cos(a), np.cos(d) * np.sin(a), np.sin(d)])
    radial = np.array([np.cos(d0) * np.cos(a0), np.cos(d0) * np.sin(a0), np.sin(d0)])
    east = np.array([-np.sin(a0), np.cos(a0), 0.0])
    north = np.array([-np.sin(d0) * np.cos(a0), -np.sin(d0) * np.sin(a0), np.cos(d0)])
    x, y, z = target @ radial, target @ east, target @ north
    return (np.degrees(np.arctan2(y, x)) * 3600,
            np.degrees(np.arctan2(z, np.hypot(x, y))) * 3600)


def test_spherical_offsets_match_projection_on_random_positions(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    position = st.tuples(st.floats(0, 360, allow_nan=False), st.floats(-90, 90, allow_nan=False))

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(position, position), min_size=50, max_size=200))
    def check(pairs):
        rows = [(a, b, c, d) for (a, b), (c, d) in pairs]
        df = spark.createDataFrame(rows, "ra0 double, dec0 double, ra double, dec double")
        got = df.select(fn.spherical_offset("ra0", "dec0", "ra", "dec").alias("o")).collect()
        for (ra0, dec0, ra, dec), r in zip(rows, got):
            dx, dy = _offsets_by_projection(ra0, dec0, ra, dec)
            assert r.o.dx == pytest.approx(dx, abs=1e-6)
            assert r.o.dy == pytest.approx(dy, abs=1e-6)

    check()
