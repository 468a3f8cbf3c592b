"""Fits and estimates checked against brute-force versions computed here."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tables import tables
from curvefold.operators import approx as X
from curvefold.operators import names as N
from curvefold.operators import photometry as P
from curvefold.plans.catalogue import Catalogue


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cat(spark, request):
    # The odd tables map some aliases to two names; let the smallest win here.
    return Catalogue(spark, tables(request.param), strict_names=False)


def _groups(rows, keys, value):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(value(r))
    return out


def test_sigma_clipping_matches_direct_iteration(cat):
    rows = cat.station_rows.where("m is not null").select("name", "station", "filt", "m").collect()
    got = {(r.name, r.station, r.filt): r for r in P.sigma_clipped_magnitudes(cat.station_rows).collect()}
    groups = _groups(rows, ["name", "station", "filt"], lambda r: r.m)
    assert set(got) == set(groups)
    for key, values in groups.items():
        kept = np.array(values)
        iters = 0
        while True:
            mu, sigma = kept.mean(), kept.std()
            if sigma == 0:
                break
            keep = np.abs(kept - mu) <= 3 * sigma
            if keep.all():
                break
            kept, iters = kept[keep], iters + 1
        r = got[key]
        assert r.n_total == len(values) and r.n_kept == len(kept) and r.iterations == iters
        assert r.mean_m == pytest.approx(kept.mean(), abs=1e-9)
        assert r.std_m == pytest.approx(kept.std(), abs=1e-9)


def _hg_sse(g, y, p1, p2):
    r = y + 2.5 * np.log10((1 - g) * p1 + g * p2)
    return ((r - r.mean()) ** 2).sum(), r.mean()


def test_hg_fit_matches_golden_section(cat):
    rows = (cat.named.where("name is not null and m1AU is not null and SOE is not null")
            .select("name", "filt", "m1AU", "SOE").collect())
    groups = _groups(rows, ["name", "filt"], lambda r: (r.m1AU, r.SOE))
    got = {(r.name, r.filt): r for r in P.hg_phase_curve_fit(cat.named).collect()}
    assert set(got) == {k for k, v in groups.items() if len(v) >= 10}
    for key in got:
        y, a = np.array(groups[key]).T
        t = np.tan(np.radians(a) / 2)
        p1, p2 = np.exp(-3.33 * t ** 0.63), np.exp(-1.87 * t ** 1.22)
        grid = np.linspace(0, 1, 2001)
        sse = np.array([_hg_sse(g, y, p1, p2)[0] for g in grid])
        k = int(sse.argmin())
        lo, hi = grid[max(k - 1, 0)], grid[min(k + 1, len(grid) - 1)]
        for _ in range(80):
            m1, m2 = lo + (hi - lo) / 3, hi - (hi - lo) / 3
            if _hg_sse(m1, y, p1, p2)[0] <= _hg_sse(m2, y, p1, p2)[0]:
                hi = m2
            else:
                lo = m1
        g = (lo + hi) / 2
        best_sse, h = _hg_sse(g, y, p1, p2)
        r = got[key]
        assert r.n == len(y)
        assert r.G == pytest.approx(g, abs=1e-3)
        assert r.H == pytest.approx(h, abs=1e-3)
        assert r.rms == pytest.approx(math.sqrt(best_sse / len(y)), abs=1e-3)


def test_zero_points_match_full_least_squares(cat):
    rows = (cat.station_rows.where("m1AU is not null")
            .select("name", "station", "filt", "m1AU").collect())
    got = {(r.filt, r.station): r for r in P.station_zero_point_offsets(cat.station_rows).collect()}
    by_band = defaultdict(list)
    for r in rows:
        by_band[r.filt].append(r)
    for band, band_rows in by_band.items():
        names = sorted({r.name for r in band_rows})
        stations = sorted({r.station for r in band_rows})
        ni, si = {n: i for i, n in enumerate(names)}, {s: i for i, s in enumerate(stations)}
        a = np.zeros((len(band_rows) + 1, len(names) + len(stations)))
        b = np.zeros(len(band_rows) + 1)
        for i, r in enumerate(band_rows):
            a[i, ni[r.name]] = 1
            a[i, len(names) + si[r.station]] = 1
            b[i] = r.m1AU
        a[-1, len(names):] = 1e6
        z = np.linalg.lstsq(a, b, rcond=None)[0][len(names):]
        for s in stations:
            assert got[(band, s)].z == pytest.approx(z[si[s]], abs=1e-4)
            assert got[(band, s)].n == sum(1 for r in band_rows if r.station == s)


def test_heavy_designations_and_distinct_objects(cat):
    rows = cat.detections.where("kast is not null").select("kast").collect()
    counts = defaultdict(int)
    for r in rows:
        counts[r.kast] += 1
    total = sum(counts.values())
    got = {r.kast: r for r in X.approx_heavy_designations(cat.detections).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    for k, r in got.items():
        assert counts[k] >= 0.9 * 0.01 * total
        assert abs(r.n_rows - counts[k]) <= 0.001 * total
    exact = defaultdict(set)
    for r in cat.station_rows.select("station", "name").collect():
        exact[r.station].add(r.name)
    est = {r.station: r.n_objects for r in X.approx_distinct_objects_per_station(cat.station_rows).collect()}
    for s in ("T05", "T08", "W68", "M22"):
        n = len(exact[s])
        assert abs(est[s] - n) <= max(0.02 * n, 0) if n >= 100 else est[s] == n


def test_magnitude_quantiles_within_rank_tolerance(cat):
    rows = cat.station_rows.where("m is not null").select("station", "filt", "m").collect()
    groups = _groups(rows, ["station", "filt"], lambda r: r.m)
    for r in P.approx_magnitude_quantiles(cat.station_rows).collect():
        values = sorted(groups[(r.station, r.filt)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_alias_components_match_union_find(cat):
    rows = cat.designations.where("name is not null").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(r.alias), find(r.name)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.node: (r.component, r.size) for r in N.alias_graph_components(cat.designations).collect()}
    assert got == want


def test_distinct_objects_use_sketches_above_the_exact_limit(cat):
    exact = defaultdict(set)
    for r in cat.station_rows.select("station", "name").collect():
        exact[r.station].add(r.name)
    est = {r.station: r.n_objects
           for r in X.approx_distinct_objects_per_station(cat.station_rows, log_entries=12).collect()}
    for s in ("T05", "T08", "W68", "M22"):
        assert abs(est[s] - len(exact[s])) <= max(0.02 * len(exact[s]), 2)


def test_heavy_designations_with_empty_partitions(spark):
    rows = [("A",)] * 30 + [("B",)] * 3 + [(None,)] * 5 + [(f"x{i}",) for i in range(60)]
    df = spark.createDataFrame(rows, "kast string").repartition(40)
    got = {r.kast: r.n_rows for r in X.approx_heavy_designations(df, share=0.1).collect()}
    assert got == {"A": 30}
