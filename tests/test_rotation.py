"""Rotation fits recover what was planted in invented light curves."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tables import tables
from curvefold.plans import jobs
from curvefold.plans.catalogue import Catalogue

POINTS = "name string, station string, jd_obs double, fid int, mag double"
GEOMETRY = "name string, station string, jd_obs double, r_sun double, r_obs double, phase double, ra double, dec double"


def _survey(name, rng, n, brightness):
    """Points of three stations over ten years, on an orbit seen from all sides."""
    points, geometry = [], []
    for t in np.sort(rng.uniform(0, 3650, n)):
        station, fid = [("T05", 3), ("W68", 4), ("I41", 1)][rng.integers(3)]
        jd, r_sun = 2457000.5 + t, 2.5 + 0.3 * np.sin(t / 220)
        r_obs, phase = r_sun - np.cos(t / 74), 12 + 10 * np.sin(t / 74)
        ra, dec = (t / 4) % 360, 60 * np.sin(t / 230)  # low declinations alone leave the pole open
        mag = 12 + 0.2 * fid + 5 * np.log10(r_sun * r_obs) + 0.03 * phase + brightness(t, ra, dec) + rng.normal(0, 0.02)
        points.append((name, station, float(jd), fid, float(mag)))
        geometry.append((name, station, float(jd), *map(float, (r_sun, r_obs, phase, ra, dec))))
    return points, geometry


@pytest.mark.parametrize("job", [jobs.rotation_period_search, jobs.spin_shape_phase_fit])
def test_every_merged_object_has_one_row(spark, job):
    cat = Catalogue(spark, tables("sf0.001"))
    names = [r.name for r in job(spark, tables("sf0.001")).collect()]
    assert sorted(names) == sorted(r.name for r in cat.merged.select("name").collect())
