"""Photometric summaries and fits of light curves.

Fits are written as distributed aggregations over flat detections rather
than as per-object Python code, so the busiest object is never gathered
into one task:

* sigma clipping only needs each group's distinct magnitudes with their
  counts, so rows collapse map-side and the iterations run as
  higher-order functions over that (small) array;
* the H-G phase curve is linear in H for fixed G, so the sum of squares for
  every G of a grid is one grouped aggregation of the rows; a second, finer
  grid around the best coarse G refines it;
* station zero points eliminate the per-object magnitudes exactly
  (absorbed fixed effects): the normal equations are sums over objects of
  small per-object terms, leaving one tiny linear system per band.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvefold.functions import night_of_mjd
from curvefold.operators.common import null_safe_join, with_base
from curvefold.session import cut_lineage

# ----------------------------------------------------------- summaries


def per_band_magnitude_stats(station_rows: DataFrame) -> DataFrame:
    """Per (name, station, filt): count, mean, sample std, min, max of m and mean dm."""
    return station_rows.groupBy("name", "station", "filt").agg(
        F.count("m").alias("n"),
        F.avg("m").alias("mean_m"),
        F.stddev_samp("m").alias("std_m"),
        F.min("m").alias("min_m"),
        F.max("m").alias("max_m"),
        F.avg("dm").alias("mean_dm"),
    )


def phase_curve_bins(named: DataFrame) -> DataFrame:
    """Reduced magnitudes binned by whole degrees of phase angle, per object and band."""
    rows = named.where(F.col("name").isNotNull() & F.col("SOE").isNotNull()
                       & F.col("m1AU").isNotNull())
    return rows.groupBy("name", "filt", F.floor("SOE").cast("int").alias("phase_bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("m1AU").alias("mean_m1AU"),
        F.min("m1AU").alias("min_m1AU"),
        F.max("m1AU").alias("max_m1AU"),
    )


def approx_magnitude_quantiles(station_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th magnitude percentiles per station and band.

    Uses mergeable quantile sketches (rank error at most n / ``accuracy``),
    so the aggregation is partial per task and constant in memory per group.
    """
    rows = station_rows.where(F.col("m").isNotNull())
    agg = rows.groupBy("station", "filt").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("m", [0.05, 0.5, 0.95], accuracy).alias("_q"))
    return agg.select("station", "filt", "n",
                      F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


# -------------------------------------------------------- sigma clipping


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.get(F.transform(F.array(value), body), 0)


def _kept_stats(values: Column) -> Column:
    """``struct<n, mu, sigma>`` of the kept entries of ``array<struct<m, c, k>>``.

    Each sum is computed once per call; the mean is bound before the
    squared deviations are summed, so the cost is linear in the array.
    """
    def with_mean(first: Column) -> Column:
        ss = F.aggregate(values, F.lit(0.0), lambda a, x: a + F.when(
            x["k"], x["c"] * (x["m"] - first["mu"]) * (x["m"] - first["mu"])
        ).otherwise(F.lit(0.0)))
        return F.struct(first["n"].alias("n"), first["mu"].alias("mu"),
                        F.sqrt(ss / first["n"]).alias("sigma"))

    n = F.aggregate(values, F.lit(0).cast("bigint"),
                    lambda a, x: a + F.when(x["k"], x["c"]).otherwise(F.lit(0)))
    s = F.aggregate(values, F.lit(0.0),
                    lambda a, x: a + F.when(x["k"], x["m"] * x["c"]).otherwise(F.lit(0.0)))
    return _let(F.struct(n.alias("n"), (s / n).alias("mu")), with_mean)


def sigma_clipped_magnitudes(station_rows: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Robust mean magnitude per (name, station, filt) by iterative clipping.

    Each pass computes the mean and population standard deviation of the
    kept rows and drops rows more than ``n_sigma`` deviations away; it stops
    when sigma is 0 or nothing is dropped. Columns ``n_total, n_kept,
    mean_m, std_m, iterations`` (passes that dropped a row).

    Rows with equal magnitude are dropped together, so every pass but the
    last drops at least one distinct value and the number of passes is
    bounded by the number of distinct values: iterating that many times
    with a "done" flag is exact.
    """
    keys = ["name", "station", "filt"]
    rows = station_rows.where(F.col("m").isNotNull())
    counted = rows.groupBy(*keys, "m").agg(F.count(F.lit(1)).alias("c"))
    grouped = counted.groupBy(*keys).agg(
        F.sum("c").alias("n_total"),
        F.collect_list(F.struct(F.col("m"), F.col("c"), F.lit(True).alias("k"))).alias("_v"))

    def advance(state: Column, st: Column) -> Column:
        v = state["v"]
        limit = F.lit(n_sigma) * st["sigma"]
        dropped = F.exists(v, lambda x: x["k"] & (F.abs(x["m"] - st["mu"]) > limit))
        finished = (st["sigma"] == F.lit(0.0)) | ~dropped
        new_v = F.transform(v, lambda x: F.struct(
            x["m"].alias("m"), x["c"].alias("c"),
            (x["k"] & (F.abs(x["m"] - st["mu"]) <= limit)).alias("k")))
        return F.struct(
            F.when(finished, v).otherwise(new_v).alias("v"),
            (state["iters"] + F.when(finished, 0).otherwise(1)).alias("iters"),
            finished.alias("done"))

    def step(state: Column, _i: Column) -> Column:
        moved = _let(_kept_stats(state["v"]), lambda st: advance(state, st))
        return F.when(state["done"], state).otherwise(moved)

    init = F.struct(F.col("_v").alias("v"), F.lit(0).alias("iters"),
                    F.lit(False).alias("done"))
    rounds = F.sequence(F.lit(1), F.array_size("_v") + 1)
    final = grouped.withColumn("_s", F.aggregate(rounds, init, step))
    final = final.withColumn("_st", _kept_stats(F.col("_s")["v"]))
    return final.select(
        *keys, F.col("n_total").cast("bigint"), F.col("_st.n").alias("n_kept"),
        F.col("_st.mu").alias("mean_m"), F.col("_st.sigma").alias("std_m"),
        F.col("_s")["iters"].cast("int").alias("iterations"))


# ------------------------------------------------------------ H-G fit


def _hg_flux(g: Column) -> Column:
    """Brightness at a row's phase angle for slope G, relative to phase 0."""
    return (F.lit(1.0) - g) * F.col("_p1") + g * F.col("_p2")


def hg_phase_curve_fit(named: DataFrame, min_rows: int = 10, coarse_points: int = 6, steps: int = 4) -> DataFrame:
    """Fit H and G of the two-parameter phase curve per (name, filt).

    Least squares of ``m1AU`` against ``H - 2.5 log10((1 - G) P1 + G P2)``,
    with ``P1 = exp(-3.33 tan(a/2)^0.63)``, ``P2 = exp(-1.87 tan(a/2)^1.22)``,
    ``a`` the phase angle and G in [0, 1]. For fixed G the best H is the mean of
    ``m1AU + 2.5 log10(...)`` over the group, and the squared error is n times
    its variance.

    A coarse grid over [0, 1] picks the basin. Each further step needs five sums
    per group: they give the best G of the curve's tangent (Gauss-Newton), kept
    inside [0, 1], and H and the variance there. All sums are partial first, so no
    group is gathered in one task. Groups with fewer than ``min_rows`` rows are
    skipped. Columns ``name, filt, n, H, G, rms``.
    """
    keys = ["name", "filt"]
    t = F.tan(F.radians(F.col("SOE")) / F.lit(2.0))
    rows = cut_lineage(
        named.where(F.col("name").isNotNull() & F.col("m1AU").isNotNull() & F.col("SOE").isNotNull())
        .select(*keys, "m1AU", F.exp(F.lit(-3.33) * F.pow(t, F.lit(0.63))).alias("_p1"),
                F.exp(F.lit(-1.87) * F.pow(t, F.lit(1.22))).alias("_p2")))

    grid = [k / (coarse_points - 1) for k in range(coarse_points)]
    spread = [F.struct(F.var_pop(F.col("m1AU") + F.lit(2.5) * F.log10(_hg_flux(F.lit(g)))).alias("v"),
                       F.lit(g).alias("G")) for g in grid]
    fit = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array_min(F.array(*spread))["G"].alias("G"))
           .where(F.col("n") >= min_rows).select(*keys, "G"))
    for _ in range(steps):
        flux = _hg_flux(F.col("G"))
        level = F.col("m1AU") + F.lit(2.5) * F.log10(flux)
        slope = F.lit(2.5 / math.log(10)) * (F.col("_p2") - F.col("_p1")) / flux
        sums = null_safe_join(rows, fit.select(*keys, "G"), keys).select(
            *keys, "G", level.alias("r"), slope.alias("d")).groupBy(*keys, "G").agg(
            F.count(F.lit(1)).alias("n"), F.avg("r").alias("r"), F.avg("d").alias("d"), F.var_pop("r").alias("vr"),
            F.var_pop("d").alias("vd"), F.covar_pop("r", "d").alias("c"))
        move = F.coalesce(-F.try_divide(F.col("c"), F.col("vd")), F.lit(0.0))
        move = F.least(F.greatest(move, -F.col("G")), F.lit(1.0) - F.col("G"))
        fit = sums.withColumn("_m", move).select(
            *keys, "n", (F.col("r") + F.col("_m") * F.col("d")).alias("H"), (F.col("G") + F.col("_m")).alias("G"),
            F.sqrt(F.greatest(F.col("vr") + 2 * F.col("_m") * F.col("c") + F.col("_m") ** 2 * F.col("vd"), F.lit(0.0)))
            .alias("rms"))
    return fit


# ------------------------------------------------------- zero points


def station_zero_point_offsets(station_rows: DataFrame) -> DataFrame:
    """Per band, station zero points z from ``m1AU = h(name) + z(station)``.

    Least squares with one free magnitude per object and the constraint
    that a band's station zero points sum to 0. The object terms are
    eliminated exactly: with per-object counts n_os and sums S_os,

        A[s, t] = sum_o (n_os [s = t] - n_os n_ot / n_o)
        b[s]    = sum_o (S_os - n_os S_o / n_o)

    and ``A z = b`` with ``sum z = 0``. Each object contributes at most one
    term per station pair, so everything up to the solve is a grouped
    aggregation; the solve is one bordered system of stations-by-stations
    per band. Columns ``filt, station, z, n``.
    """
    rows = station_rows.where(F.col("m1AU").isNotNull())
    cell = rows.groupBy("filt", "name", "station").agg(
        F.count(F.lit(1)).alias("n_os"), F.sum("m1AU").alias("s_os"))
    per_obj = cell.groupBy("filt", "name").agg(
        F.sum("n_os").alias("n_o"), F.sum("s_os").alias("s_o"),
        F.collect_list(F.struct("station", "n_os", "s_os")).alias("_cells"))
    a = per_obj.select("filt", "n_o", F.explode("_cells").alias("_s"), "_cells")
    a = a.select("filt", "n_o", "_s", F.explode("_cells").alias("_t"))
    a_terms = a.groupBy("filt", F.col("_s.station").alias("s"),
                        F.col("_t.station").alias("t")).agg(
        F.sum(F.when(F.col("_s.station") == F.col("_t.station"), F.col("_s.n_os"))
              .otherwise(F.lit(0)).cast("double")
              - F.col("_s.n_os") * F.col("_t.n_os") / F.col("n_o")).alias("a"))
    b_terms = per_obj.select("filt", "n_o", "s_o", F.explode("_cells").alias("_s")).groupBy(
        "filt", F.col("_s.station").alias("s")).agg(
        F.sum(F.col("_s.s_os") - F.col("_s.n_os") * F.col("s_o") / F.col("n_o")).alias("b"),
        F.sum("_s.n_os").alias("n"))
    system = (a_terms.select("filt", "s", "t", "a", F.lit(None).cast("double").alias("b"),
                             F.lit(None).cast("bigint").alias("n"))
              .unionByName(b_terms.select("filt", "s", F.lit(None).cast("string").alias("t"),
                                          F.lit(None).cast("double").alias("a"), "b", "n")))
    schema = T.StructType([
        T.StructField("filt", T.StringType()), T.StructField("station", T.StringType()),
        T.StructField("z", T.DoubleType()), T.StructField("n", T.LongType())])

    def _solve_zero_points(pdf):
        """Solve one band's bordered normal equations (a handful of stations)."""
        import numpy as np
        import pandas as pd

        filt = pdf["filt"].iloc[0]
        rhs = pdf[pdf["t"].isna()]
        stations = sorted(rhs["s"].tolist())
        k = len(stations)
        index = {s: i for i, s in enumerate(stations)}
        kkt = np.zeros((k + 1, k + 1))
        vec = np.zeros(k + 1)
        for s, t, a in pdf[pdf["t"].notna()][["s", "t", "a"]].itertuples(index=False):
            kkt[index[s], index[t]] = a
        kkt[:k, k] = 1.0
        kkt[k, :k] = 1.0
        for s, b in rhs[["s", "b"]].itertuples(index=False):
            vec[index[s]] = b
        solution = np.linalg.lstsq(kkt, vec, rcond=None)[0][:k]
        counts = dict(zip(rhs["s"], rhs["n"]))
        return pd.DataFrame({
            "filt": [filt] * k, "station": stations, "z": solution,
            "n": [int(counts[s]) for s in stations]})

    # The solver is defined inside so it travels with the task by value.
    return system.groupBy("filt").applyInPandas(_solve_zero_points, schema)


def object_colours(named: DataFrame) -> DataFrame:
    """Per object: median reduced magnitude in each band and the c - o colour.

    Uses named detections with a reduced magnitude ``m1AU`` in band ``o`` or
    ``c``; an object needs both bands. The colour index separates broad
    composition classes. Exact medians whose buffers hold one count per
    distinct value, so the busiest object aggregates map-side.
    Columns ``name, n_o, n_c, median_o, median_c, colour_c_minus_o``.
    """
    rows = named.where(F.col("name").isNotNull() & F.col("m1AU").isNotNull()
                       & F.col("filt").isin("o", "c"))
    is_o, is_c = F.col("filt") == "o", F.col("filt") == "c"
    agg = rows.groupBy("name").agg(
        F.count_if(is_o).alias("n_o"), F.count_if(is_c).alias("n_c"),
        F.median(F.when(is_o, F.col("m1AU"))).alias("median_o"),
        F.median(F.when(is_c, F.col("m1AU"))).alias("median_c"))
    return agg.where((F.col("n_o") > 0) & (F.col("n_c") > 0)).select(
        "name", "n_o", "n_c", "median_o", "median_c",
        (F.col("median_c") - F.col("median_o")).alias("colour_c_minus_o"))


def brightness_outbursts(named: DataFrame, rise: float = 0.3, nights: int = 2) -> DataFrame:
    """Runs of observed nights on which an object stayed brighter than predicted.

    A detection's excess is V - m less the median of V - m of its object and band,
    which takes out a wrong absolute magnitude. The gain of a night is the median
    excess, in mag. Successive observed nights that all gain more than ``rise``
    form an outburst if there are at least ``nights`` of them; nights without
    detections don't end it. Returns ``name, first_night, last_night, n_nights,
    n_points, peak_gain``. Identical rows count once.
    """
    rows = (named.where("name is not null and m is not null and V is not null").distinct()
            .select("name", "filt", night_of_mjd("MJD_obs").alias("night"), (F.col("V") - F.col("m")).alias("above")))
    usual = rows.groupBy("name", "filt").agg(F.median("above").alias("usual"))
    nightly = (null_safe_join(rows, usual, ["name", "filt"])
               .groupBy("name", "night").agg(F.round(F.median(F.col("above") - F.col("usual")), 6).alias("gain"),
                                             F.count("*").alias("n")))
    # Quiet nights before a bright one number its run: they don't change inside it.
    so_far = Window.partitionBy("name").orderBy("night")
    quiet = F.sum(F.when(F.col("gain") > rise, 0).otherwise(1)).over(so_far)
    runs = nightly.withColumn("run", quiet).where(F.col("gain") > rise)
    return (runs.groupBy("name", "run").agg(
        F.min("night").alias("first_night"), F.max("night").alias("last_night"), F.count("*").alias("n_nights"),
        F.sum("n").alias("n_points"), F.max("gain").alias("peak_gain")).where(F.col("n_nights") >= nights).drop("run"))


# SQL statements of what the photometric summaries return (see common.SQL_BASE).

PER_BAND_MAGNITUDE_STATS_SQL = with_base("""
SELECT name, station, filt, count(m) AS n, avg(m) AS mean_m, stddev_samp(m) AS std_m,
       min(m) AS min_m, max(m) AS max_m, avg(dm) AS mean_dm
FROM station_rows GROUP BY name, station, filt
""")

PHASE_CURVE_BINS_SQL = with_base("""
SELECT name, filt, CAST(floor("SOE") AS INTEGER) AS phase_bin, count(*) AS n,
       avg("m1AU") AS "mean_m1AU", min("m1AU") AS "min_m1AU", max("m1AU") AS "max_m1AU"
FROM named WHERE name IS NOT NULL AND "SOE" IS NOT NULL AND "m1AU" IS NOT NULL
GROUP BY 1, 2, 3
""")


OBJECT_COLOURS_SQL = with_base("""
SELECT name, n_o, n_c, median_o, median_c, median_c - median_o AS colour_c_minus_o
FROM (
    SELECT name, count(*) FILTER (WHERE filt = 'o') AS n_o,
           count(*) FILTER (WHERE filt = 'c') AS n_c,
           median("m1AU") FILTER (WHERE filt = 'o') AS median_o,
           median("m1AU") FILTER (WHERE filt = 'c') AS median_c
    FROM named WHERE name IS NOT NULL AND "m1AU" IS NOT NULL AND filt IN ('o', 'c')
    GROUP BY name
) WHERE n_o > 0 AND n_c > 0
""")

BRIGHTNESS_OUTBURSTS_SQL = with_base("""
WITH rows_once AS (
    SELECT DISTINCT * FROM named WHERE name IS NOT NULL AND m IS NOT NULL AND "V" IS NOT NULL
), excess AS (
    SELECT name, CAST(floor("MJD_obs") AS BIGINT) AS night,
           "V" - m - median("V" - m) OVER (PARTITION BY name, filt) AS e
    FROM rows_once
), nightly AS (
    SELECT name, night, round(median(e), 6) AS gain, count(*) AS n FROM excess GROUP BY name, night
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY night)
              - row_number() OVER (PARTITION BY name, gain > 0.3 ORDER BY night) AS run
    FROM nightly
)
SELECT name, min(night) AS first_night, max(night) AS last_night, count(*) AS n_nights,
       CAST(sum(n) AS BIGINT) AS n_points, max(gain) AS peak_gain
FROM numbered WHERE gain > 0.3 GROUP BY name, run HAVING count(*) >= 2
""")
