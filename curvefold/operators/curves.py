"""Per-station light curves and partner-survey curves.

A light curve is one row per object (and station) whose array columns hold
one element per detection, all aligned: index i of every array describes
one detection. Work stays on flat rows for as long as possible (station
decoding, band encoding, the crossmatch, the ephemeris join) and arrays are
built once, by a single ``groupBy`` that collects one struct per detection
and sorts it, so nulls keep their place and the arrays cannot drift apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.codebook import (
    CATALOG_COLUMNS,
    CURVE_COLUMNS,
    EPHEMERIS_COLUMNS,
    PARTNER_CURVE_COLUMNS,
    PARTNER_STATION,
    STATION_PREFIXES,
)
from curvefold.functions import (
    decode_station,
    encode_band,
    is_station_prefix,
    misaligned,
    mjd_to_jd,
    normalise_name,
    spherical_offsets,
)
from curvefold.operators.common import with_base


def filter_station(df: DataFrame, prefixes=STATION_PREFIXES) -> DataFrame:
    """Keep detections taken at a known primary station (pushable prefix test)."""
    return df.where(is_station_prefix("obs", prefixes))


def station_detections(named: DataFrame, prefixes=STATION_PREFIXES) -> DataFrame:
    """Named detections at the primary stations, with their IAU ``station``."""
    return (filter_station(named.where(F.col("name").isNotNull()), prefixes)
            .withColumn("station", decode_station("obs", prefixes)))


def filter_has_ephemerides(partner: DataFrame) -> DataFrame:
    """Keep partner objects whose predicted RA array is not null (empty passes)."""
    return partner.where(F.col("RA").isNotNull())


def filter_aligned_arrays(partner: DataFrame,
                          columns: Sequence[str] = ("cra", "cdec", "RA", "DEC")) -> DataFrame:
    """Keep rows whose given arrays are all non-null and of equal length."""
    return partner.where(~misaligned(*columns))


def partner_keys(partner: DataFrame) -> DataFrame:
    """Normalised names of partner objects that have predicted positions."""
    return filter_has_ephemerides(partner).select(normalise_name("name").alias("name"))


def crossmatch_objects(df: DataFrame, partner: DataFrame) -> DataFrame:
    """Keep rows whose object the partner survey also has (by name).

    A left semi-join: it adds no column and never multiplies rows, even when
    the partner lists an object twice. Applied to flat detections, before
    any grouping, so objects the partner lacks are never shuffled.
    """
    return df.join(partner_keys(partner), on="name", how="left_semi")


def curve_point_fields(strict_bands: bool = True) -> list[Column]:
    """The per-detection values of a station light curve, in sort order."""
    return [
        mjd_to_jd("MJD_obs").alias("cjd_obs"),
        mjd_to_jd("MJD_lc").alias("cjd_lc"),
        F.col("m").alias("cmagpsf"),
        F.col("dm").alias("csigmapsf"),
        F.col("ra").alias("cra"),
        F.col("dec").alias("cdec"),
        F.col("tol").alias("ctol"),
        F.col("SOE").alias("cSOE"),
        F.col("dx").alias("cdx"),
        F.col("dy").alias("cdy"),
        encode_band("filt", strict=strict_bands).alias("cfid"),
        F.col("station").alias("ciauobs"),
    ]


def curve_points(station_rows: DataFrame, strict_bands: bool = True) -> DataFrame:
    """Flat light-curve points: ``name, station`` plus the curve columns."""
    return station_rows.select("name", "station", *curve_point_fields(strict_bands))


def unique_ephemerides(ephemerides: DataFrame, on_conflict: str = "first") -> DataFrame:
    """One ephemeris row per ``(name, station, jd_obs)``.

    Identical rows collapse. When one key still has two different rows,
    ``on_conflict`` decides: ``"first"`` keeps the smallest row (by the columns
    in order, nulls last), ``"fail"`` fails the job (checked inside the
    aggregation, not as a separate job), ``"null"`` leaves that point without
    a prediction (an ambiguous prediction is never attached). A key has one or two rows, so collecting its
    distinct rows keeps this one partial-then-final hash aggregation (a
    min/max of structs would force a sort of the whole table).
    """
    if on_conflict not in ("fail", "null", "first"):
        raise ValueError(f"unknown on_conflict: {on_conflict}")
    row = F.struct(*[F.col(c) for c in EPHEMERIS_COLUMNS])
    agg = ephemerides.groupBy("name", "station", "jd_obs").agg(
        F.collect_set(row).alias("_rows"))
    conflict = F.array_size("_rows") > 1
    chosen = F.get(F.col("_rows"), 0)
    if on_conflict == "fail":
        chosen = F.when(
            conflict,
            F.raise_error(F.concat(F.lit("two ephemerides for one point of "), F.col("name"))),
        ).otherwise(chosen)
    elif on_conflict == "null":
        chosen = F.when(~conflict, chosen)
    else:
        # A missing value comes after any other.
        chosen = F.array_min(F.transform("_rows", lambda r: F.struct(*[
            x for c in EPHEMERIS_COLUMNS for x in (r[c].isNull().alias(f"_no_{c}"), r[c].alias(c))])))
    return agg.select("name", "station", "jd_obs", chosen.alias("_e")).select(
        "name", "station", "jd_obs", *[F.col("_e")[c].alias(c) for c in EPHEMERIS_COLUMNS])


def join_point_ephemerides(points: DataFrame, ephemerides: DataFrame,
                           on_conflict: str = "first") -> DataFrame:
    """Left-join flat points to their ephemeris on name, station and exact JD.

    Unmatched points keep null geometry; the ephemeris side has one row per
    key, so no point is multiplied.
    """
    eph = unique_ephemerides(ephemerides, on_conflict).withColumnRenamed("jd_obs", "cjd_obs")
    return points.join(eph, on=["name", "station", "cjd_obs"], how="left")


# Length of the slices that long light curves are sorted and stored in.
SLICE_DAYS = 180.0


def time_slice(jd: Column, slice_days: float = SLICE_DAYS) -> Column:
    """Number of the slice that holds a time; -1 for a missing time."""
    return F.coalesce(F.floor(jd / F.lit(slice_days)), F.lit(-1)).cast("bigint")


def light_curve_slices(points: DataFrame, keys: Sequence[str] = ("name", "station"),
                       columns: Sequence[str] = CURVE_COLUMNS, slice_days: float = SLICE_DAYS) -> DataFrame:
    """Group flat points into one row per key and ``slice``, with one array per column.

    All columns go into one struct per point, the structs are collected and
    sorted (by the columns in order, nulls first), and each array is a field
    of the sorted structs, so arrays stay aligned and nulls stay in place. A
    busy object has many slices, but none is longer than ``slice_days``.
    """
    point = F.struct(*[F.col(c) for c in columns])
    slices = (points.groupBy(*keys, time_slice(F.col("cjd_obs"), slice_days).alias("slice"))
              .agg(F.sort_array(F.collect_list(point)).alias("_pts")))
    return slices.select(*keys, "slice", *[F.col("_pts")[c].alias(c) for c in columns])


def collect_light_curves(points: DataFrame, keys: Sequence[str] = ("name", "station"),
                         columns: Sequence[str] = CURVE_COLUMNS, slice_days: float = SLICE_DAYS) -> DataFrame:
    """Group flat points into one row per key with one array per column.

    The slices of a key (see :func:`light_curve_slices`) are put one after
    another. They rise with the time, so this equals one sort of the curve, but
    no task sorts all points of a busy object.
    """
    part = F.struct("slice", F.struct(*[F.col(c) for c in columns]).alias("part"))
    whole = light_curve_slices(points, keys, columns, slice_days).groupBy(*keys).agg(
        F.sort_array(F.collect_list(part))["part"].alias("_parts"))
    return whole.select(*keys, *[F.flatten(F.col("_parts")[c]).alias(c) for c in columns])


def build_station_light_curves(named: DataFrame, partner: DataFrame,
                               ephemerides: DataFrame | None = None,
                               prefixes=STATION_PREFIXES,
                               strict_bands: bool = True,
                               on_conflict: str = "first") -> DataFrame:
    """Per-(name, station) light curves of objects the partner also has.

    Flat plan: named detections at the primary stations, semi-joined with
    the partner's names, optionally left-joined to ephemerides on the exact
    JD of each point, then grouped. Columns: ``name, station``, the 12 curve
    arrays, and the 10 ephemeris arrays when ``ephemerides`` is given.
    """
    points = curve_points(crossmatch_objects(station_detections(named, prefixes), partner),
                          strict_bands)
    if ephemerides is None:
        return collect_light_curves(points, ("name", "station"), CURVE_COLUMNS)
    return curves_with_ephemerides(points, ephemerides, on_conflict)


def curves_with_ephemerides(points: DataFrame, ephemerides: DataFrame,
                            on_conflict: str = "first") -> DataFrame:
    """Light curves with ephemeris arrays from flat points, joined before grouping."""
    joined = join_point_ephemerides(points, ephemerides, on_conflict)
    return collect_light_curves(joined, ("name", "station"),
                                list(CURVE_COLUMNS) + list(EPHEMERIS_COLUMNS))


def prepare_partner_curves(partner: DataFrame, station: str = PARTNER_STATION,
                           scale: float = 1.0) -> DataFrame:
    """Clean partner-survey curves as a station light curve.

    Keeps rows whose cra, cdec, RA and DEC are non-null and equally long;
    names get '_' for every space; ``cjd`` becomes ``cjd_obs``; ``cdx, cdy``
    are the offsets in arcseconds from observed to predicted positions;
    ``ciauobs`` repeats the station code once per point. A narrow map-only
    plan: no shuffle.
    """
    kept = filter_aligned_arrays(filter_has_ephemerides(partner))
    with_offsets = kept.withColumn(
        "_off", spherical_offsets(ra="cra", dec="cdec", ra_target="RA", dec_target="DEC",
                                  scale=scale))
    return with_offsets.select(
        normalise_name("name").alias("name"),
        F.col("cjd").alias("cjd_obs"),
        "cmagpsf", "csigmapsf", "cfid", "cra", "cdec",
        F.col("_off.dx").alias("cdx"),
        F.col("_off.dy").alias("cdy"),
        F.array_repeat(F.lit(station), F.array_size("cra")).alias("ciauobs"),
    ).select("name", *PARTNER_CURVE_COLUMNS)


def misaligned_partner_curves(partner: DataFrame) -> DataFrame:
    """Partner rows with predictions whose position arrays differ in length.

    Columns ``name, n_cra, n_cdec, n_ra, n_dec`` (null for a null array).
    """
    bad = filter_has_ephemerides(partner).where(misaligned("cra", "cdec", "RA", "DEC"))
    return bad.select(
        "name",
        F.array_size("cra").alias("n_cra"),
        F.array_size("cdec").alias("n_cdec"),
        F.array_size("RA").alias("n_ra"),
        F.array_size("DEC").alias("n_dec"),
    )


def partner_without_ephemerides(partner: DataFrame) -> DataFrame:
    """Partner rows whose RA array is null: ``name, n_points``."""
    return partner.where(F.col("RA").isNull()).select(
        "name", F.array_size("cjd").alias("n_points"))


def partner_points(prepared: DataFrame) -> DataFrame:
    """Prepared partner curves as flat points, one row per element.

    Columns ``name, station, pos`` and the prepared curve columns' elements.
    A curve has one point per element of its (non-null) ``cra`` array; the
    other arrays are read at the same index, so a null or shorter array
    gives nulls, never a shifted value or a lost point.
    """
    cols = [c for c in PARTNER_CURVE_COLUMNS]
    exploded = prepared.select("*", F.posexplode("cra").alias("pos", "_cra"))
    return exploded.select(
        "name", F.lit(PARTNER_STATION).alias("station"), "pos",
        *[F.get(F.col(c), F.col("pos")).alias(c) for c in cols])


def sample_whole_objects(named: DataFrame, n: int = 100) -> DataFrame:
    """All named detections of the ``n`` smallest names, whole objects only.

    The name list is a top-n (a distributed partial sort per partition, then
    a merge), so its size is bounded by ``n`` and it is broadcast to the
    semi-join.
    """
    names = (named.where(F.col("name").isNotNull()).select("name").distinct()
             .orderBy("name").limit(n))
    cols = [c for c in CATALOG_COLUMNS] + ["name"]
    return named.join(F.broadcast(names), on="name", how="left_semi").select(*cols)


# SQL statements of what the curve queries return (see common.SQL_BASE).

_POINT_ORDER = ('"MJD_obs" + 2400000.5 NULLS FIRST, "MJD_lc" + 2400000.5 NULLS FIRST, '
                'm NULLS FIRST, dm NULLS FIRST, ra NULLS FIRST, dec NULLS FIRST, '
                'tol NULLS FIRST, "SOE" NULLS FIRST, dx NULLS FIRST, dy NULLS FIRST, '
                'filt NULLS FIRST')

_CURVE_LISTS = (
    f'list("MJD_obs" + 2400000.5 ORDER BY {_POINT_ORDER}) AS cjd_obs, '
    f'list("MJD_lc" + 2400000.5 ORDER BY {_POINT_ORDER}) AS cjd_lc, '
    f'list(m ORDER BY {_POINT_ORDER}) AS cmagpsf, '
    f'list(dm ORDER BY {_POINT_ORDER}) AS csigmapsf, '
    f'list(ra ORDER BY {_POINT_ORDER}) AS cra, '
    f'list(dec ORDER BY {_POINT_ORDER}) AS cdec, '
    f'list(tol ORDER BY {_POINT_ORDER}) AS ctol, '
    f'list("SOE" ORDER BY {_POINT_ORDER}) AS "cSOE", '
    f'list(dx ORDER BY {_POINT_ORDER}) AS cdx, '
    f'list(dy ORDER BY {_POINT_ORDER}) AS cdy, '
    f"list(CAST(CASE filt WHEN 'o' THEN 3 WHEN 'c' THEN 4 END AS INTEGER) "
    f'ORDER BY {_POINT_ORDER}) AS cfid, '
    f'list(station ORDER BY {_POINT_ORDER}) AS ciauobs')

BUILD_STATION_LIGHT_CURVES_SQL = with_base(f"""
SELECT name, station, {_CURVE_LISTS}
FROM station_points GROUP BY name, station
""")

_EPHEMERIS_FIELDS = ('"RA"', '"DEC"', '"Phase"', '"Elong"', "px", "py", "pz", "vx", "vy", "vz")

# One ephemeris per key: the first by its values, missing ones last.
_UNIQUE_EPHEMERIDES = ("unique_eph AS (SELECT * FROM (SELECT *, row_number() OVER ("
                       "PARTITION BY name, station, jd_obs ORDER BY "
                       + ", ".join(f"{f} NULLS LAST" for f in _EPHEMERIS_FIELDS)
                       + ") AS nth FROM ephemerides) WHERE nth = 1)")

ATTACH_EPHEMERIDES_SQL = with_base(f""", {_UNIQUE_EPHEMERIDES},
pts AS (
    SELECT p.*, {', '.join(f'e.{f} AS "e_{f.strip(chr(34))}"' for f in _EPHEMERIS_FIELDS)}
    FROM station_points p LEFT JOIN unique_eph e
      ON e.name = p.name AND e.station = p.station AND e.jd_obs = p."MJD_obs" + 2400000.5
)
SELECT name, station, {_CURVE_LISTS},
       {', '.join(f'list("e_{f.strip(chr(34))}" ORDER BY {_POINT_ORDER}) AS {f}'
                  for f in _EPHEMERIS_FIELDS)}
FROM pts GROUP BY name, station
""")

PARTNER_POINT_OFFSETS = """
partner_offsets AS (
    SELECT *, degrees(atan2(y, x)) * 3600 AS dx, degrees(atan2(z, sqrt(x * x + y * y))) * 3600 AS dy
    FROM (
        SELECT *, cos(d1) * cos(dd) * cos(d0) + sin(d1) * sin(d0) AS x,
               cos(d1) * sin(dd) AS y,
               sin(d1) * cos(d0) - cos(d1) * cos(dd) * sin(d0) AS z
        FROM (SELECT *, radians(ra_t - ra) AS dd, radians(dec) AS d0, radians(dec_t) AS d1
              FROM partner_points_rid)
    )
)"""

PREPARE_PARTNER_CURVES_SQL = with_base(""",
partner_rid AS (SELECT *, row_number() OVER () AS rid FROM partner_prepared),
partner_points_rid AS (
    SELECT rid, name, cjd, cmagpsf, csigmapsf, cfid, cra, cdec, i, cra[i] AS ra, cdec[i] AS dec,
           ra_p[i] AS ra_t, dec_p[i] AS dec_t
    FROM (SELECT *, unnest(generate_series(1, len(cra))) AS i FROM partner_rid)
),""" + PARTNER_POINT_OFFSETS + """
SELECT any_value(name) AS name, any_value(cjd) AS cjd_obs, any_value(cmagpsf) AS cmagpsf,
       any_value(csigmapsf) AS csigmapsf, any_value(cfid) AS cfid, any_value(cra) AS cra,
       any_value(cdec) AS cdec, list(dx ORDER BY i) AS cdx, list(dy ORDER BY i) AS cdy,
       list('I41' ORDER BY i) AS ciauobs
FROM partner_offsets GROUP BY rid
UNION ALL
SELECT name, cjd, cmagpsf, csigmapsf, cfid, cra, cdec, [], [], [] FROM partner_prepared
WHERE len(cra) = 0
""")

PARTNER_POSITION_OFFSETS_SQL = with_base(""",
partner_points_rid AS (
    SELECT name, i, cjd[i] AS jd_obs, cra[i] AS ra, cdec[i] AS dec, ra_p[i] AS ra_t,
           dec_p[i] AS dec_t
    FROM partner_index
),""" + PARTNER_POINT_OFFSETS + """
SELECT name, CAST(i - 1 AS INTEGER) AS pos, jd_obs, dx AS cdx, dy AS cdy,
       sqrt(dx * dx + dy * dy) AS sep
FROM partner_offsets
""")

MISALIGNED_PARTNER_CURVES_SQL = with_base("""
SELECT name, CAST(len(cra) AS INTEGER) AS n_cra, CAST(len(cdec) AS INTEGER) AS n_cdec,
       CAST(len("RA") AS INTEGER) AS n_ra, CAST(len("DEC") AS INTEGER) AS n_dec
FROM partner_curves
WHERE "RA" IS NOT NULL AND (cra IS NULL OR cdec IS NULL OR "DEC" IS NULL
      OR len(cra) <> len(cdec) OR len(cra) <> len("RA") OR len(cra) <> len("DEC"))
""")

PARTNER_WITHOUT_EPHEMERIDES_SQL = with_base("""
SELECT name, CAST(len(cjd) AS INTEGER) AS n_points FROM partner_curves WHERE "RA" IS NULL
""")

SAMPLE_WHOLE_OBJECTS_SQL = with_base("""
SELECT "MJD_obs", "MJD_lc", "H", dm, filt, m, "V", "m1AU", delta, "R", "SOE", phi0, phi1,
       x, y, obs, kast, ra, dec, dx, dy, tol, name
FROM named
WHERE name IN (SELECT DISTINCT name FROM named WHERE name IS NOT NULL ORDER BY name LIMIT 100)
""")

# Merged light curves as flat points in their array order: station blocks in
# the order T05, T08, W68, M22, I41, each block in its own order.
MERGED_POINT_ROWS = f""", {_UNIQUE_EPHEMERIDES},
ranked_points AS (
    SELECT *, row_number() OVER (PARTITION BY name, station ORDER BY {_POINT_ORDER}) AS k
    FROM station_points
), primary_pts AS (
    SELECT p.name, CASE p.station WHEN 'T05' THEN 1 WHEN 'T08' THEN 2 WHEN 'W68' THEN 3
                                  ELSE 4 END AS rank,
           CAST(NULL AS DOUBLE[]) AS blk, p.k,
           p."MJD_obs" + 2400000.5 AS cjd_obs, p."MJD_lc" + 2400000.5 AS cjd_lc,
           p.m AS cmagpsf, p.dm AS csigmapsf, p.ra AS cra, p.dec AS cdec, p.tol AS ctol,
           p."SOE" AS "cSOE", p.dx AS cdx, p.dy AS cdy,
           CAST(CASE p.filt WHEN 'o' THEN 3 WHEN 'c' THEN 4 END AS INTEGER) AS cfid,
           p.station AS ciauobs,
           {', '.join(f'e.{f} AS "e_{f.strip(chr(34))}"' for f in _EPHEMERIS_FIELDS)}
    FROM ranked_points p LEFT JOIN unique_eph e
      ON e.name = p.name AND e.station = p.station AND e.jd_obs = p."MJD_obs" + 2400000.5
), partner_rid AS (SELECT *, row_number() OVER () AS rid FROM partner_prepared),
partner_points_rid AS (
    SELECT rid, name, cjd, cmagpsf AS mags, csigmapsf AS sigs, cfid AS fids, i,
           cra[i] AS ra, cdec[i] AS dec, ra_p[i] AS ra_t, dec_p[i] AS dec_t
    FROM (SELECT *, unnest(generate_series(1, len(cra))) AS i FROM partner_rid)
),{PARTNER_POINT_OFFSETS},
partner_pts AS (
    SELECT name, 5 AS rank, cjd AS blk, rid * 100000000 + i AS k,
           cjd[i] AS cjd_obs, CAST(NULL AS DOUBLE) AS cjd_lc, mags[i] AS cmagpsf,
           sigs[i] AS csigmapsf, ra AS cra, dec AS cdec, CAST(NULL AS DOUBLE) AS ctol,
           CAST(NULL AS DOUBLE) AS "cSOE", dx AS cdx, dy AS cdy, fids[i] AS cfid,
           'I41' AS ciauobs,
           {', '.join(f'CAST(NULL AS DOUBLE) AS "e_{f.strip(chr(34))}"' for f in _EPHEMERIS_FIELDS)}
    FROM partner_offsets
), merged_rows AS (
    SELECT * FROM primary_pts UNION ALL SELECT * FROM partner_pts
), merged_ordered AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY rank, blk NULLS FIRST, k) - 1 AS pos
    FROM merged_rows
)"""

_MERGED_LISTS = ", ".join(
    [f"list({c} ORDER BY pos) AS {c}" for c in (
        "cjd_obs", "cjd_lc", "cmagpsf", "csigmapsf", "cra", "cdec", "ctol", '"cSOE"', "cdx",
        "cdy", "cfid", "ciauobs")]
    + [f'list("e_{f.strip(chr(34))}" ORDER BY pos) AS {f}' for f in _EPHEMERIS_FIELDS])

MERGE_SURVEYS_SQL = with_base(MERGED_POINT_ROWS + f"""
SELECT name, {_MERGED_LISTS} FROM merged_ordered GROUP BY name
""")

FLATTEN_MERGED_CURVES_SQL = with_base(MERGED_POINT_ROWS + """
SELECT name, CAST(pos AS INTEGER) AS pos, ciauobs AS station, cjd_obs AS jd_obs,
       cjd_lc AS jd_lc, cmagpsf AS mag, csigmapsf AS sigma, cfid AS fid, cra AS ra,
       cdec AS dec, cdx AS dx, cdy AS dy, "e_RA" AS ra_eph, "e_DEC" AS dec_eph
FROM merged_ordered
""")

# Merged points that a fit may use, per name in order of time, then station.
CLEAN_POINT_ROWS = MERGED_POINT_ROWS + """, judged AS (
    SELECT * FROM merged_rows
    WHERE cjd_obs IS NOT NULL AND cmagpsf IS NOT NULL AND cfid IS NOT NULL
      AND NOT coalesce(sqrt(cdx * cdx + cdy * cdy) > ctol, false)
), spaced AS (
    SELECT *, cjd_obs - lag(cjd_obs) OVER (
        PARTITION BY name, ciauobs ORDER BY cjd_obs, csigmapsf NULLS LAST, cmagpsf, cjd_lc NULLS LAST,
        cra NULLS LAST, cdec NULLS LAST, ctol NULLS LAST, "cSOE" NULLS LAST, cdx NULLS LAST, cdy NULLS LAST,
        cfid) AS gap
    FROM judged
), merged_ordered_clean AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY cjd_obs, ciauobs) AS pos
    FROM spaced WHERE gap IS NULL OR gap > 1.0 / 86400
)
"""

CLEAN_MERGED_CURVES_SQL = with_base(CLEAN_POINT_ROWS + f"""
SELECT name, {_MERGED_LISTS} FROM merged_ordered_clean GROUP BY name
""")
