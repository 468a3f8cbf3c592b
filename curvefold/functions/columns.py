"""Column-to-column functions built only from Spark built-ins.

They stay inside the JVM (no Python workers), so Catalyst can fold
constants and push them into whole-stage code generation. Array forms use
higher-order functions (``transform``), element forms plain expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvefold.codebook import (
    BAND_IDS,
    JD_MINUS_MJD,
    MJD_UNIX_EPOCH,
    OFFSET_SCALE,
    STATION_PREFIXES,
)

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: Mapping) -> Column:
    """A constant map column from a Python mapping, for code-book lookups."""
    parts: list[Column] = []
    for key, value in mapping.items():
        parts.extend([F.lit(key), F.lit(value)])
    return F.create_map(*parts)


# ---------------------------------------------------------------- time


def mjd_to_jd(mjd: ColumnOrName) -> Column:
    """Modified Julian Date to Julian Date (adds 2400000.5 days)."""
    return _col(mjd) + F.lit(JD_MINUS_MJD)


def mjd_to_jd_array(mjds: ColumnOrName) -> Column:
    """Element-wise MJD to JD on an array; null stays null, [] stays []."""
    return F.transform(_col(mjds), lambda x: x + F.lit(JD_MINUS_MJD))


def night_of_mjd(mjd: ColumnOrName) -> Column:
    """Observing night: the integer part of the MJD, as a bigint."""
    return F.floor(_col(mjd)).cast("bigint")


def night_of_jd(jd: ColumnOrName) -> Column:
    """Observing night of a Julian Date: floor(JD - 2400000.5)."""
    return F.floor(_col(jd) - F.lit(JD_MINUS_MJD)).cast("bigint")


def month_of_mjd(mjd: ColumnOrName) -> Column:
    """Calendar month 'YYYY-MM' of an MJD, with MJD 40587 = 1970-01-01.

    Goes through a date, not a timestamp, so the session time zone cannot
    shift the result.
    """
    days = F.floor(_col(mjd) - F.lit(MJD_UNIX_EPOCH)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def mjd_of_timestamp(ts: ColumnOrName) -> Column:
    """An instant as MJD: seconds since the Unix epoch / 86400 + 40587."""
    return F.unix_micros(_col(ts)) / F.lit(86400e6) + F.lit(MJD_UNIX_EPOCH)


# ---------------------------------------------------------- code books


def station_prefix(obs: ColumnOrName) -> Column:
    """First two characters of an exposure id: the station prefix."""
    return F.substring(_col(obs), 1, 2)


def decode_station(
    obs: ColumnOrName,
    prefixes: Mapping[str, str] = STATION_PREFIXES,
    strict: bool = False,
) -> Column:
    """IAU station code of an exposure id, from its two-character prefix.

    An unknown prefix gives null, or fails the job when ``strict``.
    """
    prefix = station_prefix(obs)
    code = F.try_element_at(literal_map(prefixes), prefix)
    if not strict:
        return code
    return F.when(prefix.isNotNull() & code.isNull(),
                  F.raise_error(F.concat(F.lit("unknown station prefix: "), prefix))
                  ).otherwise(code)


def decode_stations(obs: ColumnOrName, prefixes: Mapping[str, str] = STATION_PREFIXES,
                    strict: bool = True) -> Column:
    """Array form of :func:`decode_station`."""
    return F.transform(_col(obs), lambda x: decode_station(x, prefixes, strict))


def encode_band(filt: ColumnOrName, bands: Mapping[str, int] = BAND_IDS,
                strict: bool = True) -> Column:
    """Integer band id of a band letter ('o' is 3, 'c' is 4).

    A null letter gives null. An unknown letter fails the job when
    ``strict`` and gives null otherwise.
    """
    letter = _col(filt)
    fid = F.try_element_at(literal_map(bands), letter).cast("int")
    if not strict:
        return fid
    return F.when(letter.isNotNull() & fid.isNull(),
                  F.raise_error(F.concat(F.lit("unknown band letter: "), letter))
                  ).otherwise(fid)


def encode_bands(filts: ColumnOrName, bands: Mapping[str, int] = BAND_IDS,
                 strict: bool = True) -> Column:
    """Array form of :func:`encode_band`."""
    return F.transform(_col(filts), lambda x: encode_band(x, bands, strict))


def is_station_prefix(obs: ColumnOrName, prefixes=STATION_PREFIXES) -> Column:
    """True when the exposure id starts with a known station prefix.

    Written as OR-ed ``startswith`` tests so Parquet can push it down.
    """
    c = _col(obs)
    test = None
    for p in prefixes:
        t = c.startswith(p)
        test = t if test is None else (test | t)
    return test


# -------------------------------------------------------------- names


def normalise_name(name: ColumnOrName) -> Column:
    """Canonical spelling of a partner-survey name: every space becomes '_'."""
    return F.translate(_col(name), " ", "_")


# ---------------------------------------------------------- astrometry


def spherical_offset(ra0: ColumnOrName, dec0: ColumnOrName, ra: ColumnOrName,
                     dec: ColumnOrName, scale: float = OFFSET_SCALE) -> Column:
    """East and north offsets, in arcseconds, from (ra0, dec0) to (ra, dec).

    Inputs are degrees. The target is rotated into a frame centred on the
    origin and its longitude and latitude there are the offsets, so the
    result is exact across RA = 0, near the poles and at wide separations.
    Returns ``struct<dx double, dy double>``; a null input gives null fields.
    """
    a0, d0 = F.radians(_col(ra0)), F.radians(_col(dec0))
    a, d = F.radians(_col(ra)), F.radians(_col(dec))
    delta = a - a0
    x = F.cos(d) * F.cos(delta) * F.cos(d0) + F.sin(d) * F.sin(d0)
    y = F.cos(d) * F.sin(delta)
    z = F.sin(d) * F.cos(d0) - F.cos(d) * F.cos(delta) * F.sin(d0)
    factor = F.lit(3600.0 * scale)
    return F.struct(
        (F.degrees(F.atan2(y, x)) * factor).alias("dx"),
        (F.degrees(F.atan2(z, F.hypot(x, y))) * factor).alias("dy"),
    )


def spherical_offsets(*, ra: ColumnOrName, dec: ColumnOrName, ra_target: ColumnOrName,
                      dec_target: ColumnOrName, scale: float = OFFSET_SCALE) -> Column:
    """Array form of :func:`spherical_offset`: ``array<struct<dx, dy>>``.

    Element i pairs index i of the four arrays; the arrays should have equal
    length (see :func:`misaligned`).
    """
    dec_c, rat_c, dect_c = _col(dec), _col(ra_target), _col(dec_target)
    return F.transform(
        _col(ra),
        lambda r, i: spherical_offset(r, F.get(dec_c, i), F.get(rat_c, i),
                                      F.get(dect_c, i), scale),
    )


def separation(dx: ColumnOrName, dy: ColumnOrName) -> Column:
    """Length of a residual vector, sqrt(dx^2 + dy^2)."""
    return F.sqrt(_col(dx) * _col(dx) + _col(dy) * _col(dy))


# --------------------------------------------------------------- arrays


def light_curve_length(arr: ColumnOrName) -> Column:
    """Number of points of a light-curve array (null for a null array)."""
    return F.array_size(_col(arr))


def filter_points_by_station(ciauobs: ColumnOrName, code: str) -> Column:
    """The elements of a station array equal to one station code."""
    return F.filter(_col(ciauobs), lambda x: x == F.lit(code))


def distinct_stations(ciauobs: ColumnOrName) -> Column:
    """The distinct non-null stations of a light curve."""
    return F.array_compact(F.array_distinct(_col(ciauobs)))


def misaligned(*arrays: ColumnOrName) -> Column:
    """True unless every array is non-null and all have the same length."""
    sizes = [F.array_size(_col(a)) for a in arrays]
    ok = None
    for s in sizes:
        t = s.isNotNull()
        ok = t if ok is None else (ok & t)
    for s in sizes[1:]:
        ok = ok & (s == sizes[0])
    return ~ok


def flag_misaligned(a: ColumnOrName, b: ColumnOrName) -> Column:
    """1 when two arrays differ in length (or one is null), otherwise 0."""
    return F.when(misaligned(a, b), F.lit(1)).otherwise(F.lit(0))


def null_array(length: ColumnOrName, element_type: str) -> Column:
    """An array of ``length`` nulls of the given element type."""
    return F.array_repeat(F.lit(None).cast(element_type), _col(length))
