"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

from curvefold.codebook import (
    CATALOG_COLUMNS,
    CURVE_COLUMNS,
    EPHEMERIS_COLUMNS,
    TEXT_COLUMNS,
)

_D = T.DoubleType()
_S = T.StringType()


def _catalog_fields() -> list[T.StructField]:
    return [T.StructField(c, _S if c in TEXT_COLUMNS else _D, True) for c in CATALOG_COLUMNS]


DETECTIONS = T.StructType(_catalog_fields())

NAMED_DETECTIONS = T.StructType(_catalog_fields() + [T.StructField("name", _S, True)])

CATALOG_LINES = T.StructType([
    T.StructField("file_name", _S, False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("line", _S, False),
])

DESIGNATIONS = T.StructType([
    T.StructField("alias", _S, False),
    T.StructField("name", _S, True),
])

EPHEMERIDES = T.StructType(
    [
        T.StructField("name", _S, False),
        T.StructField("station", _S, False),
        T.StructField("jd_obs", _D, False),
    ]
    + [T.StructField(c, _D, True) for c in EPHEMERIS_COLUMNS]
)

STATIONS = T.StructType([
    T.StructField("iau_code", _S, False),
    T.StructField("prefix", _S, True),
    T.StructField("survey", _S, False),
    T.StructField("site", _S, False),
    T.StructField("longitude", _D, False),
    T.StructField("latitude", _D, False),
    T.StructField("altitude_m", _D, False),
    T.StructField("first_night_mjd", T.IntegerType(), False),
])


def _array(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


def curve_element_type(column: str) -> T.DataType:
    """Element type of a light-curve array column."""
    if column == "cfid":
        return T.IntegerType()
    if column == "ciauobs":
        return _S
    return _D


PARTNER_CURVES = T.StructType(
    [
        T.StructField("name", _S, False),
        T.StructField("ssnamenr", _S, True),
        T.StructField("cjd", _array(_D), True),
        T.StructField("cmagpsf", _array(_D), True),
        T.StructField("csigmapsf", _array(_D), True),
        T.StructField("cfid", _array(T.IntegerType()), True),
        T.StructField("cra", _array(_D), True),
        T.StructField("cdec", _array(_D), True),
    ]
    + [T.StructField(c, _array(_D), True) for c in EPHEMERIS_COLUMNS]
)

MERGED_CURVES = T.StructType(
    [T.StructField("name", _S, True)]
    + [T.StructField(c, _array(curve_element_type(c)), True) for c in CURVE_COLUMNS]
    + [T.StructField(c, _array(_D), True) for c in EPHEMERIS_COLUMNS]
)
