"""Merging station light curves into one light curve per object.

The merge is a full outer merge on ``name``: every object of any station
survives, and each array is the concatenation of the object's station
blocks in station order (T05, T08, W68, M22, I41), each block keeping its
own element order. Instead of a chain of four outer joins it is one union
and one ``groupBy("name")``: blocks are collected with their station rank,
sorted, and flattened column by column. A column a block lacks is padded
with as many nulls as the block has points, so all arrays stay aligned.

Reports that only count or summarise points do not need the arrays at
all; :func:`merged_points` gives the same points as flat rows, which
aggregate map-side without gathering any object into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.codebook import MERGED_COLUMNS, STATION_ORDER
from curvefold.functions import null_array
from curvefold.schemas import curve_element_type


def station_rank(station, order: Sequence[str] = STATION_ORDER):
    """1-based position of a station code in the merge order (0 if absent)."""
    return F.array_position(F.array(*[F.lit(s) for s in order]), station)


def as_block(curves: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a curve dataset onto the merged columns, padding missing ones."""
    n = F.array_size("ciauobs")
    cols = []
    for c in columns:
        etype = curve_element_type(c)
        filler = null_array(n, etype.simpleString())
        if c in curves.columns:
            # An array that is too short or long for its block is cut or padded,
            # so that it can't shift the points of the blocks behind it.
            cols.append(F.when(F.array_size(c) == n, F.col(c))
                        .otherwise(F.slice(F.concat(F.coalesce(F.col(c), filler), filler), F.lit(1), n)).alias(c))
        else:
            cols.append(filler.alias(c))
    station = (F.col("station") if "station" in curves.columns
               else F.get(F.col("ciauobs"), 0))
    return curves.select("name", station.alias("station"), *cols)


def merge_light_curves(curves: Sequence[DataFrame],
                       columns: Sequence[str] = MERGED_COLUMNS,
                       order: Sequence[str] = STATION_ORDER) -> DataFrame:
    """Fold station light-curve datasets into one row per object.

    ``curves`` may hold any number (one or more) of datasets with a ``name``
    column, array columns and either a ``station`` column or a ``ciauobs``
    array. Two blocks of one object at the same station (a partner object
    listed twice) both appear, adjacent.
    """
    if not curves:
        raise ValueError("merge_light_curves needs at least one input")
    blocks = reduce(lambda a, b: a.unionByName(b),
                    [as_block(c, columns) for c in curves])
    block = F.struct(
        station_rank(F.col("station"), order).alias("_rank"),
        F.col("cjd_obs").alias("_tie"),
        F.struct(*[F.col(c) for c in columns]).alias("_b"),
    )
    grouped = blocks.groupBy("name").agg(F.sort_array(F.collect_list(block)).alias("_blocks"))
    return grouped.select(
        "name", *[F.flatten(F.col("_blocks")["_b"][c]).alias(c) for c in columns])


def curve_elements(curves: DataFrame, columns: Sequence[str] = MERGED_COLUMNS) -> DataFrame:
    """Light curves, whole or in slices, as one row per point with all columns."""
    return curves.select("name", F.inline(F.arrays_zip(*columns)))


def flatten_merged_curves(merged: DataFrame) -> DataFrame:
    """One row per point of merged light curves, for tools without arrays.

    Columns ``name, pos`` (0-based index) and the point's station, times,
    magnitude, band, positions, offsets and predicted position. Grouping by
    name in ``pos`` order gives the arrays back.
    """
    fields = [
        ("ciauobs", "station"), ("cjd_obs", "jd_obs"), ("cjd_lc", "jd_lc"),
        ("cmagpsf", "mag"), ("csigmapsf", "sigma"), ("cfid", "fid"), ("cra", "ra"),
        ("cdec", "dec"), ("cdx", "dx"), ("cdy", "dy"), ("RA", "ra_eph"), ("DEC", "dec_eph"),
    ]
    zipped = F.arrays_zip(*[F.col(src).alias(dst) for src, dst in fields])
    exploded = merged.select("name", F.posexplode(zipped).alias("pos", "_p"))
    return exploded.select(
        "name", F.col("pos").cast("int").alias("pos"),
        *[F.col("_p")[dst].alias(dst) for _, dst in fields])


def merged_points(station_points: DataFrame, prepared_partner: DataFrame) -> DataFrame:
    """Every point of the merged light curves as a flat row.

    ``station_points`` are crossmatched primary-station points with the
    curve column names (``cjd_obs``, ``cmagpsf``, ``cfid``, ``ciauobs``, and
    ``RA`` when ephemerides were joined); ``prepared_partner`` are prepared
    partner curves. Columns: ``name, station, jd_obs, mag, fid, ra_eph``.
    """
    from curvefold.operators.curves import partner_points

    primary = station_points.select(
        "name", F.col("ciauobs").alias("station"), F.col("cjd_obs").alias("jd_obs"),
        F.col("cmagpsf").alias("mag"), F.col("cfid").alias("fid"),
        (F.col("RA") if "RA" in station_points.columns
         else F.lit(None).cast("double")).alias("ra_eph"))
    partner = partner_points(prepared_partner).select(
        "name", F.col("ciauobs").alias("station"), F.col("cjd_obs").alias("jd_obs"),
        F.col("cmagpsf").alias("mag"), F.col("cfid").alias("fid"),
        F.lit(None).cast("double").alias("ra_eph"))
    return primary.unionByName(partner)


def merged_objects(station_points: DataFrame, prepared_partner: DataFrame) -> DataFrame:
    """Names of the merged table: one row per object of any station.

    Includes partner objects with no points, which the flat points miss.
    """
    return (station_points.select("name")
            .unionByName(prepared_partner.select("name"))
            .distinct())


_FLAT_FIELDS = (
    ("ciauobs", "station"), ("cjd_obs", "jd_obs"), ("cjd_lc", "jd_lc"), ("cmagpsf", "mag"),
    ("csigmapsf", "sigma"), ("cfid", "fid"), ("cra", "ra"), ("cdec", "dec"), ("cdx", "dx"),
    ("cdy", "dy"), ("RA", "ra_eph"), ("DEC", "dec_eph"),
)


def flatten_merged_points(station_points: DataFrame, prepared_partner: DataFrame,
                          order: Sequence[str] = STATION_ORDER) -> DataFrame:
    """The rows of :func:`flatten_merged_curves`, computed without building arrays.

    ``station_points`` are crossmatched primary points with their ephemeris
    columns; ``prepared_partner`` the prepared partner curves. A point's
    position is the offset of its block (the points of earlier blocks of
    its object, in station order) plus its rank inside the block. Ranks come
    from a window sorted like the merged arrays (external, spillable sort),
    block offsets from per-object counts, so even the busiest object is
    never held as one row.
    """
    from pyspark.sql import Window

    from curvefold.codebook import CURVE_COLUMNS, EPHEMERIS_COLUMNS

    sort_cols = [F.col(c).asc_nulls_first() for c in list(CURVE_COLUMNS) + list(EPHEMERIS_COLUMNS)]
    in_block = Window.partitionBy("name", "station").orderBy(*sort_cols)
    primary = station_points.withColumn("_k", F.row_number().over(in_block) - 1)
    sizes = primary.groupBy("name", "station").agg(F.count(F.lit(1)).alias("_n"))
    rank = station_rank(F.col("station"), order)
    before = Window.partitionBy("name").orderBy(rank).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("name", "station",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    primary_rows = primary.join(offsets, on=["name", "station"]).select(
        "name", (F.col("_off") + F.col("_k")).alias("pos"),
        *[F.col(src).alias(dst) for src, dst in _FLAT_FIELDS])

    totals = sizes.groupBy("name").agg(F.sum("_n").alias("_primary"))
    blocks = prepared_partner.withColumn("_size", F.array_size("ciauobs"))
    partner_order = Window.partitionBy("name").orderBy(
        F.col("cjd_obs").asc_nulls_first(),
        F.struct(*[F.col(c) for c in prepared_partner.columns]).asc_nulls_first())
    earlier = partner_order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    blocks = blocks.join(totals, on="name", how="left").withColumn(
        "_off", F.col("_off") + F.coalesce(F.col("_primary"), F.lit(0)))
    exploded = blocks.select("*", F.posexplode("ciauobs").alias("_k", "_station"))
    partner_rows = exploded.select(
        "name", (F.col("_off") + F.col("_k")).alias("pos"),
        *[(F.get(F.col(src), F.col("_k")) if src in prepared_partner.columns
           else F.lit(None).cast("double")).alias(dst) for src, dst in _FLAT_FIELDS])
    flat = primary_rows.unionByName(partner_rows)
    return flat.select("name", F.col("pos").cast("int").alias("pos"),
                       *[F.col(dst) for _, dst in _FLAT_FIELDS])
