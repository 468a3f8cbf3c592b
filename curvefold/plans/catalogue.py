"""Lazy plans over a folder of input tables.

:class:`Catalogue` names each intermediate of the light-curve pipeline as a
lazily built DataFrame over the input tables (``detections``,
``designations``, ``partner_curves``, ``ephemerides``, ``stations``,
``catalog_lines``). Nothing runs until a caller acts on a result, and every
intermediate is declared once, so jobs built on it share the same plan
fragments and Catalyst sees the whole query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.codebook import MERGED_COLUMNS, PARTNER_STATION
from curvefold.operators import curves as C
from curvefold.operators import merge as M
from curvefold.operators import names as N
from curvefold.operators.cleaning import judge_points
from curvefold.sources import read_table


class Catalogue:
    """The tables of one catalogue release and the plans derived from them."""

    def __init__(self, spark: SparkSession, root: str, on_conflict: str = "first",
                 strict_names: bool = True):
        self.spark = spark
        self.root = root
        # What to do with a point whose ephemeris key has two different rows
        # (see curves.unique_ephemerides).
        self.on_conflict = on_conflict
        # Whether an alias with two names stops the job (see names.alias_lookup).
        self.strict_names = strict_names

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # -------------------------------------------------------------- inputs

    @cached_property
    def detections(self) -> DataFrame:
        return self.table("detections")

    @cached_property
    def designations(self) -> DataFrame:
        return self.table("designations")

    @cached_property
    def partner(self) -> DataFrame:
        return self.table("partner_curves")

    @cached_property
    def ephemerides(self) -> DataFrame:
        return self.table("ephemerides")

    @cached_property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @cached_property
    def catalog_lines(self) -> DataFrame:
        return self.table("catalog_lines")

    # ------------------------------------------------------------- derived

    @cached_property
    def named(self) -> DataFrame:
        """Detections with their canonical name (null kast dropped)."""
        return N.resolve_names(self.detections, self.designations, self.strict_names)

    @cached_property
    def named_only(self) -> DataFrame:
        return N.named_only(self.named)

    @cached_property
    def station_rows(self) -> DataFrame:
        """Named detections at the primary stations, with ``station``."""
        return C.station_detections(self.named)

    @cached_property
    def station_points(self) -> DataFrame:
        """Crossmatched flat light-curve points (no ephemerides)."""
        return C.curve_points(C.crossmatch_objects(self.station_rows, self.partner))

    @cached_property
    def station_points_with_ephemerides(self) -> DataFrame:
        return C.join_point_ephemerides(self.station_points, self.ephemerides,
                                        self.on_conflict)

    @cached_property
    def station_curves(self) -> DataFrame:
        """Per-(name, station) light curves, without ephemerides."""
        return C.collect_light_curves(self.station_points)

    @cached_property
    def station_curves_with_ephemerides(self) -> DataFrame:
        return C.curves_with_ephemerides(self.station_points, self.ephemerides,
                                         self.on_conflict)

    @cached_property
    def prepared_partner(self) -> DataFrame:
        return C.prepare_partner_curves(self.partner)

    @cached_property
    def merged(self) -> DataFrame:
        """The merged light curves, one row per object."""
        return M.merge_light_curves([self.station_curves_with_ephemerides,
                                     self.prepared_partner])

    @cached_property
    def merged_elements(self) -> DataFrame:
        """Every point of the merged light curves with all columns (no arrays built)."""
        partner = M.curve_elements(M.as_block(self.prepared_partner, MERGED_COLUMNS))
        return self.station_points_with_ephemerides.select("name", *MERGED_COLUMNS).unionByName(partner)

    @cached_property
    def clean_points(self) -> DataFrame:
        """The points of the merged light curves that a fit may use."""
        return judge_points(self.merged_elements).where("reason is null").drop("reason")

    @cached_property
    def merged_points(self) -> DataFrame:
        """Flat points of the merged light curves (no arrays built)."""
        return M.merged_points(self.station_points, self.prepared_partner)

    @cached_property
    def merged_objects(self) -> DataFrame:
        """Names that belong to the merged table even without points: the
        prepared partner objects (primary objects always have points)."""
        return self.prepared_partner.select("name")

    @cached_property
    def partner_keys(self) -> DataFrame:
        return C.partner_keys(self.partner)

    @cached_property
    def curve_lengths(self) -> DataFrame:
        """One row per light curve of any station: ``station, length``."""
        primary = (self.station_points.groupBy("name", "ciauobs")
                   .agg(F.count(F.lit(1)).alias("length"))
                   .select(F.col("ciauobs").alias("station"), "length"))
        partner = self.prepared_partner.select(
            F.lit(PARTNER_STATION).alias("station"),
            F.array_size("cjd_obs").cast("bigint").alias("length"))
        return primary.unionByName(partner)
