"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key equals a null key.

    The right side's keys are renamed before the join, so joining a
    DataFrame with an aggregate of itself is unambiguous; the result keeps
    the left keys and the right side's other columns.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


# Shared opening of the SQL statements that state what queries return. They
# run on the input tables as plain views (DuckDB dialect) and work on flat
# rows: arrays are only unnested, so they check the array logic independently.
SQL_BASE = """
WITH lookup AS (
    SELECT alias, min(name) AS name
    FROM designations WHERE name IS NOT NULL GROUP BY alias
), named AS (
    SELECT d.*, l.name
    FROM detections d LEFT JOIN lookup l ON d.kast = l.alias
    WHERE d.kast IS NOT NULL
), station_rows AS (
    SELECT *, CASE substr(obs, 1, 2) WHEN '01' THEN 'T05' WHEN '02' THEN 'T08'
                                     WHEN '03' THEN 'W68' WHEN '04' THEN 'M22' END AS station
    FROM named
    WHERE name IS NOT NULL AND substr(obs, 1, 2) IN ('01', '02', '03', '04')
), partner_keys AS (
    SELECT DISTINCT replace(name, ' ', '_') AS name FROM partner_curves WHERE "RA" IS NOT NULL
), station_points AS (
    SELECT * FROM station_rows WHERE name IN (SELECT name FROM partner_keys)
), partner_prepared AS (
    SELECT replace(name, ' ', '_') AS name, cjd, cmagpsf, csigmapsf, cfid, cra, cdec,
           "RA" AS ra_p, "DEC" AS dec_p
    FROM partner_curves
    WHERE cra IS NOT NULL AND cdec IS NOT NULL AND "RA" IS NOT NULL AND "DEC" IS NOT NULL
      AND len(cra) = len(cdec) AND len(cra) = len("RA") AND len(cra) = len("DEC")
), partner_index AS (
    SELECT *, unnest(generate_series(1, len(cra))) AS i FROM partner_prepared
), partner_points AS (
    SELECT name, 'I41' AS station, i - 1 AS pos, cjd[i] AS jd_obs, cmagpsf[i] AS mag,
           cfid[i] AS fid, cra[i] AS ra, cdec[i] AS dec, ra_p[i] AS ra_t, dec_p[i] AS dec_t
    FROM partner_index
), merged_points AS (
    SELECT name, station, "MJD_obs" + 2400000.5 AS jd_obs, m AS mag,
           CASE filt WHEN 'o' THEN 3 WHEN 'c' THEN 4 END AS fid
    FROM station_points
    UNION ALL
    SELECT name, station, jd_obs, mag, fid FROM partner_points
), merged_objects AS (
    SELECT name FROM station_points UNION SELECT name FROM partner_prepared
), station_codes AS (
    SELECT * FROM (VALUES ('T05'), ('T08'), ('W68'), ('M22'), ('I41')) t(station)
), primary_codes AS (
    SELECT * FROM (VALUES ('T05'), ('T08'), ('W68'), ('M22')) t(station)
)
"""


def with_base(statement: str) -> str:
    """A full SQL statement: the shared definitions, then ``statement``.

    A statement that opens its own ``WITH`` continues the shared one.
    """
    body = statement.lstrip()
    if body.upper().startswith("WITH "):
        statement = ",\n" + body[5:]
    return SQL_BASE + statement
