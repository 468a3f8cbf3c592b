"""Reports on delivered catalogue drop files (the nightly text lines).

Lines are judged once by ``sources.catalog_text.classify_lines`` (a narrow,
shuffle-free projection); each report is then a single grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions import mjd_of_timestamp
from curvefold.sources.catalog_text import (
    BAD,
    BLANK,
    COMMENT,
    GOOD,
    bad_catalog_lines,
    JUDGED_LINES_SQL,
    classify_lines,
    data_text,
)


def catalog_parse_errors(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed: ``file_name, line_no, n_tokens, reason``."""
    return bad_catalog_lines(lines)


def drop_ingest_summary(lines: DataFrame) -> DataFrame:
    """Per drop file: arrival time, lines by kind and designations of good lines."""
    judged = classify_lines(lines)
    kind = F.col("kind")
    return judged.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == COMMENT).alias("n_comment"),
        F.count_if(kind == BLANK).alias("n_blank"),
        F.count_if(kind == GOOD).alias("n_good"),
        F.count_if(kind == BAD).alias("n_bad"),
        F.count_distinct(F.when(kind == GOOD, F.col("kast"))).alias("n_designations"),
    )


def late_lines_per_drop(lines: DataFrame, late_days: float = 2.0) -> DataFrame:
    """Per drop file: good lines, lines observed over ``late_days`` before arrival,
    and the largest delay in days."""
    judged = classify_lines(lines).where(F.col("kind") == GOOD)
    lag = mjd_of_timestamp("received_at") - F.col("MJD_obs")
    return judged.withColumn("_lag", lag).groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_lag") > F.lit(late_days)).alias("n_late"),
        F.max("_lag").alias("max_lag_days"),
    )


def first_deliveries(lines: DataFrame, good_only: bool = False) -> DataFrame:
    """Data lines with the earliest delivery of their text.

    Adds ``_text`` (trailing white space removed) and ``first_file_name``,
    ``first_line_no`` of the earliest line with that text in (received_at,
    file_name, line_no) order. The earliest delivery per text is found by
    one grouping and joined back, so no window ever orders a whole text group.
    """
    judged = classify_lines(lines)
    wanted = [GOOD] if good_only else [GOOD, BAD]
    data = judged.where(F.col("kind").isin(*wanted)).withColumn(
        "_text", data_text(F.col("line")))
    order = F.struct("received_at", "file_name", "line_no")
    first = data.groupBy("_text").agg(F.min(order).alias("_first"))
    joined = data.join(first.withColumnRenamed("_text", "_ftext"),
                       F.col("_text") == F.col("_ftext"), "inner").drop("_ftext")
    return joined.select("*", F.col("_first.file_name").alias("first_file_name"),
                         F.col("_first.line_no").alias("first_line_no")).drop("_first")


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose text was delivered earlier:
    ``file_name, line_no, first_file_name, first_line_no``."""
    firsts = first_deliveries(lines)
    repeat = ~((F.col("file_name") == F.col("first_file_name"))
               & (F.col("line_no") == F.col("first_line_no")))
    return firsts.where(repeat).select("file_name", "line_no", "first_file_name",
                                       "first_line_no")



# SQL statements of what the drop-file reports return (DuckDB dialect).

CATALOG_PARSE_ERRORS_SQL = "WITH " + JUDGED_LINES_SQL + """
SELECT file_name, line_no, n_tokens, reason FROM judged_lines WHERE kind = 'bad'
"""

DROP_INGEST_SUMMARY_SQL = "WITH " + JUDGED_LINES_SQL + """
SELECT file_name, max(received_at) AS received_at, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'comment') AS n_comment,
       count(*) FILTER (WHERE kind = 'blank') AS n_blank,
       count(*) FILTER (WHERE kind = 'good') AS n_good,
       count(*) FILTER (WHERE kind = 'bad') AS n_bad,
       count(DISTINCT kast) FILTER (WHERE kind = 'good') AS n_designations
FROM parsed_lines GROUP BY file_name
"""

LATE_LINES_PER_DROP_SQL = "WITH " + JUDGED_LINES_SQL + """
SELECT file_name, max(received_at) AS received_at, count(*) AS n_lines,
       count(*) FILTER (WHERE epoch(received_at) / 86400 + 40587 - "MJD_obs" > 2) AS n_late,
       max(epoch(received_at) / 86400 + 40587 - "MJD_obs") AS max_lag_days
FROM parsed_lines WHERE kind = 'good' GROUP BY file_name
"""

REDELIVERED_LINES_SQL = "WITH " + JUDGED_LINES_SQL + """,
data AS (
    SELECT file_name, line_no, received_at, regexp_replace(line, '\\s+\\z', '') AS text
    FROM judged_lines WHERE kind IN ('good', 'bad')
), firsts AS (
    SELECT text, arg_min(file_name, (received_at, file_name, line_no)) AS first_file_name,
           arg_min(line_no, (received_at, file_name, line_no)) AS first_line_no
    FROM data GROUP BY text
)
SELECT d.file_name, d.line_no, f.first_file_name, f.first_line_no
FROM data d JOIN firsts f ON d.text = f.text
WHERE NOT (d.file_name = f.first_file_name AND d.line_no = f.first_line_no)
"""
