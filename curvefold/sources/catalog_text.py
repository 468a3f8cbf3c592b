"""Parsing the text form of the detection catalogue.

A catalogue line holds the 22 detection fields separated by spaces (or
tabs), possibly padded with trailing spaces; ``#`` starts a comment line;
the token ``NULL`` is a null in any column. Lines arrive either as raw text
files (:func:`read_catalog_text`) or as a table of delivered lines with
``file_name``, ``line_no`` and ``received_at`` (the nightly drops).

Parsing is pure column expressions (``split``, a ``transform`` of
``try_cast`` and array access), so it runs in the JVM with no Python worker,
and judging a line needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.codebook import CATALOG_COLUMNS, TEXT_COLUMNS

N_FIELDS = len(CATALOG_COLUMNS)

# Line kinds.
BLANK, COMMENT, GOOD, BAD = "blank", "comment", "good", "bad"

# A number as the catalogue writes it: optional sign, digits with an optional
# decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def data_text(line: Column) -> Column:
    """The text of a line for comparing deliveries: trailing white space and
    carriage returns removed, everything else kept."""
    return F.regexp_replace(line, r"\s+\z", "")


def _parse_number(token: Column) -> Column:
    """A numeric token as a double, or null when it is not a number."""
    return F.when(token.rlike(NUMBER_PATTERN), token.try_cast("double"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Judge every line and parse the good ones.

    Adds ``kind`` (blank, comment, good or bad), ``n_tokens`` (null for blank
    and comment lines), ``reason`` ('short' or 'unparsable' for bad lines)
    and the 22 typed catalogue columns (null unless the line is good).

    The numeric tokens are parsed by one higher-order ``transform`` over the
    token array, and a line is unparsable when some numeric position holds a
    token that is neither NULL nor a number. Keeping each step one compact
    expression lets the verdict be pushed into filters without inlining 22
    copies of the parsing code.
    """
    text = strip_carriage_return(F.col(line_col))
    is_blank = text.rlike(r"^\s*$")
    is_comment = text.rlike(r"^\s*#")
    tokens = F.split(F.regexp_replace(text, r"^\s+|\s+\z", ""), r"[ \t]+")
    kind0 = F.when(is_blank, F.lit(BLANK)).when(is_comment, F.lit(COMMENT))
    staged = lines.select("*", kind0.alias("_kind0"),
                          F.when(kind0.isNull(), tokens).alias("_tokens"))

    toks = F.col("_tokens")
    head = F.slice(toks, 1, N_FIELDS)
    numeric = F.array(*[F.lit(c not in TEXT_COLUMNS) for c in CATALOG_COLUMNS])
    nums = F.transform(head, lambda t: F.when(t != F.lit("NULL"), _parse_number(t)))
    broken = F.exists(
        F.zip_with(head, numeric, lambda t, is_num: F.coalesce(
            is_num & (t != F.lit("NULL")) & _parse_number(t).isNull(), F.lit(False))),
        lambda x: x)
    n_tokens = F.array_size(toks)
    reason = (F.when(toks.isNull(), F.lit(None))
              .when(n_tokens < N_FIELDS, F.lit("short"))
              .when(broken, F.lit("unparsable")))
    staged = staged.select("*", nums.alias("_nums"), n_tokens.alias("n_tokens"),
                           reason.alias("reason"))
    kind = F.coalesce(F.col("_kind0"),
                      F.when(F.col("reason").isNull(), F.lit(GOOD)).otherwise(F.lit(BAD)))
    good = kind == F.lit(GOOD)
    values = []
    for i, name in enumerate(CATALOG_COLUMNS):
        if name in TEXT_COLUMNS:
            tok = F.get(toks, i)
            value = F.when(tok != F.lit("NULL"), tok)
        else:
            value = F.get(F.col("_nums"), i)
        values.append(F.when(good, value).alias(name))
    return staged.select(*lines.columns, kind.alias("kind"), "n_tokens", "reason", *values)


def parse_catalog_lines(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Typed detections of the good lines: ``keep`` columns, then the 22
    catalogue columns in catalogue order. A line delivered twice gives two rows."""
    judged = classify_lines(lines)
    return judged.where(F.col("kind") == GOOD).select(*keep, *CATALOG_COLUMNS)


def bad_catalog_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed: ``file_name, line_no, n_tokens, reason``.

    ``short`` means fewer than 22 tokens; ``unparsable`` a numeric token
    among the first 22 that is neither NULL nor a number.
    """
    judged = classify_lines(lines)
    return judged.where(F.col("kind") == BAD).select(
        "file_name", "line_no", F.col("n_tokens").cast("int").alias("n_tokens"), "reason"
    )


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalogue text files as lines: ``file_name, line``.

    Spark splits large files across tasks, so there is no line number; use
    the delivered-lines table when lines must be addressable.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def scan_text_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Typed detections from raw catalogue text files (good lines only)."""
    return parse_catalog_lines(read_catalog_text(spark, path), keep=())


# SQL (DuckDB dialect) of how delivered lines are judged and parsed: the
# ``judged_lines`` view has ``kind``, ``n_tokens``, ``reason`` and the typed
# catalogue columns, over the ``catalog_lines`` table.

def _judged_lines_sql() -> str:
    number = NUMBER_PATTERN
    numeric = [i for i, c in enumerate(CATALOG_COLUMNS, start=1) if c not in TEXT_COLUMNS]
    broken = " OR ".join(
        f"(tok[{i}] <> 'NULL' AND NOT (regexp_matches(tok[{i}], '{number}') "
        f"AND TRY_CAST(tok[{i}] AS DOUBLE) IS NOT NULL))" for i in numeric)
    values = []
    for i, c in enumerate(CATALOG_COLUMNS, start=1):
        if c in TEXT_COLUMNS:
            v = f"CASE WHEN tok[{i}] <> 'NULL' THEN tok[{i}] END"
        else:
            v = f"CASE WHEN tok[{i}] <> 'NULL' THEN TRY_CAST(tok[{i}] AS DOUBLE) END"
        values.append(f"CASE WHEN kind = 'good' THEN {v} END AS \"{c}\"")
    value_sql = ",\n           ".join(values)
    return f"""
judged_text AS (
    SELECT *, regexp_replace(line, '\\r\\z', '') AS txt FROM catalog_lines
), judged_tokens AS (
    SELECT *,
           CASE WHEN regexp_matches(txt, '^\\s*$') THEN 'blank'
                WHEN regexp_matches(txt, '^\\s*#') THEN 'comment' END AS kind0,
           regexp_split_to_array(regexp_replace(txt, '^\\s+|\\s+\\z', '', 'g'), '[ \\t]+') AS tok
    FROM judged_text
), judged_kind AS (
    SELECT *,
           CASE WHEN kind0 IS NOT NULL THEN NULL ELSE CAST(len(tok) AS INTEGER) END AS n_tokens,
           CASE WHEN kind0 IS NOT NULL THEN NULL
                WHEN len(tok) < {N_FIELDS} THEN 'short'
                WHEN {broken} THEN 'unparsable' END AS reason
    FROM judged_tokens
), judged_lines AS (
    SELECT file_name, line_no, received_at, line,
           coalesce(kind0, CASE WHEN reason IS NULL THEN 'good' ELSE 'bad' END) AS kind,
           n_tokens, reason, tok
    FROM judged_kind
), parsed_lines AS (
    SELECT file_name, line_no, received_at, line, kind, n_tokens, reason,
           {value_sql}
    FROM judged_lines
)"""


JUDGED_LINES_SQL = _judged_lines_sql()

INGEST_CATALOG_SQL = "WITH " + JUDGED_LINES_SQL + """
SELECT file_name, line_no, """ + ", ".join(f'"{c}"' for c in CATALOG_COLUMNS) + """
FROM parsed_lines WHERE kind = 'good'
"""
