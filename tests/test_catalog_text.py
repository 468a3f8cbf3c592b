"""Parsing catalogue text lines."""

from __future__ import annotations

import datetime

from curvefold.codebook import CATALOG_COLUMNS
from curvefold.sources.catalog_text import bad_catalog_lines, classify_lines, parse_catalog_lines

GOOD = ("60160.653580 60160.631069 15.31 0.500 c 21.409 21.879 15.662 3.89771 3.61778 "
        "14.688 0.4001 0.8576 3543.56 5600.55 01a60160o1263c 00001 209.565606 7.497134 "
        "0.088 -0.050 3.49  ")


def _lines(spark, texts):
    ts = datetime.datetime(2023, 8, 5, 9, 0)
    rows = [("f1", i + 1, ts, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, "
                                       "line string")


def test_kinds_and_values(spark):
    texts = [
        "# a comment", "   ", "",
        GOOD,
        GOOD.replace(" ", "  ", 3),            # doubled spaces
        GOOD.replace(" ", "\t", 2) + "\r",    # tabs and a carriage return
        GOOD.replace("0.500", "NULL"),         # null magnitude error
        " ".join(GOOD.split()[:21]),           # 21 fields
        GOOD.replace("15.31", "*****"),        # unparsable field
        GOOD.replace("00001", "NULL"),         # null designation
    ]
    judged = {r.line_no: r for r in classify_lines(_lines(spark, texts)).collect()}
    assert [judged[i].kind for i in range(1, 11)] == [
        "comment", "blank", "blank", "good", "good", "good", "good", "bad", "bad", "good"]
    assert judged[8].reason == "short" and judged[8].n_tokens == 21
    assert judged[9].reason == "unparsable"
    assert judged[4].kast == "00001" and judged[4].filt == "c"
    assert judged[7].dm is None and judged[10].kast is None
    parsed = parse_catalog_lines(_lines(spark, texts))
    assert parsed.columns == ["file_name", "line_no", *CATALOG_COLUMNS]
    assert parsed.count() == 5
    bad = {(r.line_no, r.reason) for r in bad_catalog_lines(_lines(spark, texts)).collect()}
    assert bad == {(8, "short"), (9, "unparsable")}


def test_extra_tokens_are_ignored(spark):
    row = parse_catalog_lines(_lines(spark, [GOOD + " extra 12"])).first()
    assert row.tol == 3.49


def test_text_files_round_trip_through_parquet(spark, scratch):
    import os

    from curvefold.plans.pipeline import ingest_catalog
    from curvefold.sources import read_catalog_text

    src = os.path.join(scratch, "catalog")
    os.makedirs(src)
    with open(os.path.join(src, "part1.dat"), "w") as f:
        f.write("# header\n" + GOOD + "\n" + " ".join(GOOD.split()[:21]) + "\n\n")
    with open(os.path.join(src, "part2.dat"), "w") as f:
        f.write(GOOD.replace("00001", "K10J00B") + "\n")
    out = ingest_catalog(spark, read_catalog_text(spark, src), os.path.join(scratch, "det"),
                         os.path.join(scratch, "bad"))
    assert sorted(r.kast for r in out.collect()) == ["00001", "K10J00B"]
    assert out.schema["kast"].dataType.simpleString() == "string"
    bad = spark.read.parquet(os.path.join(scratch, "bad")).collect()
    assert [(b.reason, b.n_tokens) for b in bad] == [("short", 21)]
