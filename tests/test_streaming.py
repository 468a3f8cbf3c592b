"""Drop streams: redeliveries, restarts and failures, on drop files built here."""

from __future__ import annotations

import datetime
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from curvefold.plans.pipeline import first_good_deliveries
from curvefold.streaming import jobs as S
from curvefold.streaming.drops import DropFolders, drop_stream, run_drop_stream, write_batch
from curvefold.streaming.keyed_state import first_deliveries

# Catalogue lines made up for these tests.
TEMPLATE = ("{mjd:.6f} {mjd_lc:.6f} 12.00 0.050 {band} {mag:.3f} 16.000 13.000 2.0 2.5 10.0 "
            "0.30 0.70 100.0 200.0 {prefix}a{night}o0001{band} {kast} 10.000000 5.000000 "
            "0.100 0.100 1.00  ")


def line(mjd, kast="00001", prefix="01", band="o", mag=18.0):
    return TEMPLATE.format(mjd=mjd, mjd_lc=mjd - 0.01, band=band, mag=mag, prefix=prefix,
                           night=int(mjd), kast=kast)


def write_drop(folder, name, received, lines, mtime):
    path = os.path.join(folder, f"{name}.parquet")
    table = pa.table({
        "file_name": [name] * len(lines),
        "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
        "received_at": pa.array([received] * len(lines), pa.timestamp("us", tz="UTC")),
        "line": lines,
    })
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _drops(landing):
    day = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    now = time.time() - 1000
    first = [line(60300.1), line(60300.2, kast="K10J00B"), "# comment", line(60300.3)[:40]]
    second = [first[0], line(60301.1, prefix="02"), line(60150.5)]  # redelivery, new, late
    third = [line(60302.1, kast="K10J00B", band="c"), second[1] + " "]
    write_drop(landing, "d1", day, first, now)
    write_drop(landing, "d2", day + datetime.timedelta(days=1), second, now + 10)
    return third, day + datetime.timedelta(days=2), now + 20


def _key(r):
    return (r.file_name, r.line_no)


def test_ingest_resumes_after_restart_without_duplicates(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    third, received, mtime = _drops(landing)
    first_run = S.stream_ingest_catalog(drop_stream(spark, landing, 1), out)
    assert sorted(map(_key, first_run.collect())) == [("d1", 1), ("d1", 2), ("d2", 2), ("d2", 3)]
    write_drop(landing, "d3", received, third, mtime)
    second_run = S.stream_ingest_catalog(drop_stream(spark, landing, 1), out)
    batch = first_good_deliveries(spark.read.parquet(landing))
    assert sorted(map(_key, second_run.collect())) == sorted(map(_key, batch.collect()))
    assert ("d3", 2) not in set(map(_key, second_run.collect()))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.file_name, r.line_no, r.reason) for r in quarantine] == [("d1", 4, "short")]


def test_failed_batch_is_replayed_exactly_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    third, received, mtime = _drops(landing)
    write_drop(landing, "d3", received, third, mtime)
    failed = {"done": False}

    def flaky(fresh, batch, batch_id, f):
        write_batch(fresh.drop("_key"), f.path("detections"), batch_id)
        if batch_id == 1 and not failed["done"]:
            failed["done"] = True
            raise RuntimeError("simulated executor loss after writing")

    folders = DropFolders(out)
    with pytest.raises(Exception):
        run_drop_stream(drop_stream(spark, landing, 1), folders, flaky)
    run_drop_stream(drop_stream(spark, landing, 1), folders, flaky)
    rows = spark.read.parquet(folders.path("detections")).collect()
    keys = sorted(map(_key, rows))
    assert len(keys) == len(set(keys))
    batch = first_good_deliveries(spark.read.parquet(landing))
    assert keys == sorted(map(_key, batch.collect()))


def test_station_nights_drop_late_lines(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    third, received, mtime = _drops(landing)
    write_drop(landing, "d3", received, third, mtime)
    got = {(r.station, r.night): (r.n_detections, r.n_designations)
           for r in S.stream_station_night_counts(drop_stream(spark, landing, 1), out,
                                                  lateness_days=60).collect()}
    # 60150.5 arrives after 60300.x: more than 60 days late, so not counted.
    assert got == {("T05", 60300): (2, 2), ("T08", 60301): (1, 1), ("T05", 60302): (1, 1)}


def test_a_delivery_split_over_two_batches_does_not_judge_itself(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    day, now = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc), time.time() - 1000
    write_drop(landing, "d1", day, [line(60300.1)], now)
    write_drop(landing, "d1b", day, [line(60150.5)], now + 10)
    write_drop(landing, "d2", day + datetime.timedelta(days=1), [line(60151.5), line(60299.5)], now + 20)
    got = {r.night for r in S.stream_station_night_counts(drop_stream(spark, landing, 1), out).collect()}
    assert got == {60300, 60150, 60299}


def test_object_state_and_alert_streams(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    third, received, mtime = _drops(landing)
    write_drop(landing, "d3", received, third, mtime)
    designations = spark.createDataFrame(
        [("00001", "Alpha"), ("K10J00B", "2010_JB")], "alias string, name string")
    state = {r.name: r for r in S.stream_object_state(
        drop_stream(spark, landing, 1), designations, os.path.join(scratch, "state")).collect()}
    assert state["Alpha"].n_detections == 3 and state["Alpha"].n_stations == 2
    assert state["2010_JB"].first_mjd_obs == pytest.approx(60300.2)
    catalogue = spark.read.parquet(landing).limit(0)
    empty = first_good_deliveries(catalogue).drop("file_name", "line_no", "received_at")
    new = {r.name: r for r in S.stream_new_objects(
        drop_stream(spark, landing, 1), empty, designations,
        os.path.join(scratch, "new")).collect()}
    assert new["Alpha"].first_file_name == "d1" and new["Alpha"].n_lines == 3
    assert new["2010_JB"].n_lines == 2


def test_object_streams_go_on_after_a_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    third, received, mtime = _drops(landing)
    designations = spark.createDataFrame([("00001", "Alpha"), ("K10J00B", "2010_JB")], "alias string, name string")
    catalogue = first_good_deliveries(spark.read.parquet(landing).limit(0)).drop("file_name", "line_no", "received_at")
    state = lambda: S.stream_object_state(drop_stream(spark, landing, 1), designations, os.path.join(scratch, "state"))
    new = lambda: S.stream_new_objects(drop_stream(spark, landing, 1), catalogue, designations, os.path.join(scratch, "new"))
    assert {r.name: r.n_detections for r in state().collect()} == {"Alpha": 3, "2010_JB": 1}
    assert {r.name: r.n_lines for r in new().collect()} == {"Alpha": 3, "2010_JB": 1}
    write_drop(landing, "d3", received, third, mtime)
    got = {r.name: r for r in state().collect()}
    assert {n: (r.n_detections, r.n_stations) for n, r in got.items()} == {"Alpha": (3, 2), "2010_JB": (2, 1)}
    assert got["2010_JB"].last_mjd_obs == pytest.approx(60302.1) and got["Alpha"].first_mjd_obs == pytest.approx(60150.5)
    assert {r.name: (r.first_file_name, r.n_lines) for r in new().collect()} == {"Alpha": ("d1", 3), "2010_JB": ("d1", 2)}
    alerts = spark.read.parquet(os.path.join(scratch, "new", "alerts"))
    assert sorted(r.name for r in alerts.collect()) == ["2010_JB", "Alpha"]


def _many_nights(landing):
    """Two drops of 60 nights each, half of the second known from the first."""
    os.makedirs(landing)
    day, now = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc), time.time() - 1000
    for i in range(2):
        nights = range(60300 + 30 * i, 60360 + 30 * i)
        write_drop(landing, f"d{i}", day + datetime.timedelta(days=i), [line(n + 0.1) for n in nights], now + i)


def _n_files(folder):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_files_of_counted_rows_do_not_grow_with_the_nights(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _many_nights(landing)
    got = S.stream_station_night_counts(drop_stream(spark, landing, 1), out).collect()
    assert sorted((r.night, r.n_detections) for r in got) == [(n, 1) for n in range(60300, 60390)]
    assert _n_files(os.path.join(out, "counted")) < 60


def test_files_of_content_keys_do_not_grow_with_the_nights(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _many_nights(landing)
    got = S.stream_ingest_catalog(drop_stream(spark, landing, 1), out).collect()
    assert sorted(int(r.MJD_obs) for r in got) == list(range(60300, 60390))
    assert _n_files(os.path.join(out, "_seen")) < 60


def test_magnitude_alerts_over_many_nights_come_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _many_nights(landing)
    designations = spark.createDataFrame([("00001", "Alpha")], "alias string, name string")
    catalogue = first_good_deliveries(spark.createDataFrame(
        [("old", i, datetime.datetime(2023, 1, 1), line(60000.1 + i, mag=16.0)) for i in range(5)],
        "file_name string, line_no bigint, received_at timestamp, line string"))
    alerts = S.stream_magnitude_alerts(drop_stream(spark, landing, 1), catalogue.drop("file_name", "line_no", "received_at"),
                                       designations, out).collect()
    assert sorted(map(_key, alerts)) == [("d0", i) for i in range(1, 61)] + [("d1", i) for i in range(31, 61)]
    assert _n_files(os.path.join(out, "_seen")) < 60


def _one_night(landing):
    """A drop of one night with a line from each of eight exposures."""
    os.makedirs(landing)
    day = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    lines = [line(60300.1, prefix=p, band=b) for p in ("01", "02", "03", "04") for b in "oc"]
    write_drop(landing, "d1", day, lines, time.time() - 1000)


def _keys_of_seen_lines(spark, out):
    state = (spark.read.format("statestore").option("stateVarName", "seen").option("operatorId", 1)
             .load(os.path.join(out, "_checkpoint")))
    return state.select("key").distinct().count()


def test_object_state_keeps_the_lines_of_a_night_under_few_keys(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _one_night(landing)
    designations = spark.createDataFrame([("00001", "Alpha")], "alias string, name string")
    got = S.stream_object_state(drop_stream(spark, landing), designations, out).collect()
    assert [(r.name, r.n_detections, r.n_stations) for r in got] == [("Alpha", 8, 4)]
    assert _keys_of_seen_lines(spark, out) <= 4


def test_new_objects_keep_the_lines_of_a_night_under_few_keys(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _one_night(landing)
    designations = spark.createDataFrame([("00001", "Alpha")], "alias string, name string")
    catalogue = first_good_deliveries(spark.read.parquet(landing).limit(0)).drop("file_name", "line_no", "received_at")
    got = S.stream_new_objects(drop_stream(spark, landing), catalogue, designations, out).collect()
    assert [(r.name, r.first_line_no, r.n_lines) for r in got] == [("Alpha", 1, 8)]
    assert _keys_of_seen_lines(spark, out) <= 4


def test_lines_of_one_drop_file_are_dealt_to_several_tasks(spark, scratch):
    landing, coalesce = os.path.join(scratch, "landing"), "spark.sql.adaptive.coalescePartitions.enabled"
    _one_night(landing)
    tasks, before = [], spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so few lines would be put together again
    try:
        run_drop_stream(drop_stream(spark, landing), DropFolders(os.path.join(scratch, "out")), lambda fresh, batch, batch_id, f:
                        tasks.append(batch.select(F.spark_partition_id()).distinct().count()))
    finally:
        spark.conf.set(coalesce, before)
    assert len(tasks) == 1 and tasks[0] > 1


def test_lines_are_parsed_after_they_are_dealt_out(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _one_night(landing)
    lines = spark.read.parquet(landing).repartition("file_name", "line_no")
    plan = first_deliveries(lines)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression")
    assert "RLIKE" in above and "RLIKE" not in below


def test_new_objects_keep_no_lines_of_catalogued_objects(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _many_nights(landing)
    day = datetime.datetime(2024, 1, 9, tzinfo=datetime.timezone.utc)
    new = line(60300.2, kast="K10J00B")
    write_drop(landing, "d8", day, [new, new + " ", line(60300.3, kast="K10J00B")], time.time() - 500)
    write_drop(landing, "d9", day + datetime.timedelta(days=1), [new, line(60300.4, kast="K10J00B")], time.time() - 400)
    designations = spark.createDataFrame([("00001", "Alpha"), ("1", "Alpha"), ("K10J00B", "2010_JB")], "alias string, name string")
    catalogue = first_good_deliveries(spark.createDataFrame(
        [("old", 1, day, line(60000.1, kast="1"))], "file_name string, line_no bigint, received_at timestamp, line string"))
    got = S.stream_new_objects(drop_stream(spark, landing, 1), catalogue.drop("file_name", "line_no", "received_at"),
                               designations, out).collect()
    assert [(r.name, r.first_file_name, r.first_line_no, r.n_lines) for r in got] == [("2010_JB", "d8", 1, 3)]
    assert _keys_of_seen_lines(spark, out) <= 4
