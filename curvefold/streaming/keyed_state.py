"""Streams that keep what they know per night and per object in Spark's state store.

A batch reads and writes the state of its own keys only, however long the
stream has run. State is committed with the stream's checkpoint, so a restart
or a replayed batch goes on exactly where the last finished batch ended.
Moments are held as microseconds, which no time zone shifts.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from curvefold.sources.catalog_text import GOOD, classify_lines, data_text

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_ORDER = ("received_us", "file_name", "line_no")
DELIVERY = "received_us bigint, file_name string, line_no bigint, MJD_obs double, obs string, kast string"
# A night's lines are dealt to this many keys.
NIGHT_PARTS = 4


@functools.cache
def _columns(schema: str) -> Row:
    return Row(*(column.split()[0] for column in schema.split(", ")))


def _row(schema: str, *values) -> Row:
    """A row with the column names of ``schema``."""
    return _columns(schema)(*values)


def _order(row: Row) -> tuple:
    return tuple(row[c] for c in _ORDER)


class FirstDeliveries(StatefulProcessor):
    """Passes on the first delivery of every line; the state of a part of a night lists its lines.

    A batch adds one entry to that list, the hashes of its new lines with spaces between them.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getListState("seen", "content string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        seen = {content for (entry,) in self.seen.get() for content in entry.split()}
        new: dict[str, Row] = {}
        for row in rows:
            content = row["content"]
            if content not in seen and (content not in new or _order(row) < _order(new[content])):
                new[content] = row
        if new:
            self.seen.appendValue((" ".join(new),))
        for row in new.values():
            yield _row(DELIVERY, *_order(row), row["MJD_obs"], row["obs"], row["kast"])

    def close(self) -> None:
        pass


def first_deliveries(lines: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Good lines of a stream of delivered lines, without redeliveries (columns of ``DELIVERY``).

    With ``aliases`` (column ``alias``), only lines of these designations are
    compared and kept. Equal lines have the same designation.

    Of equal lines in one batch the earliest delivery counts. Equal lines name the
    same night, so a line is compared with those of its night. There are few keys
    however many lines a night has. Lines without a time are dealt by their text.
    """
    delivery = F.struct(F.unix_micros("received_at").alias("received_us"), "file_name", "line_no", "MJD_obs", "obs", "kast",
                        F.sha2(data_text(F.col("line")), 256).alias("content"))
    # Not a filter: Spark would move it ahead of the parsing and of the exchange, and parse every line twice.
    good = classify_lines(lines).select(F.inline(F.when(F.col("kind") == GOOD, F.array(delivery))))
    if aliases is not None:
        good = good.join(aliases.select(F.col("alias").alias("kast")), "kast", "left_semi")
    text = F.hash("content")
    night = F.coalesce(F.floor("MJD_obs").cast("bigint"), -1 - F.pmod(text, F.lit(1000)).cast("bigint"))
    keyed = good.withColumn("night", night).withColumn("part", F.pmod(text, F.lit(NIGHT_PARTS)))
    return keyed.groupBy("night", "part").transformWithState(FirstDeliveries(), DELIVERY, "Append", "None")


OBJECT_STATE = ("name string, n_detections bigint, first_mjd_obs double, last_mjd_obs double, stations array<string>, "
                "last_received_us bigint")


def _least(*values):
    return min((v for v in values if v is not None), default=None)


def _most(*values):
    return max((v for v in values if v is not None), default=None)


class ObjectState(StatefulProcessor):
    """Counts, sightings and stations of an object, given out anew when lines arrive for it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", OBJECT_STATE.removeprefix("name string, "))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        n, first, last, stations, received = self.known.get() or (0, None, None, [], None)
        stations = set(stations)
        for row in rows:
            n += 1
            first, last = _least(first, row["MJD_obs"]), _most(last, row["MJD_obs"])
            stations.add(row["station"])
            received = _most(received, row["received_us"])
        state = (n, first, last, sorted(stations), received)
        self.known.update(state)
        yield _row(OBJECT_STATE, key[0], *state)

    def close(self) -> None:
        pass


NEW_OBJECT = ("name string, first_received_us bigint, first_file_name string, first_line_no bigint, "
              "first_mjd_obs double, n_lines bigint, is_alert boolean")


class NewObject(StatefulProcessor):
    """The earliest line and the number of lines of an object; an alert when it is first seen."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState(
            "known", NEW_OBJECT.removeprefix("name string, ").removesuffix(", is_alert boolean"))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.known.get()
        *first, n = known or (None, 0)
        for row in rows:
            n += 1
            if first[0] is None or _order(row) < tuple(first[:3]):
                first = [*_order(row), row["MJD_obs"]]
        self.known.update((*first, n))
        yield _row(NEW_OBJECT, key[0], *first, n, known is None)

    def close(self) -> None:
        pass


def run_keyed_stream(rows: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None],
                     available_now: bool = True) -> None:
    """Hand every batch of ``rows`` to ``write(batch, batch_id)``, with state in RocksDB.

    With ``available_now`` this returns when all that has arrived is processed.
    The session's own choice of a state store stays as it is.
    """
    conf = rows.sparkSession.conf
    writer = rows.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    chosen = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ROCKSDB)
    try:
        query = writer.start()
    finally:
        conf.set(_PROVIDER, chosen)
    if available_now:
        query.awaitTermination()
