"""Writing stage outputs as Parquet.

Every sink refuses to overwrite by default (``mode="error"``), so a rerun
never silently replaces an earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a stage result; an existing path is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)


def write_rebalanced(df: DataFrame, path: str, partitions: int | None = None,
                     mode: str = "error") -> None:
    """Write rows spread evenly over files.

    Without ``partitions`` a ``REBALANCE`` hint lets adaptive execution pick
    evenly sized output partitions (splitting skewed ones) from runtime
    statistics; with it, rows go round robin into that many files.
    """
    out = df.repartition(partitions) if partitions else df.hint("rebalance")
    out.write.mode(mode).parquet(path)


def write_per_station(curves: DataFrame, root: str, mode: str = "error") -> None:
    """Write light curves as one dataset per station, ``root/station=<code>/``.

    A single write partitioned by the IAU code replaces one scan and one
    write per station; readers select a station by partition pruning.
    """
    curves.write.mode(mode).partitionBy("station").parquet(root)
