"""Session settings the engine reads or recommends.

The library never creates a session; callers pass their own. Lineage is cut
only with reliable checkpoints in the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never loses a checkpointed
intermediate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings suited to these jobs. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns a sort-merge join into
# a broadcast join only when the runtime size of a side is below the
# threshold, so no join is hinted by hand.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext use the session's checkpoint folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for one run."""
    return f"{checkpoint_root(spark)}/curvefold-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return it.

    Used between rounds of iterative jobs so plans stay short and a lost
    executor recomputes nothing before the checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
