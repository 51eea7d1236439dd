"""Session-level helpers: where jobs may write, and how big a side may be before it is broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest number of rows a dimension may have before a join stops broadcasting it.
BROADCAST_MAX_ROWS = 2_000_000


def work_root_from(checkpoint_conf: str | None, checkpoint_dir: str | None, warehouse: str) -> str:
    """The folder jobs write below: the configured checkpoint folder, else one in the warehouse."""
    root = checkpoint_conf or checkpoint_dir
    if not root:
        root = warehouse.rstrip("/") + "/_farebox_checkpoints"
    return root.rstrip("/")


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must materialise intermediate tables write below it, so every executor can reach the
    files. When the session names no such folder, one below the warehouse directory (shared storage
    on a cluster) is used. The folder is also registered as the checkpoint folder of the Spark
    context when none is, so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    root = work_root_from(spark.conf.get("spark.checkpoint.dir", None), sc.getCheckpointDir(),
                          spark.conf.get("spark.sql.warehouse.dir"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work root for one run of a job."""
    return f"{shared_work_root(spark)}/farebox/{label}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check is a bounded count (it stops after ``max_rows + 1`` rows). Beyond the bound the frame is
    returned unmarked and the join falls back to a shuffle join, which adaptive execution can still
    split when a key is skewed.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def table_location(spark: SparkSession, table: str) -> str:
    """Where a published table's files live: in the warehouse, so a refresh replaces the old copy."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}"
