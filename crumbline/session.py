"""Session helpers: a sensible local session and shared scratch locations."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "crumbline") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so joins against dimension tables turn
    into broadcast joins once their runtime size is known, skewed join
    partitions are split, and small shuffle partitions are coalesced.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_TASK_ROWS = 1 << 19  # narrow rows that a task sorts or groups within some 150 MB


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Shuffle partitions for ``rows``: as many as the session sets, or more where a task would have to spill."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / _TASK_ROWS))


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder the cluster configured.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a
    fresh private folder; a cluster session without one is an error,
    because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crumbline-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running crumbline jobs")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/crumbline-{name}-{uuid.uuid4().hex}"
