"""Session settings and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast of small
# join sides, skew splitting, partition coalescing) and a fixed UTC zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "matchlog") -> SparkSession:
    """A local session for development and tests (web UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       "spark.ui.enabled": "false", "spark.driver.memory": "8g"}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster must name a shared folder, since a machine-local one would not
    be visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="matchlog-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/matchlog/{name}-{uuid.uuid4().hex[:12]}"


def version_dir(out: str) -> str:
    """A new folder in ``out`` for the files of one run, so that earlier runs keep theirs; names sort by time."""
    return f"{out.rstrip('/')}/run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where several consumers read an expensive result (such as the
    rating walk), so the work runs once. The checkpoint goes to the
    session's shared checkpoint folder, so lost executors do not lose it.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def keep(df, name: str):
    """Write ``df`` to a new folder of the shared folder and read it back.

    Like ``materialize``, but Spark knows the size of what it reads, so it
    picks joins by it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
