"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest partition, in shuffled bytes, that a join may keep in memory instead of sorting both sides.
HASH_JOIN_PARTITION = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Settings the plans rely on: adaptive execution coalesces small shuffle
# partitions, turns joins into broadcasts once a side is measured small, and
# splits skewed join partitions (a wholesale customer or a large city).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    HASH_JOIN_PARTITION: "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyspark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def allow_hash_joins(spark: SparkSession) -> None:
    """Let adaptive execution hash the side of a join whose partitions are small, unless the session says otherwise."""
    if spark.conf.get(HASH_JOIN_PARTITION, None) is None:
        spark.conf.set(HASH_JOIN_PARTITION, RECOMMENDED_CONF[HASH_JOIN_PARTITION])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is required.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="tallyspark-checkpoint-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder as Parquet and read back.

    What is read several times is then computed once, takes little room and
    does not depend on the executors that made it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's outputs."""
    return f"{checkpoint_dir(spark)}/tallyspark/{name}-{uuid.uuid4().hex[:12]}"
