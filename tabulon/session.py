"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tabulon", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, ANSI, AQE and skew joins."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Session settings the jobs rely on, applied to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON objects with a repeated key keep the last value, as common JSON readers do.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session without it
    gets a fresh folder of its own, which is then registered as the checkpoint folder.
    """
    prepare_session(spark)
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tabulon-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = os.path.join(base, "tabulon", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the rows once (an RDD checkpoint runs
    the plan a second time to write its files) and stores them columnar, so later readers
    prune columns and push filters into the scan.
    """
    path = new_work_dir(df.sparkSession, f"stage-{name}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
