"""Session helpers: local sessions for tests and scripts, and the shared work folder.

Jobs that must cut lineage or publish state write under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; it is read from the session and only filled in for local sessions
that lack it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyline") -> SparkSession:
    """A local session with the settings the library expects (AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to every executor"
            )
        configured = tempfile.mkdtemp(prefix="tallyline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for this run's outputs."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root, "tallyline", *parts, uuid.uuid4().hex])


def output_path(spark: SparkSession, name: str) -> str:
    """The folder under the shared checkpoint folder where jobs leave the files called ``name``, the same each time."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tallyline/output/{name}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows as earlier ones
    (partition ids, positions) even if executors are lost and tasks rerun.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)




def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished steps deleted now.

    Spark deletes them when the driver's garbage collector finds them unused. A driver with little
    else to do seldom collects, so they would pile up on the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()
