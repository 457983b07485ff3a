"""Session helpers: building a session, reading tables and locating shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Time zone the library expects as the session zone. Local-date helpers shift
#: instants explicitly, so results only stay zone-independent when the session
#: renders timestamps in UTC.
SESSION_TIME_ZONE = "UTC"


def get_spark(app_name: str = "courtline", master: str | None = None,
              shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session configured the way the library expects (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``.

    Also pins the session time zone to UTC, which the local-date helpers need.
    """
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage, and a missing setting is an
    error. Only a local-mode session (tests, a laptop) without the setting gets
    a fresh private folder, registered as the context's checkpoint directory.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder: jobs write tables and "
                             "checkpoints there")
        root = tempfile.mkdtemp(prefix="courtline-ckpt-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for tables one job writes."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "courtline-work", f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it with a short lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
