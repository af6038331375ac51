"""Session construction and the shared work folder.

Jobs that must survive the loss of an executor write their checkpoints, sink
tables and lineage cuts below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the running session; a fresh
local folder is only created when the setting is absent, as in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rillet", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """A session with the settings every flow relies on (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a single-machine (``local``) session gets a new local folder;
    any other session must name a shared folder, since executors on other
    machines cannot reach a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
        root = tempfile.mkdtemp(prefix="rillet-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<work root>/rillet/<job>/<run id>``."""
    return f"{work_root(spark)}/rillet/{job}/{uuid.uuid4().hex}"


def run_tag() -> str:
    """A short unique suffix for catalog table names of one run."""
    return uuid.uuid4().hex[:12]
