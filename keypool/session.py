"""Session settings and the shared working folder.

Jobs that write tables, CSV exports or streaming checkpoints place them under
the folder the cluster names in ``spark.checkpoint.dir``: a shared file system
every executor and a restarted driver can reach.  Each application run gets
its own sub-folder, so a job only ever replaces what the same run wrote.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for; adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime statistics.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "keypool",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    it gets a fresh folder of its own (and that folder becomes its checkpoint
    directory); a cluster session without it is an error, because a local
    folder would not be visible to executors or survive the driver.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) before running keypool jobs"
            )
        folder = tempfile.mkdtemp(prefix="keypool-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` that belongs to this application run only."""
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/keypool/{app}/{name}"
