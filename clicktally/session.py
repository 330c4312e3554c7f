"""Session settings and the shared folder that jobs write into.

Jobs write their outputs, count-table versions and stream checkpoints under
the shared folder a cluster names in ``spark.checkpoint.dir``, so that every
executor and a restarted driver see the same files.  Each run takes a new
sub-folder and never removes anything it did not create itself.  When the
setting is missing on a local master (a laptop or a test), a fresh temporary
folder is taken instead; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", app_name: str = "clicktally", shuffle_partitions: int = 8, conf: dict | None = None
) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UI off); ``conf`` adds settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, str(value))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} must name a folder shared by the cluster; jobs keep outputs and checkpoints there"
            )
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="clicktally-")
        root = _LOCAL_ROOTS[app]
    root = root.rstrip("/")
    if _CONFIGURED.get(sc.applicationId) != root:
        sc.setCheckpointDir(root)
        _CONFIGURED[sc.applicationId] = root
    return root


# Folders taken for local sessions that have no spark.checkpoint.dir, per application.
_LOCAL_ROOTS: dict[str, str] = {}
_CONFIGURED: dict[str, str] = {}


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/clicktally/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of its own and read back, so that later steps don't repeat its work."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
