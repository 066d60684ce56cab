"""Session construction and shared-folder helpers.

Jobs never invent a machine-local scratch folder on a cluster: anything they
must write (run results, model folders, streaming checkpoints) goes under an
explicit output URI, the ``taxilens.output.dir`` setting, or the cluster's
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "taxilens.output.dir"


def build_session(app_name: str = "taxilens", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the trip jobs are tuned for.

    Adaptive execution re-plans shuffles at run time (partition coalescing
    and skew splitting), and the session time zone is pinned to UTC so that
    any time zone aware value is read the same everywhere; trip times
    themselves are wall-clock values that carry no zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is None and not SparkConf().contains("spark.master"):
        # Started with plain ``python``: nothing named a cluster, so run locally.
        master = "local[*]"
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs may write intermediate and result data.

    Order: the ``taxilens.output.dir`` setting, then the checkpoint folder the
    cluster names. Only a local-mode session without either gets a fresh
    temporary folder, which it also registers as its checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    checkpoint = spark.sparkContext.getCheckpointDir()
    if configured:
        if not checkpoint:
            spark.sparkContext.setCheckpointDir(f"{configured.rstrip('/')}/checkpoints")
        return configured.rstrip("/")
    if checkpoint:
        return checkpoint.rstrip("/")
    if _is_local(spark):
        folder = tempfile.mkdtemp(prefix="taxilens-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir or taxilens.output.dir to a location every executor can reach"
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
