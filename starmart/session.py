"""Session helpers: building a session and finding the shared storage folder.

Jobs that store tables, stage refreshes or keep streaming progress write below the
folder that the cluster names in ``spark.checkpoint.dir``.  That folder must live on
storage every executor can reach; the helpers never fall back to a machine-local
folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Streams keep their state in RocksDB, off the JVM heap, so state can outgrow memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starmart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for the warehouse jobs.

    Adaptive execution stays on so that joins against small dimensions become
    broadcast joins at run time, skewed join partitions are split and shuffle
    partitions are coalesced.  Streaming state lives in RocksDB.  The session time
    zone is UTC: keys are built from wall-clock text, and arrival instants are
    compared in UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, staging and streaming progress.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, one fresh folder per application is created and registered as the
    checkpoint folder;
    on a cluster an unset value is an error, because a machine-local folder would
    not be visible to the other executors.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a folder on shared storage")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="starmart-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/starmart/{job}-{uuid.uuid4().hex[:12]}"
