"""Session settings and the shared work folder jobs write into."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC rendering and runtime re-planning.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams that remember keys keep them on disk rather than in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "objectloom", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect; extra settings win."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[dict[str, str]]:
    """Hold ``conf`` in the session for what runs inside, then put back what was there."""
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield conf
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write into.

    It is the folder the cluster names in ``spark.checkpoint.dir``, or the
    checkpoint folder the application set with ``setCheckpointDir``. When
    neither exists and Spark runs in local mode (tests, a laptop), a fresh
    folder is made and set as the checkpoint folder; on a cluster one of
    the two is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    root = tempfile.mkdtemp(prefix="objectloom-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path under the work root that no earlier run used."""
    return os.path.join(work_root(spark), "objectloom", f"{name}-{uuid.uuid4().hex[:12]}")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system it lies on, as tasks need it to open files themselves."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, for results that several steps read."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
