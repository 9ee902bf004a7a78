"""Session-level helpers: where a job may write scratch and default output.

On a cluster, intermediate tables and default outputs must live on shared
storage that every executor and a restarted driver can reach.  The folder is
taken from the session's ``spark.checkpoint.dir`` setting (the place lineage
is cut with ``checkpoint()``).  A session on one machine that sets none uses the
SQL warehouse folder; on a cluster the setting is required.
Every run gets a new sub-folder, so a run never deletes another run's files.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def default_root(spark: SparkSession) -> str:
    """Where results go that outlive the run and were given no folder: next to the SQL tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martsmith"


def overlapping(path: str, other: str) -> bool:
    """Whether one folder is, or lies in, the other.

    A folder written without its scheme or store may be the same as one with
    them, so only the parts that both name tell them apart.
    """
    own, others = urlsplit(path), urlsplit(other)
    for a, b in ((own.scheme, others.scheme), (own.netloc, others.netloc)):
        a, b = ("s3" if x in ("s3a", "s3n") else x for x in (a, b))
        if a and b and a != b:
            return False
    first, second = (posixpath.normpath("/" + p.path.strip("/")).rstrip("/") + "/" for p in (own, others))
    return first.startswith(second) or second.startswith(first)


def version() -> str:
    """A new, unique folder name that starts with the time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under :func:`shared_root` for one run of ``label``."""
    return f"{shared_root(spark)}/martsmith/{label}/{version()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/martsmith/checkpoints")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    The plan after it starts at a plain file scan: its size is known to the
    planner, lost executors cost no recomputation, and skewed joins on it can
    be split.  The files stay until the shared folder is cleaned up.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to reliable shared storage and restart its lineage.

    Used where a plan would otherwise grow with each iteration.  Reliable
    checkpoints survive the loss of executors, unlike local checkpoints.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
