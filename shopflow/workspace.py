"""Where jobs read their tables and where they keep the files they write.

Jobs that write (exports, managed tables, stream checkpoints) put their output under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.  Every call takes a
fresh sub-folder, so a lazily returned DataFrame keeps its files and concurrent runs never
collide.  On a local master with no checkpoint folder configured a private temporary
folder is used instead; on a real cluster the setting is required, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(sf_dir: str, name: str) -> str:
    """Path of one table (one Parquet file or folder) inside a data folder."""
    return os.path.join(sf_dir, f"{name}.parquet") if "://" not in sf_dir else f"{sf_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder; Catalyst prunes its columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(sf_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local
    master without that setting gets a temporary folder, which is then registered as the
    checkpoint folder too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not base and sc is not None:
        base = sc.getCheckpointDir()
    if not base:
        if not spark.conf.get("spark.master", "").startswith("local") or sc is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="shopflow-")
        sc.setCheckpointDir(base)
    elif sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (a remote client)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root, named for its purpose and this run.

    Nothing is created: the writer that first uses the path creates it.
    """
    stamp = time.strftime("%Y%m%d%H%M%S")
    return f"{shared_root(spark)}/shopflow/{purpose}-{stamp}-{uuid.uuid4().hex[:10]}"


def fresh_name(prefix: str) -> str:
    """A unique catalog identifier for a database or table created by one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def database_location(spark: SparkSession, database: str) -> str:
    """Location for a named database under the shared root, stable for the life of the application.

    It is only used when the database does not exist yet.  A session catalog that forgets its
    databases when the application ends (the in-memory catalog) gets a new location in the
    next application, so old table folders never block new managed tables.
    """
    app = spark.conf.get("spark.app.id", None) or "session"
    return f"{shared_root(spark)}/shopflow/warehouse/{app}/{database}.db"


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Applies SQL settings for the duration of a block and restores the previous values."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's task slots (the context's default parallelism), or the shuffle setting without a context."""
    sc = _context(spark)
    if sc is not None:
        return max(1, sc.defaultParallelism)
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
