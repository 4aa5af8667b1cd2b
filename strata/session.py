"""Session-level helpers: where jobs may write, and how lineage is cut.

Jobs write only below a work folder taken from the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, wiring it into the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, below the shared checkpoint folder.

    Every call makes its own folder, so concurrent or repeated runs never
    overwrite each other's intermediate tables.  The folder is removed when the
    session's JVM ends.
    """
    parent = checkpoint_root(spark).rsplit("/", 1)[0]
    folder = f"{parent}/strata-work/{name}-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of the queries started within, as soon as each has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to a work folder and read it back.

    This cuts lineage like a checkpoint; beyond that Spark knows the size of what
    it reads, so that it broadcasts a small table in a join and shuffles a large one.
    Nothing reads the shuffles behind the written table again, so their files go at once.
    """
    return _write_and_read(df, f"{work_dir(df.sparkSession, name)}/rows")


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are deleted when the block ends.

    Only what is computed within the block may read them.
    """
    folder = work_dir(spark, name)
    try:
        yield lambda df, table: _write_and_read(df, f"{folder}/{table}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same partitions twice (for
    example gap-free numbering); a lost executor then re-reads the files instead
    of recomputing a possibly different partitioning.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
