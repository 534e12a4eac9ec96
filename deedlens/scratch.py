"""Checkpoint and stage intermediate results so they survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from deedlens.sources import files

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="deedlens-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not active_dir:
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = files.join(get_checkpoint_root(spark), f"deedlens-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def resolve_job_dir(spark: SparkSession, work_dir: str | None, job_name: str) -> str:
    """Return the job's directory under ``work_dir``, or under a new scratch directory if unset."""
    return files.join(work_dir or create_scratch_dir(spark), job_name)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` once, so that all consumers see the same rows in the same partitions."""
    if df not in _materialized:
        get_checkpoint_root(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def stage(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet. Prefer this to ``materialize`` for wide rows read by column."""
    staging_dir = files.join(create_scratch_dir(df.sparkSession), "rows")
    df.write.parquet(staging_dir)
    staged = df.sparkSession.read.schema(df.schema).parquet(staging_dir)
    _materialized.add(staged)
    return staged
