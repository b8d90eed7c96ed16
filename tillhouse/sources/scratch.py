"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.settings import MissingSetting
from tillhouse.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors can access and which survives executor loss.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise MissingSetting(
            f"missing setting: {CHECKPOINT_DIR_KEY} must name a shared folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def new_step_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, removed by any enclosing :func:`temporary_steps`."""
    return f"{_job_folder.get() or _get_application_folder(spark)}/step-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back to truncate lineage.

    The result survives executor loss. Unlike a checkpoint, it also provides size statistics for
    join planning and supports column pruning.
    """
    path = new_step_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized within the block in a temporary folder that is deleted on exit.

    Use this only for jobs that write their output before the block ends.
    """
    folder = Folder(spark, _get_application_folder(spark)).new_subfolder("job-")
    token = _job_folder.set(folder.location)
    try:
        yield
    finally:
        _job_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/tillhouse/{spark.sparkContext.applicationId}"
