"""Shared storage for intermediate results that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from placelex.session import default_settings

STEPS_PER_TABLE_WRITE = 4
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a new folder that lasts as long as the process.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="placelex-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/placelex-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared folder.

    This is slower than a checkpoint, but Spark plans with a table's actual size, whereas a
    checkpoint inherits its plan's size estimate. The table is also compressed, and upstream shuffle
    files are cleaned up as soon as it is written. ``options`` are passed to the writer.
    """
    path = resolve_output_folder(rows.sparkSession)
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_step(rows: DataFrame, step: int) -> DataFrame:
    """Materialize the state of an iterative algorithm at the given 1-based ``step``.

    Joins multiply size estimates, so over many iterations they grow until planning stalls.
    Periodically writing a table resets the estimate to the actual size.
    """
    return (
        materialize(rows)
        if step % STEPS_PER_TABLE_WRITE
        else materialize_as_table(rows)
    )
