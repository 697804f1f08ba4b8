"""Limit executor disk usage in jobs that shuffle a corpus several times."""

from pyspark.sql import DataFrame

from firmweave.settings import ensure_checkpoint_dir


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared checkpoint directory and delete its upstream shuffle files.

    Spark keeps shuffle files until their dependencies are garbage collected, which can take hours. A job that shuffles
    the full corpus at each step would need disk space for all of those shuffles at once. The files are safe to delete
    after a reliable checkpoint, even if an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
