"""Cutting the lineage of iterative jobs in storage that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

from estatelens.session import shared_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from the checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``.  Where that is not
    set, a single-machine session gets a temporary folder; a cluster session
    fails, because its executors could not see one another's files.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        try:
            folder = shared_folder(df.sparkSession)
        except RuntimeError:
            if context.master != "local" and not context.master.startswith("local["):
                raise
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()
