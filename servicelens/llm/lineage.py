"""Cut lineage through the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from servicelens.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from the written copy.

    Later steps that read the result several times neither repeat the work nor
    depend on the executors that did it.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        shared_dir(df.sparkSession)
    return df.checkpoint()
