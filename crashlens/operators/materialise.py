"""Computing an intermediate table once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once: kept in the checkpoint folder where the session has one, which also
    ends its lineage, else cached."""
    context = df.sparkSession.sparkContext
    folder = context.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if not folder:
        return df.cache()
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
