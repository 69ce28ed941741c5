"""Cut long lineages by checkpointing intermediate tables to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.sources.sinks import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared checkpoint folder.

    Used for narrow intermediates that later steps read several times: the
    plan below them runs once, and a lost executor recomputes from the
    checkpoint, not from the source.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/intermediate")
    return df.checkpoint(eager=True)
