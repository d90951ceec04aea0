"""Streaming maintenance of sessions, first stages, daily activity and alerts.

The landing stream is read with Structured Streaming and every micro-batch is
folded into versioned state by :func:`plateflow.plans.incremental.fold_batch`
inside ``foreachBatch``. Late rows are never dropped: a late event recomputes
its user's sessions and every day those sessions touch. Progress lives in the
query's checkpoint; a micro-batch replayed after a failure carries the same
batch id, finds its version already recorded and changes nothing, so a stop
and restart neither loses nor double-counts rows.

No watermark is used: lateness is unbounded here (rows arrive up to 30 days
late and none may be dropped), so the state is kept in tables rather than in
the streaming state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plateflow.plans.incremental import LANDED, StateFolder, fold_batch
from plateflow.sources.schemas import SCHEMAS

STATIC_VERSION = "000000000000"


def batch_version(batch_id: int) -> str:
    """Zero-padded version of a micro-batch; versions sort in batch order."""
    return f"{batch_id + 1:012d}"


def split_landing(batch: DataFrame, table_column: str | None, default_table: str) -> dict[str, DataFrame]:
    """Raw rows of one micro-batch per landing table.

    With ``table_column`` the stream carries several tables in one envelope
    (the union of their columns plus the table name); without it every row
    belongs to ``default_table``.
    """
    if table_column is None:
        return {default_table: batch.select(*SCHEMAS[default_table].fieldNames())}
    out = {}
    for name in LANDED:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
        out[name] = batch.filter(F.col(table_column) == name).select(*cols)
    return out


def fold_static(state: StateFolder, frames: dict[str, DataFrame], restaurants: DataFrame, outputs) -> None:
    """Folds tables read as they stand (not streamed) once, before the first micro-batch."""
    if state.latest() is None:
        fold_batch(state, STATIC_VERSION, frames, restaurants, outputs=outputs)


def start_fold(
    spark: SparkSession,
    landing_stream: DataFrame,
    restaurants: DataFrame,
    state_folder: str,
    checkpoint_location: str,
    outputs: tuple[str, ...],
    static: dict[str, DataFrame] | None = None,
    table_column: str | None = None,
    default_table: str = "app_events",
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the streaming fold; returns the running query.

    ``static`` holds landing tables read as they stand (for example the user
    profiles when only events stream). ``available_now`` processes everything
    available and stops; otherwise the query keeps running on a fixed trigger.
    """
    state = StateFolder(spark, state_folder)
    if static:
        fold_static(state, static, restaurants, outputs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        frames = split_landing(batch, table_column, default_table)
        fold_batch(StateFolder(batch.sparkSession, state_folder), batch_version(batch_id), frames,
                   restaurants, outputs=outputs)

    writer = (
        landing_stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, state_folder: str, name: str) -> DataFrame | None:
    """The latest version of a table maintained by the fold."""
    return StateFolder(spark, state_folder).table(name)
