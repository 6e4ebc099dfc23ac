"""Stateful micro-batch processing with DataFrame operations and state persisted between batches.

Spark's keyed state sends all of a key's new rows to one task. This module uses ordinary windows and
aggregates instead, which split a hot key across tasks, so a batch can handle a backlog of any size.

Batch boundaries are set per partition, so a batch can contain messages newer than those a lagging partition
has yet to deliver. Only rows before the watermark (the broker time that every active partition has reached)
are `settled` and saved to state. The rest get provisional results and are reprocessed in the next batch.
Results therefore match processing all delivered messages in one batch, regardless of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.operators.history import Ledger
from kerbline.operators.ranking import descending, top_n_per_group
from kerbline.operators.reshape import union_all
from kerbline.session import concurrently
from kerbline.sources.feed import ARRIVAL_ORDER, run_stream
from kerbline.sources.folders import BatchTable

# Rows settled in earlier batches sort first, even ahead of late messages that arrive behind the watermark.
FEED_ORDER = ("arrived_in", *ARRIVAL_ORDER)

# A partition with no messages for this many consecutive batches is considered idle rather than lagging.
MAX_WAIT_BATCHES = 16

# Between full snapshots, batches write only the keys they update. Loading state reads at most this many batches.
STATE_SNAPSHOT_INTERVAL = 16

_PROGRESS = "progress"
_UNSETTLED = "unsettled_rows"


@dataclass(frozen=True)
class StateTable:
    """A state table that retains the latest `depth` rows per key across batches."""

    name: str
    keys: Sequence[str]
    order: Sequence[str] = ARRIVAL_ORDER
    depth: int = 1

    def latest(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, self.keys, descending(["arrived_in", *self.order]), self.depth
        )


class MicroBatch:
    """A single micro-batch of a job, which loads state from earlier batches and saves state for later ones."""

    def __init__(
        self,
        df: DataFrame,
        batch_id: int,
        folder: str,
        patience: int = MAX_WAIT_BATCHES,
    ):
        self.id = batch_id
        self._folder = folder
        self._spark = df.sparkSession
        self._writes: dict[str, Callable[[], object]] = {}
        self._cached: list[DataFrame] = []

        incoming_df = self.cache(df)
        self._progress = self._advanced(incoming_df)
        active_watermarks = [
            watermark
            for watermark, last_batch_id in self._progress.values()
            if last_batch_id > batch_id - patience
        ]
        is_settled = (
            F.unix_micros("broker_time") < min(active_watermarks)
            if active_watermarks
            else F.lit(True)
        )
        pending_df = union_all(
            [incoming_df, self._table(_UNSETTLED).read_some(range(batch_id)[-1:])]
        )
        self.write(_UNSETTLED, pending_df.filter(~is_settled))
        self.rows = pending_df.withColumns(
            {"arrived_in": F.lit(batch_id), "settled": is_settled}
        )

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse until the batch ends."""
        self._cached.append(df.persist())
        return df

    def recall(self, state_table: StateTable) -> DataFrame | None:
        """Load the saved state for the keys in this batch, or return None for the first batch."""
        state_df = self._remembered(state_table)
        if state_df is None:
            return None
        return state_table.latest(
            state_df.join(
                self.rows.select(*state_table.keys).distinct(),
                list(state_table.keys),
                "left_semi",
            )
        )

    def remember(self, state_table: StateTable, df: DataFrame) -> None:
        """Save the latest settled rows per key as state, periodically writing a full snapshot of all keys."""
        previous_state_df = (
            self._remembered(state_table)
            if self.id % STATE_SNAPSHOT_INTERVAL == 0
            else None
        )
        updates_df = df.filter("settled").withColumn("arrived_in", F.lit(self.id))
        self.write(
            state_table.name,
            state_table.latest(union_all([updates_df, previous_state_df])),
        )

    def first_seen(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate against keys settled in earlier batches, and add newly settled keys to the ledger."""
        ledger = Ledger(self._table(f"seen_{key}s"), key)
        seen_keys_df = ledger.matching(self.rows, self.id)
        df = df if seen_keys_df is None else df.join(seen_keys_df, key, "left_anti")
        self._writes[ledger.table.path] = partial(
            ledger.append, df.filter("settled").select(key), self.id
        )
        return df

    def only_new(self, df: DataFrame) -> DataFrame:
        """Filter out state rows loaded from earlier batches."""
        return df.filter(f"arrived_in = {self.id}")

    def write(self, name: str, df: DataFrame) -> None:
        """Queue a write to this batch's partition of the table `name`, to run on `commit`."""
        self._writes[name] = partial(self._table(name).write, df, self.id)

    def commit(self) -> None:
        concurrently(self._spark, self._writes)
        self._table(_PROGRESS).write_note(self._progress, self.id)

    def release(self) -> None:
        for df in reversed(self._cached):
            df.unpersist()

    def _advanced(self, incoming_df: DataFrame) -> dict[str, tuple[int, int]]:
        """Return updated progress per feed partition: its latest broker time and the last batch it appeared in."""
        max_broker_times = (
            incoming_df.groupBy("msg_partition")
            .agg(F.unix_micros(F.max("broker_time")))
            .collect()
        )
        batch_progress = {
            str(partition): (broker_time, self.id)
            for partition, broker_time in max_broker_times
        }
        return self._table(_PROGRESS).note(self.id - 1) | batch_progress

    def _remembered(self, state_table: StateTable) -> DataFrame | None:
        last_snapshot_id = (
            max(self.id - 1, 0) // STATE_SNAPSHOT_INTERVAL * STATE_SNAPSHOT_INTERVAL
        )
        return self._table(state_table.name).read_some(range(last_snapshot_id, self.id))

    def _table(self, name: str) -> BatchTable:
        return BatchTable(self._spark, f"{self._folder}/{name}")


def run_batches(
    stream_df: DataFrame,
    transform: Callable[[MicroBatch], DataFrame],
    folder: str,
    name: str,
    live: bool = False,
    patience: int = MAX_WAIT_BATCHES,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and append the result, with its `settled` column, to the table `name`.

    Each job needs its own folder. A batch reads only the output of earlier batches and overwrites only its
    own, so retries after an interruption are idempotent. If every batch consumes the feed to its end,
    no partition can lag, and a `patience` of 0 settles all rows immediately.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id, folder, patience)
        try:
            batch.write(name, transform(batch))
            batch.commit()
        finally:
            batch.release()

    return run_stream(
        stream_df.writeStream.foreachBatch(process_batch),
        f"{folder}/checkpoints/{name}",
        live,
    )


def read_results(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a job's output: settled rows from all committed batches, plus provisional rows from the latest one."""
    last_batch_id = BatchTable(spark, f"{folder}/{_PROGRESS}").latest()
    results_df = BatchTable(spark, f"{folder}/{name}").read(schema)
    return results_df.filter(
        f"batch_id = {last_batch_id} OR (settled AND batch_id < {last_batch_id})"
    ).drop("batch_id", "settled")
