"""File-arrival sources and replay-safe sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# How often a long-running query polls its folder for new files.
POLL_INTERVAL = "30 seconds"
# Files per micro-batch: a backfill of many files is split into batches of
# bounded size instead of one batch holding all history.
MAX_FILES_PER_BATCH = 1000


def stream_file_arrivals(
    spark: SparkSession,
    folder: str,
    fmt: str,
    schema: T.StructType,
    glob: str | None = None,
    options: dict | None = None,
    max_files_per_batch: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """A stream of the rows of files appearing in ``folder`` (matching ``glob``).

    Each file is picked up once.  Files must be complete when they appear
    (write elsewhere, then move in) and are never rewritten in place.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(folder)


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_incremental(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    interval: str = POLL_INTERVAL,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle_batch(batch, batch_id)`` for every micro-batch of ``stream``.

    With ``available_now`` the query takes everything that has landed, then
    stops (a scheduled run); otherwise it keeps polling every ``interval``.
    ``handle_batch`` must be idempotent per ``batch_id``: after a failure the
    last batch is replayed with the same id and the same rows.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
    )
    if name:
        writer = writer.queryName(name)
    query = _start(writer, available_now, interval)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def batch_folder(root: str, batch_id: int, column: str = "load_batch") -> str:
    """The folder holding one micro-batch's output under ``root``."""
    return f"{root.rstrip('/')}/{column}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder, replacing it on a replay."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole result at ``path`` (for complete-mode aggregates)."""
    df.write.mode("overwrite").format(fmt).save(path)


def append_unseen(batch: DataFrame, target, keys: list[str]) -> None:
    """Append the rows of ``batch`` whose ``keys`` are not in ``target`` yet.

    For targets that cannot replace a batch's output (a database table), this
    makes a replayed micro-batch harmless: rows it already wrote are skipped.
    ``target`` is a :class:`quarry.sources.jdbc.TableRef`; there must be a
    single writer.  Comparing is an anti join on the keys (a shuffle join, or
    a broadcast of the batch's keys by AQE when they are small).
    """
    spark = batch.sparkSession
    existing = target.read(spark).select(*keys)
    fresh = batch.join(existing, keys, "left_anti")
    target.append(fresh)
