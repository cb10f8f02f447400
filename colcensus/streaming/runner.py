"""Starting and draining streaming queries over Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from colcensus.sinks.keyed_store import KeyedStore


def parquet_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Files of ``source`` as a stream, oldest first, ``max_files_per_trigger`` per batch."""
    schema = spark.read.parquet(source).schema
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))


def keyed_sink(store: KeyedStore, transform=None):
    """``foreachBatch`` function writing each batch (optionally transformed) to ``store``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        store.write(rows, batch_id=batch_id)
    return write


def run_until_caught_up(df: DataFrame, sink, checkpoint: str, output_mode: str = "update",
                        name: str = None) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
