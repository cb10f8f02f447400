"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of Parquet files as a stream, keeps its state in
Spark's state store under a checkpoint folder, and writes each micro-batch's
changed rows into a :class:`colcensus.sinks.keyed_store.KeyedStore` under a
generation named by the batch id. Restarting with the same folders resumes from
the last committed batch; a replayed batch rewrites its own generation, so no
row is counted twice.
"""
