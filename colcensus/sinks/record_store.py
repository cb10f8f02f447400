"""The job-record store: documents keyed by job id, updated by partial writes.

Every write appends one row in the layout of the ``record_writes`` table with
the next version number; NULL fields are "not supplied". Reading a job folds
its writes with :func:`colcensus.operators.jobs.latest_state`, so a field keeps
its last supplied value and updates never clear ``total`` or ``start_time``. A
result produced by a Spark job is written by that job straight into the store;
it never passes through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.operators.jobs import latest_state

SCHEMA = ("job_id string, index_name string, doc_type string, version bigint, "
          "written_at timestamp_ntz, current int, total int, status string, "
          "start_time timestamp_ntz, result string, logged_at timestamp_ntz")


def _utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class JobRecordStore:
    def __init__(self, spark: SparkSession, path: str, index_name: str, doc_type: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.index_name = index_name
        self.doc_type = doc_type
        self._versions: dict = {}

    def _stored_version(self, job_id: str) -> int:
        """Highest version already stored for ``job_id`` (0 if none), so a re-run continues it."""
        return int(self.writes().where(F.col("job_id") == job_id).agg(F.max("version")).first()[0] or 0)

    def _next_version(self, job_id: str) -> int:
        if job_id not in self._versions:
            self._versions[job_id] = self._stored_version(job_id)
        v = self._versions[job_id] + 1
        self._versions[job_id] = v
        return v

    def _row(self, job_id, current=None, total=None, status=None, start_time=None, result=None):
        now = _utc_now()
        return (job_id, self.index_name, self.doc_type, self._next_version(job_id), now,
                current, total, status, start_time, result, now)

    def create(self, job_id: str, status: str, start_time: _dt.datetime = None) -> None:
        """The pending document: current 0 of total 100 with the submission time."""
        row = self._row(job_id, 0, 100, status, start_time or _utc_now(), None)
        self.spark.createDataFrame([row], SCHEMA).write.mode("append").parquet(self.path)

    def update(self, job_id: str, current=None, status=None, result=None) -> None:
        row = self._row(job_id, current, None, status, None, result)
        self.spark.createDataFrame([row], SCHEMA).write.mode("append").parquet(self.path)

    def update_with_result(self, job_id: str, current: int, status: str, results: DataFrame,
                           result_col: str = "result") -> bool:
        """Write the update carrying ``results``' single value; False when ``results`` is empty."""
        version = self._next_version(job_id)
        now = F.lit(_utc_now().isoformat(sep=" ")).cast("timestamp_ntz")
        upd = results.limit(1).select(
            F.lit(job_id).alias("job_id"), F.lit(self.index_name).alias("index_name"),
            F.lit(self.doc_type).alias("doc_type"), F.lit(version).cast("bigint").alias("version"),
            now.alias("written_at"), F.lit(current).cast("int").alias("current"),
            F.lit(None).cast("int").alias("total"), F.lit(status).alias("status"),
            F.lit(None).cast("timestamp_ntz").alias("start_time"),
            F.col(result_col).cast("string").alias("result"), now.alias("logged_at"))
        upd.write.mode("append").parquet(self.path)
        written = self.writes().where((F.col("job_id") == job_id) & (F.col("version") == version))
        if written.limit(1).count() == 0:
            self._versions[job_id] = version - 1
            return False
        return True

    def append(self, updates: DataFrame) -> None:
        """Store one update for each of many jobs: ``job_id, index_name, doc_type, version`` and the fields it supplies.

        The caller numbers the versions, one for each update of a job.
        """
        now = F.lit(_utc_now().isoformat(sep=" ")).cast("timestamp_ntz")
        rows = updates.withColumns({"written_at": now, "logged_at": now})
        columns = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in self.spark.createDataFrame([], SCHEMA).schema]
        rows.select(*columns).write.mode("append").parquet(self.path)

    def writes(self) -> DataFrame:
        """All writes; none if nothing has been stored yet."""
        try:
            self.spark.read.parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def run_writes(self, job_id: str) -> DataFrame:
        """The writes of a job's last run: a run starts with a new document, which keeps nothing of earlier ones."""
        own = self.writes().where(F.col("job_id") == job_id)
        began = own.where("start_time IS NOT NULL").agg(F.max("version")).first()[0]
        return own.where(F.col("version") >= F.lit(began or 0))

    def read(self, job_id: str) -> DataFrame:
        """The current document of one job: ``job_id, current, total, status, start_time, result``."""
        doc = latest_state(self.run_writes(job_id))
        return doc.select("job_id", "current", "total", "status", "start_time", "result")
