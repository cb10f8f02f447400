"""A result store keyed by id, on plain Parquet folders.

Each write adds a generation folder ``gen=<g>`` holding the written rows;
reading takes, for every key, the row of its latest generation. So a write
replaces exactly the keys it contains - an empty-string result included - and
leaves every other key as it was, without rewriting them. Generations named by
a streaming batch id make a replayed batch overwrite its own folder, which keeps
replays idempotent. Reading one key filters on the key column, which Parquet
pushes down to the scan.

:meth:`KeyedStore.compact` merges many small generations into one while the store
stays in use. It writes the merged rows as one more generation, each row with the
name of the generation it came from, and then a list of the merged ones, which
readers skip from then on. Until that list is complete nothing changes for them:
a compaction that was cut off leaves only rows equal to those it copied. Writes
that end meanwhile aren't on the list and count as ever. A generation counts once
Spark has marked it as complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The column that names a row's generation, and the folder of lists of merged generations.
ORDER, MERGED = "_gen", "merged"


def batch_generation(batch_id: int, suffix: str = "") -> str:
    """Generation of a streaming batch; ``suffix`` orders a write just after that batch."""
    return f"b{int(batch_id):020d}{suffix}"


def _generation(batch_id=None) -> str:
    if batch_id is not None:
        return batch_generation(batch_id)
    return f"t{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


class KeyedStore:
    def __init__(self, spark: SparkSession, path: str, key):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self._made: set[str] = set()

    def write(self, df: DataFrame, batch_id=None, generation: str = None) -> str:
        """Store ``df``'s rows, replacing earlier rows with the same key. Returns the generation.

        ``df`` holds each key once.

        Stores fed by a stream use batch generations only (``batch_id`` or a
        ``generation`` from :func:`batch_generation`); other stores use the
        default time-ordered generations.
        """
        gen = generation or _generation(batch_id)
        self._write_generation(df.withColumn(ORDER, F.lit(gen)), gen)
        return gen

    def _write_generation(self, rows: DataFrame, gen: str) -> None:
        self._made.add(gen)
        rows.sortWithinPartitions(*self.key).write.mode("overwrite").parquet(f"{self.path}/gen={gen}")

    def _folder(self, *names: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join((self.path, *names)))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _complete(self, *names: str) -> bool:
        files, path = self._folder(*names, "_SUCCESS")
        return files.exists(path)

    def _names(self, *names: str) -> list[str]:
        files, path = self._folder(*names)
        return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []

    def merged(self) -> set[str]:
        """Generations that the last complete compaction has merged."""
        for version in reversed(self._names(MERGED)):
            if self._complete(MERGED, version):
                return {r.gen for r in self.spark.read.parquet(f"{self.path}/{MERGED}/{version}").collect()}
        return set()

    def generations(self) -> list[str]:
        """Generations that a reader needs."""
        merged = self.merged()  # first: a generation that replaces others is there before the list of them
        there = [n.removeprefix("gen=") for n in self._names() if n.startswith("gen=")]
        return [g for g in there if g not in merged and self._complete(f"gen={g}")]

    def has_data(self) -> bool:
        """Whether any generation has been written."""
        return bool(self.generations())

    def _rows(self, generations: list[str] = None) -> DataFrame:
        found = self.generations() if generations is None else generations
        if not found:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.spark.read.parquet(*(f"{self.path}/gen={g}" for g in found))

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The row of each key's latest generation, and that generation."""
        return rows.groupBy(*self.key).agg(F.max_by(F.struct(*rows.columns), ORDER).alias("_r")).select("_r.*")

    def read_all(self) -> DataFrame:
        """The latest row of every key."""
        return self._latest(self._rows()).drop(ORDER)

    def read_written(self) -> DataFrame:
        """Every row, without looking for later ones of its key: for stores in which each key is written once."""
        return self._rows().drop(ORDER)

    def read_generation(self, generation: str) -> DataFrame:
        """The rows of one write."""
        return self._rows([generation]).drop(ORDER)

    def read_keys(self, keys: DataFrame, on=None) -> DataFrame:
        """The latest rows whose ``on`` columns (default: the key) appear in ``keys``.

        Rows are filtered before the per-key fold, so only the listed keys are aggregated.
        """
        on = list(on or self.key)
        rows = self._rows()
        hit = rows.join(keys.select(*on).distinct(), on, "left_semi").select(*rows.columns)
        return self._latest(hit).drop(ORDER)

    def read(self, key_value) -> DataFrame:
        """The latest row for one key (single-column keys)."""
        return self._latest(self._rows().where(F.col(self.key[0]) == F.lit(key_value))).drop(ORDER)

    def compact(self) -> None:
        """Merge all complete generations into one; the store may be read and written meanwhile.

        The merged folders stay for readers that have begun already; see :meth:`remove_merged`.
        """
        before = self.merged()
        live = self.generations()
        if len(live) < 2:
            return
        # The name orders nothing: rows keep the generation they came from.
        self._write_generation(self._latest(self._rows(live)), f"{live[-1]}m{uuid.uuid4().hex[:8]}")
        there = {n.removeprefix("gen=") for n in self._names() if n.startswith("gen=")}
        done = [(g,) for g in sorted(set(live) | before & there)]
        self.spark.createDataFrame(done, "gen string").coalesce(1).write.parquet(f"{self.path}/{MERGED}/{_generation()}")

    def remove_merged(self) -> int:
        """Delete merged generations once no reader from before the compaction is left; returns their number.

        Only folders that this object wrote itself are deleted.
        """
        gone = sorted(self.merged() & self._made)
        for gen in gone:
            files, path = self._folder(f"gen={gen}")
            files.delete(path, True)
        self._made -= set(gone)
        return len(gone)
