"""Tables that streaming micro-batches publish into.

``VersionedTable`` holds small results that are replaced whole by every
batch (a member snapshot, running totals): each batch writes version
``v=<batch id>`` and then its entry in the commit log; readers see the
latest committed version. ``SummedTable`` holds keyed sums that batches add
to: each batch writes only its own delta, and a compacted base is written
every few batches. In both, a batch that runs again after a restart
rewrites exactly what it wrote before, so nothing is counted twice.

Both remove what later batches have superseded, entries of the log included,
as far as the same table object wrote it. What a stopped process left behind
stays, and readers skip it without listing it on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Versions that stay readable: the latest, and the one that a repeat of the
# latest batch starts from.
KEPT_VERSIONS = 2


def _remove(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """A small text file that appears whole, unless it is there already."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(target):
        return
    # Names that begin with an underscore are hidden from readers.
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}")
    out = files.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    files.rename(draft, target)


class CommitLog:
    """One small folder per committed ``(kind, batch id)`` below ``path``."""

    SCHEMA = "kind string, batch_id long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.SCHEMA)

    def _entry(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}-{batch_id:020d}"

    def add(self, kind: str, batch_id: int) -> None:
        entry = self.spark.createDataFrame([(kind, batch_id)], self.SCHEMA).coalesce(1)
        entry.write.mode("overwrite").parquet(self._entry(kind, batch_id))

    def remove(self, kind: str, batch_id: int) -> None:
        _remove(self.spark, self._entry(kind, batch_id))


class VersionedTable:
    """A table at ``path`` with schema ``schema`` and key columns ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self._commits = CommitLog(spark, f"{self.path}/_commits")
        self._known: set | None = None
        self._written: list[int] = []

    def _version_path(self, batch_id: int) -> str:
        return f"{self.path}/v={batch_id:020d}"

    def committed(self) -> list[int]:
        """The latest committed batch ids, ascending."""
        if self._known is None:
            latest = self._commits.rows().select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(KEPT_VERSIONS)
            self._known = {r["batch_id"] for r in latest.collect()}
        return sorted(self._known)

    def latest_before(self, batch_id: int | None = None) -> DataFrame:
        """The latest committed version (with a batch id below ``batch_id``)."""
        ids = [b for b in self.committed() if batch_id is None or b < batch_id]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(ids[-1]))

    def read(self) -> DataFrame:
        """The current table."""
        return self.latest_before(None)

    def write_version(self, batch_id: int, build: Callable[[DataFrame], DataFrame]) -> None:
        """Write version ``batch_id`` as ``build(previous version)``."""
        prev = self.latest_before(batch_id)
        new = build(prev).select(*[f.name for f in self.schema.fields])
        new.write.mode("overwrite").parquet(self._version_path(batch_id))
        if batch_id not in self.committed():
            self._commits.add("version", batch_id)
            self._known.add(batch_id)
            self._written.append(batch_id)
            while len(self._written) > KEPT_VERSIONS:
                old = self._written.pop(0)
                self._commits.remove("version", old)
                self._known.discard(old)
                _remove(self.spark, self._version_path(old))

    def replace_all(self, batch_id: int, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        self.write_version(batch_id, lambda prev: rows)


class SummedTable:
    """A keyed table whose value columns only ever grow by addition, such
    as member sums or daily counts, kept as a compacted base plus one delta
    folder per micro-batch.

    A batch writes only its own aggregated delta (``delta/batch=<id>``), so
    its cost follows the batch, not the table. Readers sum the base and the
    later deltas by key. Every ``compact_every`` batches the current state
    is written as a new base; the base before it, and the deltas since, stay
    until the next one for readers that have already started.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys, sum_cols, compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.sum_cols = list(sum_cols)
        self.compact_every = compact_every
        self._commits = CommitLog(spark, f"{self.path}/_commits")
        self._known: set | None = None
        self._written: set = set()

    def _log(self) -> list:
        # The log is read once per table object, from the last base on; a
        # stream has one writer, which records its own commits in the cached
        # copy as it goes.
        if self._known is None:
            log = self._commits.rows()
            base = log.where("kind = 'base'").agg(F.max("batch_id")).first()[0]
            current = log.where(F.col("batch_id") >= (-1 if base is None else base))
            self._known = {(r["kind"], r["batch_id"]) for r in current.collect()}
        return sorted(self._known, key=lambda x: (x[1], x[0]))

    def _commit(self, kind: str, batch_id: int) -> None:
        if (kind, batch_id) in self._log():
            return
        self._commits.add(kind, batch_id)
        self._known.add((kind, batch_id))
        self._written.add((kind, batch_id))

    def _part_path(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/batch={batch_id:020d}"

    def _part(self, kind: str, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._part_path(kind, batch_id))

    def delta(self, batch_id: int) -> DataFrame:
        """What batch ``batch_id`` added, not yet compacted away."""
        return self._part("delta", batch_id)

    def read(self, upto: int | None = None) -> DataFrame:
        """The table as of batch ``upto`` (the latest when None), which may
        not lie before the last base."""
        log = [(k, b) for k, b in self._log() if upto is None or b <= upto]
        bases = [b for k, b in log if k == "base"]
        base_id = bases[-1] if bases else -1
        parts = [self._part("base", base_id)] if bases else []
        parts += [self._part("delta", b) for k, b in log if k == "delta" and b > base_id]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        both = parts[0]
        for p in parts[1:]:
            both = both.unionByName(p)
        return both.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sum_cols]).select(
            *[f.name for f in self.schema.fields]
        )

    def add(self, batch_id: int, delta: DataFrame) -> None:
        """Add a batch's rows (summed by key first)."""
        agg = delta.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sum_cols])
        agg.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self._part_path("delta", batch_id))
        self._commit("delta", batch_id)
        log = self._log()
        last_base = max([b for k, b in log if k == "base"], default=-1)
        pending = [b for k, b in log if k == "delta" and b > last_base]
        if len(pending) >= self.compact_every:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Write the state as of ``batch_id`` as a new base and remove what
        the base before it had superseded."""
        before = max([b for k, b in self._log() if k == "base" and b < batch_id], default=-1)
        self.read(batch_id).write.mode("overwrite").parquet(self._part_path("base", batch_id))
        self._commit("base", batch_id)
        for kind, b in sorted(self._written):
            if b < before or (kind == "delta" and b == before):
                self._commits.remove(kind, b)
                self._known.discard((kind, b))
                self._written.discard((kind, b))
                _remove(self.spark, self._part_path(kind, b))
