"""Publishing tables so that readers never see a partial write.

Every attempt to write a table has its own directory below
``<root>/<layer>/<name>/run=<run_id>``, so builds that run at the same time never
share one. Only after Spark's job commit
succeeds is a one-row record appended to the commit log ``<root>/_commits``;
readers resolve a table through that log, so an interrupted write is never
read. A restarted run finds its committed tables in the log and skips them, as long
as the source files they were built from are still the same. Nothing is
deleted: superseded versions stay until a retention job of the operator's
choosing removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import uuid
import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from fleetlake.session import is_local
from fleetlake.sources.schemas import LOG_NAMES

COMMIT_SCHEMA = StructType([
    StructField("layer", StringType()), StructField("name", StringType()),
    StructField("run_id", StringType()), StructField("path", StringType()),
    StructField("row_count", LongType()), StructField("committed_at", TimestampType()),
    StructField("input", StringType()),
])


# Version of the table definitions. Committed tables are resumed only by code
# that writes the same definitions; bump it whenever a layer's content changes.
FORMAT_VERSION = "2"

#: How stored tables are compressed. Every layer holds the logs anew, and Spark's default takes half as much room again.
COMPRESSION = "zstd"


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Where the layers built from ``source_dir`` live: under the session's warehouse.

    On a cluster all executors must share that folder. Spark's default one, below the
    working directory, may well be shared too, so it is used with a warning. Each source
    (and each version of the table definitions) gets its own namespace, so layers built
    from different inputs or by different code never mix.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not is_local(spark) and re.sub("^file:/*", "/", warehouse) == os.path.join(os.getcwd(), "spark-warehouse"):
        warnings.warn(f"all executors must share the warehouse folder {warehouse}; else set spark.sql.warehouse.dir")
    where = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse}/fleetlake/v{FORMAT_VERSION}/src-{tag}"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def source_version(spark: SparkSession, source_dir: str) -> str:
    """A fingerprint of the log files in ``source_dir``: it changes with their names, sizes or times."""
    files = None
    for name in LOG_NAMES:
        log = read_if_exists(spark, f"{source_dir.rstrip('/')}/{name}.parquet")
        if log is not None:
            found = log.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
            files = found if files is None else files.unionByName(found)
    if files is None:
        return "empty"
    n, mark = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{n}-{mark}"


class TableStore:
    """Versioned tables of one pipeline under ``root``, resolved through a commit log.

    With a ``source_dir``, only tables built from its present files count as committed.
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        self.spark = spark
        self.input = source_version(spark, source_dir) if source_dir else None
        self.root = root.rstrip("/")
        self.commit_dir = f"{self.root}/_commits"
        self._records: list[dict] | None = None

    def path(self, layer: str, name: str, run_id: str) -> str:
        """A new directory for one attempt to write a table."""
        return f"{self.root}/{layer}/{name}/run={run_id}/{uuid.uuid4().hex}"

    def commits(self) -> DataFrame:
        if read_if_exists(self.spark, self.commit_dir + "/*") is None:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.commit_dir)

    def _append(self, records: list[dict]) -> None:
        # Each commit lands in its own folder, so concurrent writers never
        # share a job's temporary directory.
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{self.commit_dir}/c-{uuid.uuid4().hex}")
        self._load().extend(records)

    def _load(self) -> list[dict]:
        # The log holds one small record per table version, so it is read once
        # per store and kept up to date by this store's own commits.
        if self._records is None:
            self._records = [r.asDict() for r in self.commits().collect()]
        return self._records

    def committed(self, layer: str, name: str, run_id: str | None = None) -> dict | None:
        """The latest commit record of a table (of one run, if given), or None."""
        recs = [r for r in self._load() if r["layer"] == layer and r["name"] == name
                and (run_id is None or r["run_id"] == run_id)
                and (self.input is None or r["input"] == self.input)]
        return max(recs, key=lambda r: (r["committed_at"].timestamp(), r["run_id"])) if recs else None

    def write(self, df: DataFrame, layer: str, name: str, run_id: str,
              resume: bool = True, partition_by: list[str] | None = None, count: bool = True) -> dict:
        """Write ``df`` as a new version of ``layer.name`` and commit it.

        With ``resume``, a version already committed for ``run_id`` is kept and
        its record returned without rewriting. ``count=False`` skips counting
        the written rows (the record's ``row_count`` is then NULL).
        """
        if resume:
            done = self.committed(layer, name, run_id)
            if done is not None:
                return done
        path = self.path(layer, name, run_id)
        writer = df.write.option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count() if count else None
        record = {"layer": layer, "name": name, "run_id": run_id, "path": path,
                  "row_count": rows, "committed_at": dt.datetime.now(dt.timezone.utc), "input": self.input}
        self._append([record])
        return record

    def write_all(self, tables: list[tuple[DataFrame, str, str]], run_id: str,
                  resume: bool = True, parallelism: int = 8) -> dict[tuple[str, str], dict]:
        """Write several independent tables of one run and commit them together.

        The writes are submitted concurrently, so small tables share the
        cluster instead of queueing. Row counts come from one job over the
        written files, and a single append commits them all: either every table
        of the call is committed or none is, and a resumed run rewrites only
        what was not committed.
        """
        out: dict[tuple[str, str], dict] = {}
        todo = []
        for df, layer, name in tables:
            done = self.committed(layer, name, run_id) if resume else None
            if done is not None:
                out[(layer, name)] = done
            else:
                todo.append((df, layer, name))
        if not todo:
            return out

        paths = {(layer, name): self.path(layer, name, run_id) for _, layer, name in todo}

        def write(item):
            df, layer, name = item
            df.write.option("compression", COMPRESSION).parquet(paths[layer, name])

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(todo)))) as pool:
            list(pool.map(write, todo))
        counted = None
        for _, layer, name in todo:
            c = self.spark.read.parquet(paths[layer, name]).agg(
                F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.count(F.lit(1)).alias("n"))
            counted = c if counted is None else counted.unionByName(c)
        rows = {(r["layer"], r["name"]): r["n"] for r in counted.collect()}
        now = dt.datetime.now(dt.timezone.utc)
        records = [{"layer": layer, "name": name, "run_id": run_id, "path": paths[layer, name],
                    "row_count": rows[(layer, name)], "committed_at": now, "input": self.input} for _, layer, name in todo]
        self._append(records)
        out.update({(r["layer"], r["name"]): r for r in records})
        return out

    def runs(self, layer: str, name: str) -> dict[str, dict]:
        """The latest record of every run of a table."""
        latest: dict[str, dict] = {}
        for r in sorted(self._load(), key=lambda r: r["committed_at"].timestamp()):
            if r["layer"] == layer and r["name"] == name:
                latest[r["run_id"]] = r
        return latest

    def read_runs(self, records: dict[str, dict], run_column: str) -> DataFrame | None:
        """The rows of the given runs, of which each was committed by :meth:`write_runs`."""
        if not records:
            return None
        # One small row a run tells which batch holds its present rows.
        held = self.spark.createDataFrame([(run, r["path"].rsplit("/", 1)[1]) for run, r in records.items()],
                                          "_run string, _batch string")
        rows = self.spark.read.parquet(*sorted({r["path"] for r in records.values()}))
        batch = F.element_at(F.split("_metadata.file_path", "/"), -2)
        rows = rows.select("*", batch.alias("_from"))
        return rows.join(F.broadcast(held), (rows[run_column].cast("string") == held["_run"])
                         & (rows["_from"] == held["_batch"])).drop("_run", "_batch", "_from")

    def write_runs(self, df: DataFrame, layer: str, name: str, run_column: str,
                   run_ids: list[str], batch_id: str, inputs: dict[str, str] | None = None) -> dict[str, dict]:
        """Write the rows of several runs in one job and commit them together.

        ``df[run_column]`` (cast to text) names each row's run. The batch lands
        in one directory; one commit record per run is appended in a single
        write, so either all of the batch's runs are committed or none is. ``inputs``
        tells what each run was made from, if that isn't the store's source as a whole.
        """
        path = self.path(layer, name, f"batch-{batch_id}")
        df.write.option("compression", COMPRESSION).parquet(path)
        counts = {r["k"]: r["n"] for r in self.spark.read.parquet(path)
                  .groupBy(F.col(run_column).cast("string").alias("k")).count()
                  .withColumnRenamed("count", "n").collect()}
        now = dt.datetime.now(dt.timezone.utc)
        records = [{"layer": layer, "name": name, "run_id": r, "path": path,
                    "row_count": counts.get(r, 0), "committed_at": now,
                    "input": inputs[r] if inputs else self.input} for r in run_ids]
        self._append(records)
        return {r["run_id"]: r for r in records}

    def read(self, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        """The committed version of a table (latest, or of ``run_id``)."""
        rec = self.committed(layer, name, run_id)
        if rec is None:
            raise LookupError(f"no committed table {layer}.{name}" + (f" for run {run_id}" if run_id else ""))
        return self.spark.read.parquet(rec["path"])
