"""Stored tables: a Spark catalog database placed in the shared folder.

Fact tables (trades, order-book snapshots) are managed Parquet tables
partitioned by event month ``yyyymm`` and by ``load_id``, the write that
brought the rows.  They are range-partitioned on ``(condition_id,
timestamp)`` within these and sorted the same way within each file, so a hot
market is spread over many files and every file is clustered for min/max
data skipping.  The market version table is unpartitioned and sorted by
``condition_id``.

A load that is written again replaces its own partitions, so a job that
stopped halfway is simply repeated.  Partitions are removed with ``ALTER
TABLE ... DROP PARTITION`` and rewritten with dynamic partition overwrite, so
the catalog (not this code) manages the table's files.  One writer at a time
may work on a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.functions.time import month_key
from oddslake.session import prepare, shared_dir

MONTH = "yyyymm"
LOAD = "load_id"
FACT_ORDER = [MONTH, LOAD, "condition_id", "timestamp"]

# Longest file of a fact table, in rows; a task with more starts a new file.
# A trade takes about 200 bytes in a shuffle, so a task that sorts and writes
# one such file reads about 200 MB, however large the load is.
ROWS_PER_FILE = 1_000_000

# A partition of a fact table: its month and its load.
Part = tuple[int, str]

# Tables with names that end so hold cold rows and lie in a place of their own.
COLD = "_cold"

# Which partitions a merged load replaces; see :mod:`oddslake.plans.merging`.
MERGES_TABLE = "merged_loads"
MERGED = "merged-"


def new_load(job: str) -> str:
    """A fresh load id of a job; ids of one job start with its name."""
    return f"{job}-{uuid.uuid4().hex[:12]}"


def _in_parts(parts: Iterable[Part]) -> Column:
    return F.concat_ws("/", MONTH, LOAD).isin([f"{month}/{load}" for month, load in parts])


class Warehouse:
    """A catalog database at ``location`` holding the stored tables."""

    def __init__(self, spark: SparkSession, location: str, database: str, cold_location: str | None = None):
        """``cold_location`` is where tables of cold rows lie, which can be a
        cheaper store; by default a folder beside ``location``."""
        self.spark = prepare(spark)
        self.location = location.rstrip("/")
        self.cold_location = (cold_location or self.location + "-cold").rstrip("/")
        self.database = database
        self.metrics: dict[str, object] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "oddslake", cold_location: str | None = None) -> "Warehouse":
        """A new, empty warehouse below the cluster's shared folder."""
        run = uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_dir(spark)}/{label}/{run}", f"{label}_{run}", cold_location)

    # -- names and reads -----------------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        rows = self.spark.table(self.name(table))
        hidden = self.hidden_parts(table) if {MONTH, LOAD} <= set(rows.columns) else None
        return rows.filter(~_in_parts(hidden)) if hidden else rows

    def merge_notes(self, table: str) -> dict[str, set[Part]]:
        """The partitions that each merged load of a table replaces."""
        notes: dict[str, set[Part]] = {}
        if self.exists(MERGES_TABLE):
            for r in self.read(MERGES_TABLE).filter(F.col("table_name") == table).collect():
                notes.setdefault(r[LOAD], set()).add((r.month, r.source_load))
        return notes

    def hidden_parts(self, table: str) -> set[Part]:
        """Partitions of a fact table that readers skip.

        During a merge both the loads and their merged copy are stored.  The
        copy counts from the moment that its note is written, and the loads
        until then.
        """
        if not self.exists(MERGES_TABLE):
            return set()
        notes = self.merge_notes(table)
        replaced = set().union(*notes.values())
        return {part for part in self.parts(table) if part in replaced or (part[1].startswith(MERGED) and part[1] not in notes)}

    def count(self, table: str) -> DataFrame:
        """One-row frame with the table's total row count (0 if absent)."""
        if not self.exists(table):
            return self.spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        return self.read(table).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))

    def _partition_values(self, table: str) -> list[dict[str, str]]:
        """Partition values of a table, from catalog metadata only."""
        if not self.exists(table):
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [dict(level.split("=", 1) for level in r[0].split("/")) for r in rows]

    def parts(self, table: str) -> list[Part]:
        """The month and load of every partition of a fact table."""
        return sorted((int(v[MONTH]), v[LOAD]) for v in self._partition_values(table))

    def months(self, table: str) -> list[int]:
        return sorted({month for month, _ in self.parts(table)})

    def loads(self, table: str) -> set[str]:
        """Ids of the loads that a table partitioned by load holds."""
        return {v[LOAD] for v in self._partition_values(table)}

    def read_parts(self, table: str, parts: Iterable[Part]) -> DataFrame:
        """The rows of the given partitions of a fact table."""
        parts = list(parts)
        return self.read(table).filter(F.col(MONTH).isin(sorted({month for month, _ in parts})) & _in_parts(parts))

    def read_range(self, table: str, start, end, ts: str = "timestamp") -> DataFrame:
        """Rows with ``start <= ts < end``, scanning only overlapping months.

        The month bounds are stated as a partition filter next to the time
        filter, since a filter on the time column alone does not prune
        partitions.
        """
        lo = F.lit(start).cast("timestamp")
        hi = F.lit(end).cast("timestamp")
        last = hi - F.expr("INTERVAL 1 MICROSECOND")
        df = self.read(table)
        return df.filter(
            (F.col(MONTH) >= month_key(lo)) & (F.col(MONTH) <= month_key(last)) & (F.col(ts) >= lo) & (F.col(ts) < hi)
        )

    # -- writes ----------------------------------------------------------------

    def create(self, table: str, df: DataFrame, partition_by: list[str]) -> None:
        """Create an empty table with the columns of ``df`` if there is none.

        Created before its first write, a table never appears half filled.
        """
        fields = [f for f in df.schema.fields if f.name not in partition_by] + [df.schema[c] for c in partition_by]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        place = f"LOCATION '{self.cold_location}/{table}'" if table.endswith(COLD) else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet {partitions} {place}")

    def append_rows(self, df: DataFrame, table: str, sort_by: str = "condition_id") -> None:
        """Append rows to an unpartitioned table, sorted within each file."""
        self.create(table, df, [])
        df.select(self.read(table).columns).sortWithinPartitions(sort_by).write.insertInto(self.name(table))

    def overwrite_partitions(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        """Replace exactly the partitions present in ``df``."""
        self.create(table, df, partition_by)
        conf, key = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
        before = conf.get(key, "static")
        conf.set(key, "dynamic")
        try:
            rows = df.select(self.read(table).columns)
            rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).insertInto(self.name(table), overwrite=True)
        finally:
            conf.set(key, before)

    def _overwrite_facts(self, df: DataFrame, table: str, rows: int | None = None) -> None:
        """Write fact rows clustered by market and time.

        With their number known, they are cut into ranges of at most about
        ROWS_PER_FILE; otherwise adaptive execution joins small ranges.
        """
        ranges = [max(1, -(-rows // ROWS_PER_FILE))] if rows is not None else []
        clustered = df.repartitionByRange(*ranges, *FACT_ORDER).sortWithinPartitions(*FACT_ORDER)
        self.overwrite_partitions(clustered, table, [MONTH, LOAD])

    def append_facts(self, df: DataFrame, table: str, load: str | None = None, rows: int | None = None) -> None:
        """Add fact rows as one load; ``rows`` is their number, if known.

        Rows that the table already has of this load are replaced, also in
        months that ``df`` no longer touches.
        """
        load = load or new_load("append")
        self.drop_loads(table, {load})
        self._overwrite_facts(df.withColumns({MONTH: month_key(F.col("timestamp")), LOAD: F.lit(load)}), table, rows)

    def append_load(self, df: DataFrame, table: str, load: str) -> None:
        """Add rows as one load to a table partitioned by load alone,
        replacing those that it already has of this load."""
        self.drop_loads(table, {load})
        self.overwrite_partitions(df.withColumn(LOAD, F.lit(load)), table, [LOAD])

    def replace_months(self, df: DataFrame, table: str) -> None:
        """Add fact rows and drop all earlier rows of the months they touch."""
        load, before = new_load("replace"), self.parts(table)
        self.append_facts(df, table, load)
        touched = {month for month, part_load in self.parts(table) if part_load == load}
        self.drop_parts(table, [part for part in before if part[0] in touched])

    def _drop_partitions(self, table: str, specs: list[str]) -> None:
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS " + ", ".join(f"PARTITION ({s})" for s in specs))

    def drop_parts(self, table: str, parts: Iterable[Part]) -> None:
        self._drop_partitions(table, [f"{MONTH}={month}, {LOAD}='{load}'" for month, load in parts])

    def drop_loads(self, table: str, loads: set[str]) -> None:
        """Remove all rows of the given loads."""
        held = [v for v in self._partition_values(table) if v[LOAD] in loads]
        self._drop_partitions(table, [", ".join(f"{k}='{x}'" if k == LOAD else f"{k}={x}" for k, x in v.items()) for v in held])

    def staging_name(self, table: str) -> str:
        return f"{table}__staging_{uuid.uuid4().hex[:8]}"

    def stage(self, df: DataFrame, table: str) -> str:
        """Materialize ``df`` as a new staging table; returns its name."""
        name = self.staging_name(table)
        df.write.format("parquet").saveAsTable(self.name(name))
        return name

    def lookup(self, df: DataFrame, table: str) -> DataFrame:
        """A lookup side (such as the token index) stored once and read back.

        A grouped or joined frame is estimated at the size of its inputs; read
        back from its own files its estimate is its stored size, so a small
        side is seen to be small and is broadcast, and the work behind it
        runs once per job instead of once per join.
        """
        return self.read(self.stage(df, table))

    def drop_staging(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(name)}")

    @contextmanager
    def staged(self, df: DataFrame, table: str) -> Iterator[DataFrame]:
        """``df`` computed once and read back from a table of its own, which
        is dropped at the end of the block."""
        name = self.stage(df, table)
        try:
            yield self.read(name)
        finally:
            self.drop_staging(name)

    def keep_rows(self, table: str, parts: list[Part], keep) -> int:
        """Rewrite the given partitions with only the rows where ``keep`` holds.

        The kept rows are staged first; partitions left empty are dropped, the
        others overwritten.  Returns the number of rows removed.
        """
        if not parts:
            return 0
        scope = self.read_parts(table, parts)
        removing = {(r[0], r[1]): r[2] for r in scope.filter(~keep).groupBy(MONTH, LOAD).count().collect()}
        if not removing:
            return 0
        with self.staged(self.read_parts(table, removing).filter(keep), table) as kept:
            left = {(r[0], r[1]) for r in kept.select(MONTH, LOAD).distinct().collect()}
            if left:
                self._overwrite_facts(kept, table)
            self.drop_parts(table, removing.keys() - left)
        return sum(removing.values())

    def replace_rows(self, df: DataFrame, table: str, expected_rows: int) -> None:
        """Replace the rows of an unpartitioned table in one catalog change.

        The new rows are written to a folder of their own and counted; then
        the table's location is set to it.  Readers see the old rows or the
        new ones, and a failure before the change leaves the table as it was.
        The old files stay where they are, for readers that still use them.
        """
        folder = f"{self.location}/{table}-{uuid.uuid4().hex[:12]}"
        df.sortWithinPartitions("condition_id").write.parquet(folder)
        got = self.spark.read.parquet(folder).count()
        if got != expected_rows:
            raise RuntimeError(f"wrote {got} rows for {table}, expected {expected_rows}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
