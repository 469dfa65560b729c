"""The warehouse: loaded events, rejects, employee dimension and audit log, as plain Parquet tables.

::

    records/load=<run>/status=<status>/event_date=<d>/   accepted events and rejects
    directory/load=<run>/                                the whole dimension after the load
    audit/                                               one row for each finished load

A load writes its folders first and its audit row last, and readers count only
loads that have one. So a load that fails leaves everything as it was, and a
load that replaces the data deletes nothing: earlier loads stop counting once
its row stands. A warehouse has one writer at a time.
"""

from __future__ import annotations

import time
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import parsing
from devpulse.operators.directory import upsert_directory
from devpulse.operators.parsing import INSERTED
from devpulse.schema import AUDIT_COLUMNS, COUNTER_NAMES, DIRECTORY_FIELDS, FACT_COLUMNS, ddl

REJECTS = ["source_file", "line_no", "event_pos", "reason", "raw_text"]
_RECORDS = f"{ddl(FACT_COLUMNS)}, raw_text string, load bigint, status string"
_DIRECTORY = ", ".join(f"{c} string" for c in DIRECTORY_FIELDS) + ", exported_at timestamp, row_no bigint, load bigint"
#: A stream's loads also carry its name and the number of the micro-batch.
_AUDIT = f"{ddl(AUDIT_COLUMNS)}, stream string, batch_id bigint"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def runs(self) -> DataFrame:
        """The audit rows of all finished loads, with the stream they belong to."""
        return self._table("audit", _AUDIT)

    def audit(self) -> DataFrame:
        return self.runs().select(*[n for n, _ in AUDIT_COLUMNS])

    def latest(self) -> Row:
        """``run``: the newest load; ``refresh``: the newest that replaced the data; ``directory``: the newest with a directory."""
        run = F.col("run_id")
        return self.runs().agg(
            F.coalesce(F.max(run), F.lit(0)).alias("run"),
            F.coalesce(F.max(F.when(F.col("replace_mode"), run)), F.lit(0)).alias("refresh"),
            F.max(F.when(F.col("notes").startswith("employees_loaded="), run)).alias("directory"),
        ).first()

    def next_run(self, latest: Row) -> int:
        """A number for a new load. It grows with the clock, so a failed attempt's folders are in nobody's way."""
        return max(latest["run"] + 1, time.time_ns() // 1000)

    # ---------------------------------------------------------------- writing
    def write_delivery(self, lines: DataFrame, run: int) -> dict[str, int]:
        """Decode delivery lines, store what they hold, and return the load counters.

        The counters are observed where lines are decoded. Tasks that ran again
        there because an executor was lost are observed twice. The tasks that
        write are observed once each, whatever happens, so their counts of rows
        tell; then the lines are counted once more.
        """
        observed, written = Observation(f"load-{run}"), Observation(f"written-{run}")
        records = parsing.load_records(lines)
        rows = parsing.rows_to_store(records.observe(observed, *parsing.counter_columns()))
        # Each date's rows come together, large dates in several tasks, so few files are written.
        rows = rows.hint("rebalance", "status", "event_date").observe(written, *[F.count_if(F.col("status") == s).alias(f"{s}_rows") for s in parsing.COUNTED_AS])
        rows.write.partitionBy("status", "event_date").parquet(f"{self.root}/records/load={run}")
        try:
            counters, stored = observed.get, written.get
        except Py4JJavaError:  # Spark skips the whole plan of a delivery that it knows to be empty
            counters, stored = {}, {}
        if not counters or any(counters[name] != stored.get(f"{status}_rows") for status, name in parsing.COUNTED_AS.items()):
            counters = parsing.load_counters(records).first().asDict()
        return {name: int(counters[name]) for name in COUNTER_NAMES}

    def write_directory(self, rows: DataFrame, run: int, replace: bool = False) -> int:
        """Store the dimension with cleaned export rows upserted into it, or made of them alone; returns its size."""
        upserted = upsert_directory(rows, None if replace else self.directory_rows())
        upserted.write.parquet(f"{self.root}/directory/load={run}")
        return self._table(f"directory/load={run}", _DIRECTORY).count()

    def finish(self, run: dict[str, Any]) -> None:
        """Append a load's audit row, which makes the load count."""
        names = [c.split()[0] for c in _AUDIT.split(", ")]
        self.spark.createDataFrame([tuple(run.get(n) for n in names)], _AUDIT).coalesce(1).write.mode("append").parquet(f"{self.root}/audit")

    # ---------------------------------------------------------------- reading
    def _records(self) -> DataFrame:
        refresh = self.latest()["refresh"]
        counted = self.runs().where(F.col("run_id") >= refresh).select(F.col("run_id").alias("load"))
        return self._table("records", _RECORDS).where(F.col("load") >= refresh).join(counted, "load", "left_semi")

    def fact(self) -> DataFrame:
        """The accepted events of all loads since the last one that replaced the data."""
        return self._records().where(F.col("status") == INSERTED).select(*[n for n, _ in FACT_COLUMNS])

    def quarantine(self, run: int | None = None) -> DataFrame:
        """The rejects of those loads, or of one."""
        rows = self._records().where(F.col("status") != INSERTED)
        rows = rows if run is None else rows.where(F.col("load") == run)
        return rows.withColumnsRenamed({"batch_line": "line_no", "status": "reason"}).select(*REJECTS)

    def directory_rows(self) -> DataFrame | None:
        """The current dimension with the export and row that each entry comes from; none before the first load."""
        run = self.latest()["directory"]
        return None if run is None else self._table("directory", _DIRECTORY).where(F.col("load") == run).drop("load")

    def dimension(self) -> DataFrame:
        rows = self.directory_rows()
        return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in DIRECTORY_FIELDS)) if rows is None else rows.select(*DIRECTORY_FIELDS)
