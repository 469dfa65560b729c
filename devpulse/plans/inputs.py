"""Shared inputs of the jobs: the fact, the current dimension and their join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from devpulse import sources
from devpulse.operators.directory import current_directory
from devpulse.operators.enrich import enrich_events
from devpulse.session import ensure_utc


@dataclass
class Inputs:
    spark: SparkSession
    tables_dir: str

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def events(self) -> DataFrame:
        return sources.usage_events(self.spark, self.tables_dir)

    def directory(self) -> DataFrame:
        return current_directory(sources.staff_directory(self.spark, self.tables_dir))

    def enriched(self) -> DataFrame:
        return enrich_events(self.events(), self.directory())

    def lines(self) -> DataFrame:
        """Delivery lines; ``spark.devpulse.decode.partitions`` deals them out anew before they are decoded."""
        lines = sources.telemetry_lines(self.spark, self.tables_dir)
        partitions = self.spark.conf.get("spark.devpulse.decode.partitions", None)
        return lines.repartition(int(partitions)) if partitions else lines

    def views(self) -> DataFrame:
        return sources.saved_views(self.spark, self.tables_dir)
