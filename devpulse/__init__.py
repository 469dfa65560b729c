"""devpulse: Spark-native analytics over developer-assistant usage telemetry.

The package turns raw collector deliveries (JSONL log batches) and HR directory
exports into a partitioned event fact and an employee dimension, and answers
usage, cost, seniority, statistics and forecasting questions with composable
DataFrame operators.

Layout:
    functions/  column expressions (coercion, time parsing, rounding, ratios)
    sources/    readers and writers (tables, JSONL deliveries, CSV, warehouse)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs of (spark, tables_dir) and nested reports
    streaming/  Structured Streaming ingestion and a live daily trend
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
