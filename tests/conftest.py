import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from devpulse.session import build_session

    s = build_session(
        "devpulse-tests",
        master="local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "8g",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="devpulse-tests-"))
    yield s
    s.stop()


@pytest.fixture
def tables(spark, tmp_path):
    """Write made-up events, directory rows, saved views and their charts, each given by a few columns; the others are null."""
    import datetime as dt

    from devpulse.schema import FACT_COLUMNS, ddl

    def save(name, rows, schema):
        columns = [c.split()[0] for c in schema.split(", ")]
        values = [tuple(r.get(c) for c in columns) if isinstance(r, dict) else r for r in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    def write(events, staff=(), views=(), charts=()):
        rows = []
        for i, e in enumerate(events):
            at = e.get("event_timestamp", dt.datetime(2025, 9, 1))
            base = {"event_id": str(i), "source_file": "f", "batch_line": i, "event_pos": 0, "event_timestamp": at, "event_date": at.date(), "event_hour": at.hour}
            rows.append(base | e)
        save("usage_events", rows, ddl(FACT_COLUMNS))
        save("staff_directory", staff, "email string, full_name string, practice string, level string, location string, export_file string, exported_at timestamp, row_no bigint")
        save("saved_views", views, "view_id bigint, view_name string, date_from date, date_to date, practices array<string>, levels array<string>, models array<string>, users array<string>")
        save("view_charts", charts, "view_id bigint, group_by string, measure string, forecast_target string, forecast_days int")
        return str(tmp_path)

    return write


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
