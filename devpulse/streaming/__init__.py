"""Structured Streaming jobs: continuous ingestion of delivery files, a daily
trend and users' work sessions, kept current as events arrive."""

from devpulse.streaming.ingest import arriving_files, stream_ingest
from devpulse.streaming.trend import current_trend, stream_daily_trend
from devpulse.streaming.work_sessions import stream_work_sessions, work_sessions

__all__ = ["arriving_files", "current_trend", "stream_daily_trend", "stream_ingest", "stream_work_sessions", "work_sessions"]
