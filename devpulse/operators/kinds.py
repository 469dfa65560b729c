"""Event kinds and the producer prefix of event bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producer prefix of event bodies, as in "devassist.api_request".
PRODUCER = "devassist"

API_REQUEST = "api_request"
TOOL_RESULT = "tool_result"
TOOL_DECISION = "tool_decision"
USER_PROMPT = "user_prompt"
API_ERROR = "api_error"


def body(kind: str, producer: str = PRODUCER) -> str:
    return f"{producer}.{kind}"


def is_body(kind: str, producer: str = PRODUCER) -> Column:
    """Kind test on the raw body: other producer prefixes do not count."""
    return F.col("event_body") == F.lit(body(kind, producer))


def is_name(kind: str) -> Column:
    """Kind test on the event_name attribute (the body is not consulted)."""
    return F.col("event_name") == F.lit(kind)


def tokens() -> Column:
    """Input plus output tokens of a row, NULL counted as 0 (cache tokens excluded)."""
    return F.coalesce(F.col("input_tokens"), F.lit(0)) + F.coalesce(F.col("output_tokens"), F.lit(0))
