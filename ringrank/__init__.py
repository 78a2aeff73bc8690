"""Call analytics and lead scoring on Spark.

A *CC90* is an answered call with at least 90 seconds of talk time. The library turns raw call logs
and lead records into per-call facts and per-lead histories, and estimates for every active lead the
probability that a call placed now results in a CC90.
"""

from ringrank.config import Rules
from ringrank.operators.calls import share_call_facts
from ringrank.session import build_session
from ringrank.sources.tables import Sources

__all__ = ["Rules", "Sources", "build_session", "share_call_facts"]
