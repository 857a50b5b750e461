"""Trend scores, alerts and audience analytics for the public events of a code-hosting site, on Apache Spark."""

from upswell.scratch import scratch_scope
from upswell.session import build_session
from upswell.settings import TrendSettings
from upswell.sources.inputs import Inputs
from upswell.sources.warehouse import Namespaces, Warehouse

__all__ = [
    "Inputs",
    "Namespaces",
    "TrendSettings",
    "Warehouse",
    "build_session",
    "scratch_scope",
]
