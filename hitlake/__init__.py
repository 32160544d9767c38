"""Collect web-server access logs into one typed table with Spark, and analyse them."""

from hitlake.collection.collector import Collector
from hitlake.config import Config, Locations, Partition, Source
from hitlake.formats import COMBINED, FormatError, LogFormat
from hitlake.session import build_session
from hitlake.storage.requests import RequestTable

__all__ = [
    "COMBINED",
    "Collector",
    "Config",
    "FormatError",
    "Locations",
    "LogFormat",
    "Partition",
    "RequestTable",
    "Source",
    "build_session",
]
