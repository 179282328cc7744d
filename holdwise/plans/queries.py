"""Entry points: one function per query, each taking (spark, folder).

``folder`` holds the input tables as ``<folder>/<table>.parquet``.  Within one
Spark application, queries over the same folder and settings share a single
:class:`HoldingsJob`, so a stage published by one query is read by the next.
Published tables live below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.functions.periods import quarter_end
from holdwise.operators import calendar, quality
from holdwise.operators.reports import keyed_reports
from holdwise.streaming.overdue import OverdueWatch
from holdwise.streaming.refresh import refresh_panel
from holdwise.streaming.upsert import ReportUpsert
from holdwise.plans.store import TableStore
from holdwise.session import shared_dir
from holdwise.sources.schemas import SCHEMAS
from holdwise.sources.tables import Inputs, table_path

REPORT_TABLES = ("fund_holdings", "filer_holdings")
#: Raised when the layout or meaning of stored tables changes, so that older ones are not read.
STORE_FORMAT = 2

_JOBS: dict[tuple,] = {}


def files_version(spark: SparkSession, folder: str, tables: Iterable[str]) -> str:
    """Short text that changes when a file of the named tables is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load([table_path(folder, name) for name in tables])
    state = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    count, digest = files.agg(F.count("*"), F.bit_xor(state)).first()
    return f"{count}-{digest or 0}"


def store_root(spark: SparkSession, folder: str, settings: Settings) -> str:
    key = f"{folder.rstrip('/')}|{settings!r}|{STORE_FORMAT}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/holdwise/{digest}"


def table_glob(folder: str, name: str) -> str:
    """Pattern that matches only the table's own path; streams take one file only by a pattern."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def sample_close(settings: Settings) -> datetime.datetime:
    """First instant (UTC) after the last quarter of the sample."""
    day = quarter_end(settings.last_quarter) + datetime.timedelta(days=1)
    return datetime.datetime.combine(day, datetime.time(), datetime.timezone.utc)
