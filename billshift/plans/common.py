"""Shared defaults for the jobs in :mod:`billshift.plans`.

Every job is a function ``job(spark, base, **params)`` that reads the tables
it needs from a snapshot folder ``base`` and returns a lazy DataFrame.
Time-dependent jobs take ``as_of`` / ``load_time`` explicitly; the defaults
below are only there so a job can be run without arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from billshift.sources.tables import read_table

# Reference instant for "current" and "next" tariff picks when none is given.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Creation time stamped on loaded rows when none is given.
DEFAULT_LOAD_TIME = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
# Size of a trial migration batch.
DEFAULT_TRIAL_SIZE = 100


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def sql_timestamp(t: dt.datetime) -> str:
    """A UTC instant as text for reference SQL."""
    return t.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
