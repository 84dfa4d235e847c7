"""Tables of external warehouses: read a query's result, write stamped rows.

Credentials come from the environment, never from code: the caller names the
variables that hold the user and the password.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _credentials(user_env: str | None, password_env: str | None) -> dict:
    opts = {}
    if user_env:
        opts["user"] = os.environ[user_env]
    if password_env:
        opts["password"] = os.environ[password_env]
    return opts


def read_query(spark: SparkSession, url: str, query: str, fmt: str = "jdbc", user_env: str | None = None,
               password_env: str | None = None, **options) -> DataFrame:
    """The result of ``query`` run inside the external system (the query itself is pushed down)."""
    return (spark.read.format(fmt).option("url", url).option("query", query)
            .options(**_credentials(user_env, password_env)).options(**options).load())


def stamp(df: DataFrame, column: str = "return_date", day: dt.date | None = None) -> DataFrame:
    """Add a date column: the given day, or the run date."""
    return df.withColumn(column, F.lit(day) if day else F.current_date())


def write_table(df: DataFrame, target: str, mode: str = "overwrite", fmt: str = "parquet", url: str | None = None,
                user_env: str | None = None, password_env: str | None = None, **options) -> None:
    """Write rows to a target table, replacing it (``overwrite``) or adding to it (``append``).

    With ``fmt='jdbc'`` the target is a table name in the system at ``url``;
    otherwise it is a path.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    w = df.write.mode(mode).format(fmt).options(**options)
    if fmt == "jdbc":
        w.option("url", url).option("dbtable", target).options(**_credentials(user_env, password_env)).save()
    else:
        w.save(target)
