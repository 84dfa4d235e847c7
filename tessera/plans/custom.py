"""Jobs that run callers' own Python functions over the tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tessera.operators.apply import apply_groups, map_rows, map_values
from tessera.tables import read_table

DELAY_STATS_SCHEMA = "CallType string, n long, total_delay double, max_delay double"


def delay_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """A caller's group function: delay count, total and maximum of one call type."""
    d = pdf["Delay"].dropna().astype("float64")
    return pd.DataFrame({"CallType": [pdf["CallType"].iloc[0]], "n": [len(d)], "total_delay": [float(d.sum())],
                         "max_delay": [float(d.max()) if len(d) else None]})


def merge_delay_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge partial delay statistics of one call type."""
    return pd.DataFrame({"CallType": [pdf["CallType"].iloc[0]], "n": [int(pdf["n"].sum())],
                         "total_delay": [float(pdf["total_delay"].sum())],
                         "max_delay": [pdf["max_delay"].max() if pdf["max_delay"].notna().any() else None]})


def custom_group_function(spark: SparkSession, folder: str) -> DataFrame:
    """Delay statistics per call type from a caller's pandas function, worked out in parts and merged."""
    calls = read_table(spark, folder, "fire_calls").select("CallType", "Delay")
    return apply_groups(calls, ["CallType"], delay_stats, DELAY_STATS_SCHEMA, combine=merge_delay_stats)


def full_name_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    """A caller's row function: one output row per contact with a display name."""
    first = pdf["First_Name"].fillna("").str.strip()
    last = pdf["Last_Name"].fillna("").str.strip(" /._")
    return pd.DataFrame({"CustomerID": pdf["CustomerID"], "full_name": (first + " " + last).str.strip().str.title(),
                         "Phone_Number": pdf["Phone_Number"]})


def digit_count(s: pd.Series) -> pd.Series:
    """A caller's value function: number of digits in each phone text (0 when missing)."""
    return s.fillna("").str.count(r"[0-9]").astype("int32")


def custom_row_function(spark: SparkSession, folder: str) -> DataFrame:
    """Display names from a caller's row function and phone digit counts from a value function."""
    contacts = read_table(spark, folder, "contacts").select("CustomerID", "First_Name", "Last_Name", "Phone_Number")
    rows = map_rows(contacts, full_name_rows, "CustomerID long, full_name string, Phone_Number string")
    return map_values(rows, "Phone_Number", digit_count, "int", "phone_digits").drop("Phone_Number")
