"""Contact-list cleaning for a calling campaign, and contact-table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import phone_dashes, split_part_at_commas, strip_chars
from tessera.operators import cleaning, profiling
from tessera.session import run_dir
from tessera.tables import read_table

YES_NO = {"Y": "Yes", "N": "No"}
FLAG_COLUMNS = ("Paying_Customer", "Do_Not_Contact")
SURNAME_JUNK = "/._"


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts")


def with_address_parts(df: DataFrame) -> DataFrame:
    """Street_Address, State, Zip_Code from the first two commas of Address (Address kept)."""
    return df.withColumns({"Street_Address": split_part_at_commas("Address", 0),
                           "State": split_part_at_commas("Address", 1),
                           "Zip_Code": split_part_at_commas("Address", 2)})


def clean_contacts(df: DataFrame) -> DataFrame:
    """Deduplicate, drop the unused column, tidy surnames and phones, split addresses,
    recode flags, blank missing text and remove contacts who opted out."""
    out = cleaning.distinct_rows(df).drop("Not_Useful_Column")
    out = out.withColumn("Last_Name", strip_chars("Last_Name", SURNAME_JUNK))
    out = out.withColumn("Phone_Number", phone_dashes("Phone_Number"))
    out = with_address_parts(out)
    out = cleaning.recode_columns(out, YES_NO, FLAG_COLUMNS)
    out = cleaning.blank_missing_text(out)
    return out.filter(~F.col("Do_Not_Contact").eqNullSafe(F.lit("Yes")))


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header row and no row index."""
    (df.write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def contacts_clean(spark: SparkSession, folder: str, export_to: str | None = None) -> DataFrame:
    """The cleaned contact list, exported as CSV with a header (default: a new folder in the shared folder).

    The list is cleaned once and stored; both the export and the result read it from there.
    """
    export_to = export_to or run_dir(spark, "contacts-export")
    path = run_dir(spark, "contacts-clean")
    clean_contacts(_contacts(spark, folder)).write.parquet(path)
    cleaned = spark.read.parquet(path)
    export_csv(cleaned, export_to)
    return cleaned


def phone_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Phones laid out as ddd-ddd-dddd without validation."""
    return _contacts(spark, folder).select("CustomerID", "Phone_Number", phone_dashes("Phone_Number").alias("phone"))


def address_split(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses split at their first two commas."""
    return with_address_parts(_contacts(spark, folder).select("CustomerID", "Address"))


def flag_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Y/N flags recoded to Yes/No."""
    return cleaning.recode_columns(_contacts(spark, folder).select("CustomerID", *FLAG_COLUMNS), YES_NO, FLAG_COLUMNS)


def missing_to_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Null and 'N/a' text cells replaced with ''."""
    return cleaning.blank_missing_text(_contacts(spark, folder))


def contacts_find_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated copy of a contact row after its first."""
    return cleaning.repeated_copies(_contacts(spark, folder))


def contacts_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct contact row."""
    return cleaning.distinct_rows(_contacts(spark, folder))


def drop_null_rows(spark: SparkSession, folder: str, cols=("Phone_Number", "Address")) -> DataFrame:
    """Contacts with a value in every listed column."""
    return cleaning.drop_rows_with_nulls(_contacts(spark, folder), cols)


def drop_null_columns(spark: SparkSession, folder: str, write_to: str | None = None) -> DataFrame:
    """Which contact columns hold no null; the table with only those columns is written out."""
    contacts = _contacts(spark, folder)
    report = profiling.null_free_columns(contacts)
    rows = report.collect()  # one row per column
    kept = [r["column_name"] for r in rows if r["kept"]]
    contacts.select(*kept).write.mode("errorifexists").parquet(write_to or run_dir(spark, "contacts-null-free"))
    return spark.createDataFrame(rows, report.schema)


def string_length_audit(spark: SparkSession, folder: str, col: str = "Phone_Number", write_to: str | None = None) -> DataFrame:
    """Rows per length of the phone text; rows of any other than the most frequent length are written out."""
    contacts = _contacts(spark, folder)
    profiling.odd_length_rows(contacts, col).write.mode("errorifexists").parquet(write_to or run_dir(spark, "odd-lengths"))
    return profiling.length_counts(contacts, col)


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per contact column."""
    return profiling.null_counts(_contacts(spark, folder))


def profile_missing_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of null cells in the contact table."""
    return profiling.missing_percent(_contacts(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PHONE = """CASE WHEN Phone_Number IS NULL THEN '' ELSE replace(
    substr(regexp_replace(Phone_Number, '[^0-9]', '', 'g'), 1, 3) || '-' ||
    substr(regexp_replace(Phone_Number, '[^0-9]', '', 'g'), 4, 3) || '-' ||
    substr(regexp_replace(Phone_Number, '[^0-9]', '', 'g'), 7, 4), '--', '') END"""
_PART = "CASE WHEN Address IS NULL THEN NULL ELSE {e} END"
_STREET = "split_part(Address, ',', 1)"
_STATE = "CASE WHEN strpos(Address, ',') > 0 THEN split_part(Address, ',', 2) END"
_ZIP = ("CASE WHEN len(string_split(Address, ',')) >= 3 THEN "
        "array_to_string(list_slice(string_split(Address, ','), 3, len(string_split(Address, ','))), ',') END")

PHONE_NORMALIZE_SQL = f"SELECT CustomerID, Phone_Number, {_PHONE} AS phone FROM contacts"
ADDRESS_SPLIT_SQL = f"""
SELECT CustomerID, Address, {_PART.format(e=_STREET)} AS Street_Address, {_PART.format(e=_STATE)} AS State,
       {_PART.format(e=_ZIP)} AS Zip_Code FROM contacts
"""
FLAG_RECODE_SQL = """
SELECT CustomerID,
       CASE Paying_Customer WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE Paying_Customer END AS Paying_Customer,
       CASE Do_Not_Contact WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE Do_Not_Contact END AS Do_Not_Contact
FROM contacts
"""


def _blank(c):
    return f"CASE WHEN {c} IS NULL OR {c} = 'N/a' THEN '' ELSE {c} END"


MISSING_TO_BLANK_SQL = f"""
SELECT CustomerID, {_blank('First_Name')} AS First_Name, {_blank('Last_Name')} AS Last_Name,
       {_blank('Phone_Number')} AS Phone_Number, {_blank('Address')} AS Address,
       {_blank('Paying_Customer')} AS Paying_Customer, {_blank('Do_Not_Contact')} AS Do_Not_Contact,
       {_blank('Not_Useful_Column')} AS Not_Useful_Column FROM contacts
"""
CONTACTS_DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM contacts"
CONTACTS_FIND_DUPLICATES_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID, First_Name, Last_Name, Phone_Number,
    Address, Paying_Customer, Do_Not_Contact, Not_Useful_Column) AS rn FROM contacts) WHERE rn > 1
"""
DROP_NULL_ROWS_SQL = "SELECT * FROM contacts WHERE Phone_Number IS NOT NULL AND Address IS NOT NULL"
STRING_LENGTH_AUDIT_SQL = """
SELECT CAST(length(Phone_Number) AS INTEGER) AS length, count(*) AS rows FROM contacts
WHERE Phone_Number IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""
_CLEAN_BASE = f"""
WITH d AS (SELECT DISTINCT CustomerID, First_Name, Last_Name, Phone_Number, Address, Paying_Customer, Do_Not_Contact, Not_Useful_Column FROM contacts),
s AS (SELECT CustomerID, First_Name, trim(Last_Name, '/._') AS Last_Name, {_PHONE} AS Phone_Number, Address,
             {_PART.format(e=_STREET)} AS Street_Address, {_PART.format(e=_STATE)} AS State, {_PART.format(e=_ZIP)} AS Zip_Code,
             CASE Paying_Customer WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE Paying_Customer END AS Paying_Customer,
             CASE Do_Not_Contact WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE Do_Not_Contact END AS Do_Not_Contact FROM d)
"""
CONTACTS_CLEAN_SQL = _CLEAN_BASE + f"""
SELECT CustomerID, {_blank('First_Name')} AS First_Name, {_blank('Last_Name')} AS Last_Name, {_blank('Phone_Number')} AS Phone_Number,
       {_blank('Address')} AS Address, {_blank('Paying_Customer')} AS Paying_Customer, {_blank('Do_Not_Contact')} AS Do_Not_Contact,
       {_blank('Street_Address')} AS Street_Address, {_blank('State')} AS State, {_blank('Zip_Code')} AS Zip_Code
FROM s WHERE {_blank('Do_Not_Contact')} <> 'Yes'
"""
PROFILE_NULL_COUNTS_SQL = """
UNPIVOT (SELECT count_if(CustomerID IS NULL) AS CustomerID, count_if(First_Name IS NULL) AS First_Name,
    count_if(Last_Name IS NULL) AS Last_Name, count_if(Phone_Number IS NULL) AS Phone_Number,
    count_if(Address IS NULL) AS Address, count_if(Paying_Customer IS NULL) AS Paying_Customer,
    count_if(Do_Not_Contact IS NULL) AS Do_Not_Contact, count_if(Not_Useful_Column IS NULL) AS Not_Useful_Column FROM contacts)
ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""
PROFILE_MISSING_PERCENT_SQL = """
WITH m AS (SELECT count(*) * 8 AS cells, count_if(CustomerID IS NULL) + count_if(First_Name IS NULL) + count_if(Last_Name IS NULL)
    + count_if(Phone_Number IS NULL) + count_if(Address IS NULL) + count_if(Paying_Customer IS NULL)
    + count_if(Do_Not_Contact IS NULL) + count_if(Not_Useful_Column IS NULL) AS missing FROM contacts)
SELECT cells, missing, CAST(round_even(CAST(missing * 100 AS DECIMAL(38,10)) / cells, 2) AS DOUBLE) AS missing_percent FROM m
"""
DROP_NULL_COLUMNS_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, nulls = 0 AS kept
FROM (SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'contacts')
JOIN (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM contacts) ON COLUMNS(*) INTO NAME column_name VALUE nulls) USING (column_name)
"""
