"""Star-schema load: flat order lines, managers and returns into eight side tables and a fact.

Order of work: repair missing postal codes in the staging lines, build and
write each dimension, read the written dimensions back, swap the fact's
natural keys for their surrogate ids, write the fact and the returns table.
Reading written dimensions back both cuts lineage and guarantees the fact
refers to exactly the ids that were stored.

Surrogate ids are dense (``base + 1 .. base + n``) and come from
``tessera.operators.numbering``, which never funnels rows through one task.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_key, week_from_jan1
from tessera.operators.numbering import dense_ids, number_stored
from tessera.session import run_dir, shared_dir
from tessera.sources.external import stamp, write_table
from tessera.tables import read_table, table_path

STAR_TABLES = ("customers", "regions", "region_managers", "geo", "calendar", "shipping", "products", "sales", "returns")
GEO_KEY = ("country", "city", "state", "region", "postal_code")
PRODUCT_KEY = ("product_id", "product_name", "category", "subcategory", "segment")
ORDER_MONTH = "order_month"
FACT_COLUMNS = ("id", "order_id", "order_date_id", "ship_date_id", "sales", "profit", "quantity", "discount",
                "product_id", "customer_id", "ship_id", "geo_id")
CALENDAR_FIRST = dt.date(2000, 1, 1)
CALENDAR_LAST = dt.date(2030, 1, 1)
# Dimensions whose join columns are estimated at up to this many bytes are
# broadcast into the fact join; larger ones are shuffled, and adaptive
# execution splits hot keys (one customer may hold a tenth of all lines).
BROADCAST_DIM_BYTES = 256 * 1024 * 1024


def postal_code_repair(lines: DataFrame, city: str = "Burlington", code: str = "05401") -> DataFrame:
    """Fill the missing postal code of one city (exact, case-sensitive match; state not tested)."""
    fixed = F.when((F.col("city") == F.lit(city)) & F.col("postal_code").isNull(), F.lit(code)).otherwise(F.col("postal_code"))
    return lines.withColumn("postal_code", fixed)


def geo_null_audit(lines: DataFrame) -> DataFrame:
    """Distinct ship-to places lacking a country, city, region or postal code (state not tested)."""
    missing = F.col("country").isNull() | F.col("city").isNull() | F.col("region").isNull() | F.col("postal_code").isNull()
    return lines.filter(missing).select(*GEO_KEY).distinct()


def dim_regions(lines: DataFrame) -> DataFrame:
    names = lines.filter(F.col("region").isNotNull()).select(F.col("region").alias("name")).distinct()
    return dense_ids(names, start=111).select("id", "name")


def dim_customers(lines: DataFrame) -> DataFrame:
    pairs = (lines.filter(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
             .select("customer_id", F.col("customer_name").alias("name")).distinct())
    return dense_ids(pairs, start=101).select("id", "customer_id", "name")


def dim_region_managers(people: DataFrame, regions: DataFrame) -> DataFrame:
    managed = (people.join(regions.select(F.col("name").alias("region"), F.col("id").alias("region_id")), "region")
               .select(F.col("person").alias("name"), "region_id"))
    return dense_ids(managed, start=1001).select("id", "name", "region_id")


def dim_geo(repaired_lines: DataFrame, regions: DataFrame) -> DataFrame:
    places = (repaired_lines.filter(F.col("country").isNotNull() & F.col("city").isNotNull()
                                    & F.col("state").isNotNull() & F.col("region").isNotNull())
              .select(*GEO_KEY).distinct())
    linked = places.join(regions.select(F.col("name").alias("region"), F.col("id").alias("region_id")), "region", "left")
    return dense_ids(linked, start=101, key_cols=list(GEO_KEY)).select("id", "country", "city", "state", "region_id", "postal_code")


def dim_calendar(spark: SparkSession, first: dt.date = CALENDAR_FIRST, last: dt.date = CALENDAR_LAST) -> DataFrame:
    """One row per day, both ends included; ``week`` counts seven-day blocks from 1 January."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    return days.select(date_key("date").alias("date_id"), F.year("date").alias("year"),
                       F.quarter("date").alias("quarter"), F.month("date").alias("month"),
                       week_from_jan1("date").alias("week"), "date",
                       F.lower(F.date_format("date", "EEE")).alias("week_day"))


def dim_shipping(lines: DataFrame) -> DataFrame:
    modes = lines.filter(F.col("ship_mode").isNotNull()).select("ship_mode").distinct()
    return dense_ids(modes, start=101).select("id", "ship_mode")


def dim_products(lines: DataFrame) -> DataFrame:
    cond = None
    for c in PRODUCT_KEY:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    rows = lines.filter(cond).select(*PRODUCT_KEY).distinct()
    return dense_ids(rows, start=101).select("id", "product_id", F.col("product_name").alias("name"),
                                              "category", "subcategory", "segment")


def star_returns(returned: DataFrame) -> DataFrame:
    return returned.filter(F.col("order_id").isNotNull()).select("order_id").distinct()


def join_bytes(dim: DataFrame, cols) -> int:
    """Estimated in-memory bytes of a dimension's id and join columns (one small aggregate)."""
    width = F.lit(8)
    for c in cols:
        width = width + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(16)
    return int(dim.agg(F.sum(width)).first()[0] or 0)


def _lookup(fact: DataFrame, dim: DataFrame, pairs, id_name: str, dim_bytes: int | None, null_safe=()) -> DataFrame:
    """Left-join a dimension's id onto the fact on its whole natural key.

    The dimension is broadcast only when its measured size is under the
    limit; otherwise both sides shuffle on the key.
    """
    d = dim.select(F.col("id").alias(id_name), *[F.col(dc).alias(f"__{dc}") for _, dc in pairs])
    if dim_bytes is not None and dim_bytes <= BROADCAST_DIM_BYTES:
        d = F.broadcast(d)
    cond = None
    for fc, dc in pairs:
        c = F.col(fc).eqNullSafe(F.col(f"__{dc}")) if fc in null_safe else F.col(fc) == F.col(f"__{dc}")
        cond = c if cond is None else cond & c
    return fact.join(d, cond, "left").drop(*[f"__{dc}" for _, dc in pairs])


def fact_sales(repaired_lines: DataFrame, products: DataFrame, customers: DataFrame, shipping: DataFrame,
               geo: DataFrame, regions: DataFrame, dim_bytes: dict | None = None, numbered: bool = True) -> DataFrame:
    """Every repaired order line with date keys, measures and its four dimension ids.

    ``dim_bytes`` holds measured sizes of the dimensions' join columns; a
    dimension without a measure is never broadcast. With ``numbered=False``
    the fact comes without ids (and keeps row_id) for a caller that numbers it.
    """
    rows = dim_bytes or {}
    geo_named = geo.join(regions.select(F.col("id").alias("region_id"), F.col("name").alias("region")), "region_id", "left")
    f = repaired_lines.select("row_id", "order_id", "order_date", "ship_date", "sales", "profit", "quantity", "discount",
                              "product_id", "product_name", "category", "subcategory", "segment",
                              "customer_id", "customer_name", "ship_mode", *[c for c in GEO_KEY])
    f = f.withColumnRenamed("product_id", "nat_product_id").withColumnRenamed("customer_id", "nat_customer_id")
    f = _lookup(f, products, [("nat_product_id", "product_id"), ("product_name", "name"), ("category", "category"),
                              ("subcategory", "subcategory"), ("segment", "segment")], "product_id", rows.get("products"))
    f = _lookup(f, customers, [("nat_customer_id", "customer_id"), ("customer_name", "name")], "customer_id", rows.get("customers"))
    f = _lookup(f, shipping, [("ship_mode", "ship_mode")], "ship_id", rows.get("shipping"))
    f = _lookup(f, geo_named, [(c, c) for c in GEO_KEY], "geo_id", rows.get("geo"), null_safe=("postal_code",))
    f = f.select("row_id", "order_id", date_key("order_date").alias("order_date_id"), date_key("ship_date").alias("ship_date_id"),
                 "sales", "profit", "quantity", "discount", "product_id", "customer_id", "ship_id", "geo_id")
    if not numbered:
        return f
    return dense_ids(f, start=101).select(*FACT_COLUMNS)


def numbered_fact(repaired_lines: DataFrame, dims: dict[str, DataFrame], start: int) -> DataFrame:
    """The fact rows of the lines, with ids from ``start`` on and their order month.

    The joined fact is stored once, and its ids come from the places of the
    stored rows, so the lines are joined once. Only then are the rows brought
    together by order month: every write task holds a few months, and
    adaptive execution spreads a heavy month over several tasks.
    """
    sizes = {"products": join_bytes(dims["products"], ["product_id", "name", "category", "subcategory", "segment"]),
             "customers": join_bytes(dims["customers"], ["customer_id", "name"]),
             "shipping": join_bytes(dims["shipping"], ["ship_mode"]),
             "geo": join_bytes(dims["geo"], ["country", "city", "state", "region_id", "postal_code"])}
    fact = fact_sales(repaired_lines, dims["products"], dims["customers"], dims["shipping"], dims["geo"], dims["regions"],
                      sizes, numbered=False)
    fact = fact.withColumn(ORDER_MONTH, (F.col("order_date_id") / 100).cast("int")).drop("row_id")
    return number_stored(fact, "id", start).select(*FACT_COLUMNS, ORDER_MONTH).hint("rebalance", F.col(ORDER_MONTH))


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def load_star(spark: SparkSession, lines: DataFrame, people: DataFrame, returned: DataFrame, target: str) -> dict:
    """Build and write the nine star tables under ``target``; return them read back.

    Each table is written in full with overwrite, dimensions before the fact,
    so a rerun, also after a stop part way, replaces every table and no table
    is ever appended to.
    """
    shared_dir(spark)
    repaired = postal_code_repair(lines)
    tables: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}

    def put(name: str, df: DataFrame, partition_by: str | None = None):
        tables[name] = _write(df, os.path.join(target, name), partition_by)
        rows[name] = tables[name].count()

    put("customers", dim_customers(repaired))
    put("regions", dim_regions(repaired))
    put("region_managers", dim_region_managers(people, tables["regions"]))
    put("geo", dim_geo(repaired, tables["regions"]))
    put("calendar", dim_calendar(spark))
    put("shipping", dim_shipping(repaired))
    put("products", dim_products(repaired))
    # The fact is stored partitioned by order month (yyyymm), so a period
    # report reads only that month's files.
    fact = numbered_fact(repaired, tables, 101)
    put("sales", fact, partition_by=ORDER_MONTH)
    put("returns", star_returns(returned))
    # Audits of the written star, stored beside it: places of the geo
    # dimension still lacking a postal code, and every constraint rule.
    geo_gaps = tables["geo"].filter(F.col("postal_code").isNull() | F.col("country").isNull() | F.col("city").isNull())
    geo_gaps.write.mode("overwrite").parquet(os.path.join(target, "_audit_geo_nulls"))
    constraint_audit(tables).write.mode("overwrite").parquet(os.path.join(target, "_audit_constraints"))
    tables["_rows"] = rows
    tables["_target"] = target
    return tables


_STARS: dict = {}


def _version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Change time, bytes and number of files of an input table, whatever its number of files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    held = store.getContentSummary(place)
    return store.getFileStatus(place).getModificationTime(), held.getLength(), held.getFileCount()


def star_for_folder(spark: SparkSession, folder: str, reload: bool = False) -> dict:
    """The star of the raw tables in ``folder``, which has one fixed place in the shared folder.

    It is loaded anew if asked for, in a new session, and whenever an input file has changed.
    """
    names = "order_lines", "people", "returned_orders"
    key = spark.sparkContext.applicationId, folder
    versions = [_version(spark, table_path(folder, name)) for name in names]
    if reload or key not in _STARS or _STARS[key]["_versions"] != versions:
        target = os.path.join(shared_dir(spark), "star-" + hashlib.sha1(folder.encode()).hexdigest()[:8])
        raw = [read_table(spark, folder, name) for name in names]
        _STARS[key] = load_star(spark, *raw, target) | {"_versions": versions}
    return _STARS[key]


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star from the raw tables in ``folder``, replacing every table; one row per table with its row count."""
    star = star_for_folder(spark, folder, reload=True)
    data = [(name, int(star["_rows"][name])) for name in STAR_TABLES]
    return spark.createDataFrame(data, "table_name string, rows bigint")


# ---------------------------------------------------------------- constraint audit

# Text length limits of the star's columns: (table, column, max characters).
MAX_LENGTHS = [
    ("customers", "customer_id", 8), ("customers", "name", 22),
    ("geo", "country", 13), ("geo", "city", 17), ("geo", "state", 20), ("geo", "postal_code", 20),
    ("regions", "name", 7),
    ("products", "product_id", 50), ("products", "name", 127), ("products", "category", 15),
    ("products", "subcategory", 11), ("products", "segment", 11),
    ("shipping", "ship_mode", 14),
    ("sales", "order_id", 25),
    ("returns", "order_id", 14),
    ("region_managers", "name", 17),
]
# Foreign keys: (table, column, target table, target column).
FOREIGN_KEYS = [
    ("region_managers", "region_id", "regions", "id"), ("geo", "region_id", "regions", "id"),
    ("sales", "product_id", "products", "id"), ("sales", "customer_id", "customers", "id"),
    ("sales", "ship_id", "shipping", "id"), ("sales", "geo_id", "geo", "id"),
    ("sales", "order_date_id", "calendar", "date_id"),
]
NULLABLE = {("geo", "postal_code"), ("sales", "ship_date_id")}


def constraint_audit(tables: dict) -> DataFrame:
    """Violations per (table, column, rule): primary key, foreign key, not null, max length.

    Per table, one aggregation counts the not-null and length breaches, and one
    grouped by the primary key, which moves nothing but the key, its repeats; each
    foreign key is one anti-join of its distinct values with the target ids.
    """
    parts = []
    for name in STAR_TABLES:
        t = tables[name]
        if name == "sales":
            t = t.select(*FACT_COLUMNS)
        pk = t.columns[0]
        checks = []
        for c in t.columns[1:]:
            if (name, c) not in NULLABLE:
                checks.append((c, "not_null", F.col(c).isNull()))
        for tbl, c, limit in MAX_LENGTHS:
            if tbl == name:
                checks.append((c, "max_length", F.coalesce(F.char_length(c) > limit, F.lit(False))))
        per_key = t.groupBy(pk).agg(F.count(F.lit(1)).alias("__n"))
        dup = F.when(F.col(pk).isNull() | (F.col("__n") > 1), F.col("__n")).otherwise(0)
        parts.append(per_key.agg(F.coalesce(F.sum(dup), F.lit(0)).cast("long").alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit(pk).alias("column_name"), F.lit("primary_key").alias("rule"), "violations"))
        if checks:
            one = t.agg(*[F.count_if(cond).alias(f"__v{i}") for i, (_, _, cond) in enumerate(checks)])
            cells = [F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"__v{i}").alias("violations"))
                     for i, (c, rule, _) in enumerate(checks)]
            parts.append(one.select(F.explode(F.array(*cells)).alias("s")).select(F.lit(name).alias("table_name"), "s.*"))
    for tbl, c, target, tc in FOREIGN_KEYS:
        ids = tables[target].select(F.col(tc).alias("__k")).distinct()
        # Rows are counted per key value first, so only distinct values take part in the join.
        used = tables[tbl].filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
        orphans = used.join(ids, F.col(c) == F.col("__k"), "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("violations"))
                     .select(F.lit(tbl).alias("table_name"), F.lit(c).alias("column_name"),
                             F.lit("foreign_key").alias("rule"), F.col("violations").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of the star loaded from ``folder`` (as stored by the load)."""
    star = star_for_folder(spark, folder)
    return spark.read.parquet(os.path.join(star["_target"], "_audit_constraints"))


# ---------------------------------------------------------------- queries on the raw tables

def _lines(spark, folder):
    return read_table(spark, folder, "order_lines")


def postal_code_repair_query(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with Burlington's missing postal code filled."""
    return postal_code_repair(_lines(spark, folder))


def geo_null_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ship-to places with a missing country, city, region or postal code, before repair."""
    return geo_null_audit(_lines(spark, folder))


def dim_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of the star built from ``folder``."""
    return star_for_folder(spark, folder)["customers"]


def dim_regions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Region dimension of the star built from ``folder``."""
    return star_for_folder(spark, folder)["regions"]


def dim_region_managers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Manager dimension of the star built from ``folder``."""
    return star_for_folder(spark, folder)["region_managers"]


def dim_geo_query(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension of the star built from ``folder``."""
    return star_for_folder(spark, folder)["geo"]


def dim_shipping_query(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping dimension of the star built from ``folder``."""
    return star_for_folder(spark, folder)["shipping"]


def dim_products_query(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of the star built from ``folder``."""
    return star_for_folder(spark, folder)["products"]


def fact_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact of the star built from ``folder``."""
    return star_for_folder(spark, folder)["sales"].select(*FACT_COLUMNS)


def star_returns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Returns table of the star: distinct returned order ids."""
    return star_returns(read_table(spark, folder, "returned_orders"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

POSTAL_CODE_REPAIR_SQL = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
       CASE WHEN city = 'Burlington' AND postal_code IS NULL THEN '05401' ELSE postal_code END AS postal_code,
       region, product_id, category, subcategory, product_name, sales, quantity, discount, profit
FROM order_lines
"""

GEO_NULL_AUDIT_SQL = """
SELECT DISTINCT country, city, state, region, postal_code FROM order_lines
WHERE country IS NULL OR city IS NULL OR region IS NULL OR postal_code IS NULL
"""

STAR_RETURNS_SQL = "SELECT DISTINCT order_id FROM returned_orders WHERE order_id IS NOT NULL"


def returns_export_stamped(spark: SparkSession, folder: str, return_date: dt.date | None = None,
                           mode: str = "overwrite", target: str | None = None) -> DataFrame:
    """Returned orders stamped with the export date, written to a target table; returns the target's rows."""
    target = target or run_dir(spark, "returns-export")
    rows = stamp(read_table(spark, folder, "returned_orders").select("returned", "order_id"), "return_date", return_date)
    write_table(rows, target, mode)
    return spark.read.parquet(target)


def unmatched_lines(fact: DataFrame) -> DataFrame:
    """Fact lines missing a dimension id: order_id and the dimensions not found, comma-separated."""
    names = [("product_id", "products"), ("customer_id", "customers"), ("ship_id", "shipping"), ("geo_id", "geo")]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(n)) for c, n in names])
    cond = None
    for c, _ in names:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return fact.filter(cond).select("id", "order_id", missing.alias("missing"))


def star_unmatched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the star's fact that found no product, customer, ship mode or place."""
    return unmatched_lines(star_for_folder(spark, folder)["sales"]).drop("id")


STAR_UNMATCHED_LINES_SQL = """
SELECT order_id, concat_ws(',',
         CASE WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL OR subcategory IS NULL OR segment IS NULL THEN 'products' END,
         CASE WHEN customer_id IS NULL OR customer_name IS NULL THEN 'customers' END,
         CASE WHEN ship_mode IS NULL THEN 'shipping' END,
         CASE WHEN country IS NULL OR city IS NULL OR state IS NULL OR region IS NULL THEN 'geo' END) AS missing
FROM order_lines
WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL OR subcategory IS NULL OR segment IS NULL
   OR customer_id IS NULL OR customer_name IS NULL OR ship_mode IS NULL
   OR country IS NULL OR city IS NULL OR state IS NULL OR region IS NULL
"""
