"""A star schema that grows by deliveries.

Each delivery of order lines adds rows to the star's tables and changes none that are there,
so ids once given out stay. Its rows lie in folders of their own, and a ledger lists
the folders that belong to the star. The ledger gets all entries of a delivery in one
file, written last: until then readers see the star without the delivery, and a load that
stopped part way left nothing but unlisted folders. A delivery that the ledger knows is not
added again. One load runs at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import warehouse
from tessera.plans.warehouse import GEO_KEY, ORDER_MONTH, PRODUCT_KEY, STAR_TABLES

LEDGER = "delivery string, table_name string, folder string, rows long, schema string"
#: First id of each numbered table.
FIRST_ID = {"customers": 101, "regions": 111, "region_managers": 1001, "geo": 101, "shipping": 101, "products": 101, "sales": 101}
#: Managers as delivered: those of a region that has no lines yet are needed later.
MANAGERS = "people"


class GrowingStar:
    """The star under ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target

    def ledger(self) -> list:
        """One row per delivery and table; a few rows for each delivery."""
        try:
            return self.spark.read.schema(LEDGER).parquet(os.path.join(self.target, "ledger")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def rows(self, until: str | None = None) -> dict[str, int]:
        """Rows per table, or only those of the deliveries before ``until``."""
        entries = self.ledger()
        return {name: sum(e["rows"] for e in entries if e["table_name"] == name and e["delivery"] != until) for name in STAR_TABLES}

    def table(self, name: str, entries: list | None = None) -> DataFrame:
        """A table of the star; the fact has its order month as a further column."""
        entries = [e for e in (self.ledger() if entries is None else entries) if e["table_name"] == name]
        if not entries:
            raise LookupError(f"the star has no table {name} yet")
        folders = [os.path.join(self.target, name, e["folder"]) for e in entries if e["rows"]]
        if not folders:
            return self.spark.createDataFrame([], entries[0]["schema"])
        reader = self.spark.read.option("basePath", os.path.join(self.target, name))
        return reader.parquet(*folders).drop("load")

    def add(self, delivery: str, lines: DataFrame, people: DataFrame | None = None, returned: DataFrame | None = None) -> bool:
        """Add a delivery; False if the star has it already.

        ``people`` and ``returned`` may come with any delivery. Lines that were delivered before
        and come again under another delivery are lines of their own, as within one delivery.
        """
        old = self.ledger()
        if any(e["delivery"] == delivery for e in old):
            return False
        load, new = f"load={uuid.uuid4().hex}", []

        def put(name: str, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
            """Write the new rows of a table and return them."""
            path = os.path.join(self.target, name, load)
            writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
            writer.parquet(path)
            # The schema is given, since a partitioned table without rows has no file.
            schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
            written = self.spark.read.schema(schema).parquet(path)
            new.append((delivery, name, load, written.count(), schema))
            return written

        def grow(name: str, wanted: DataFrame, known: DataFrame | None = None) -> DataFrame:
            """Add the rows whose columns after the id are not in the table, and return the whole table."""
            entries = [e for e in old if e["table_name"] == name]
            if entries:
                known = self.table(name, entries)
                keys = known.columns[1:]
                have = known.select(*(F.col(c).alias(f"known_{c}") for c in keys))
                same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in keys]
                wanted = wanted.join(have, same, "left_anti")
            first = FIRST_ID[name] + sum(e["rows"] for e in entries)
            added = put(name, warehouse.dense_ids(wanted, start=first).select("id", *wanted.columns))
            return known.unionByName(added) if entries else added

        def distinct(columns: dict[str, str]) -> DataFrame:
            """Distinct complete rows of the lines' columns, renamed."""
            return repaired.select(*(F.col(c).alias(name) for c, name in columns.items())).dropna().distinct()

        repaired = warehouse.postal_code_repair(lines)
        tables = {"customers": grow("customers", distinct({"customer_id": "customer_id", "customer_name": "name"})),
                  "regions": grow("regions", distinct({"region": "name"})),
                  "shipping": grow("shipping", distinct({"ship_mode": "ship_mode"})),
                  "products": grow("products", distinct({c: "name" if c == "product_name" else c for c in PRODUCT_KEY}))}
        region_ids = tables["regions"].select(F.col("id").alias("region_id"), F.col("name").alias("region"))
        places = repaired.select(*GEO_KEY).dropna(subset=[c for c in GEO_KEY if c != "postal_code"]).distinct()
        tables["geo"] = grow("geo", places.join(region_ids, "region").select("country", "city", "state", "region_id", "postal_code"))

        managers = [self.table(MANAGERS, old)] if any(e["table_name"] == MANAGERS for e in old) else []
        if people is not None:
            managers.append(put(MANAGERS, people.select("person", "region")))
        if managers:
            every = managers[0] if len(managers) == 1 else managers[0].unionByName(managers[1])
            grow("region_managers", every.join(region_ids, "region").select(F.col("person").alias("name"), "region_id"))
        if not old:
            put("calendar", warehouse.dim_calendar(self.spark))
        fact_start = FIRST_ID["sales"] + sum(e["rows"] for e in old if e["table_name"] == "sales")
        put("sales", warehouse.numbered_fact(repaired, tables, fact_start), ORDER_MONTH)
        if returned is not None:
            orders = warehouse.star_returns(returned)
            if any(e["table_name"] == "returns" for e in old):
                orders = orders.join(self.table("returns", old), "order_id", "left_anti")
            put("returns", orders)
        # One file, so the delivery belongs to the star as a whole or not at all.
        self.spark.createDataFrame(new, LEDGER).coalesce(1).write.mode("append").parquet(os.path.join(self.target, "ledger"))
        return True


def growth_report(star: GrowingStar, delivery: str) -> DataFrame:
    """table_name, rows_before, rows_added, rows_after: what the latest delivery did to each table."""
    before, after = star.rows(until=delivery), star.rows()
    return star.spark.createDataFrame([(name, before[name], after[name] - before[name], after[name]) for name in STAR_TABLES],
                                      "table_name string, rows_before long, rows_added long, rows_after long")
