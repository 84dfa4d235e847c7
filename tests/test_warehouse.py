import pytest
from pyspark.sql import functions as F

from tessera.plans import retail_kpis, warehouse
from tessera.tables import read_table


@pytest.fixture(scope="module")
def star(spark, odd):
    return warehouse.star_for_folder(spark, odd)


def _dense(df, base):
    ids = sorted(r[0] for r in df.select("id").collect())
    return ids == list(range(base + 1, base + 1 + len(ids)))


def test_ids_are_dense(star):
    for name, base in [("customers", 100), ("regions", 110), ("region_managers", 1000), ("geo", 100),
                       ("shipping", 100), ("products", 100), ("sales", 100)]:
        assert _dense(star[name], base), name


def test_fact_keeps_every_line(spark, odd, star):
    lines = read_table(spark, odd, "order_lines")
    assert star["sales"].count() == lines.count()
    assert star["calendar"].count() == 10959


def test_fact_ids_point_at_matching_rows(spark, odd, star):
    lines = warehouse.postal_code_repair(read_table(spark, odd, "order_lines"))
    fact = star["sales"]
    geo = star["geo"].join(star["regions"].select(F.col("id").alias("region_id"), F.col("name").alias("region")), "region_id")
    joined = fact.join(geo.select(F.col("id").alias("geo_id"), "country", "city", "state", "region", "postal_code"), "geo_id", "left")
    # Every line whose place is complete found its place.
    complete = lines.filter(F.col("country").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("region").isNotNull())
    assert joined.filter(F.col("country").isNotNull()).count() == complete.count()


def _counted(df):
    """The same rows, and an accumulator of how many were read."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema), seen


def test_lines_are_read_once_for_a_dimension_and_once_for_the_fact(spark, odd, star, tmp_path):
    lines = read_table(spark, odd, "order_lines")
    n = lines.count()
    counted, seen = _counted(lines)
    warehouse.dim_customers(counted).write.parquet(str(tmp_path / "customers"))
    assert seen.value == n
    counted, seen = _counted(warehouse.postal_code_repair(lines))
    warehouse.numbered_fact(counted, star, 101).write.partitionBy("order_month").parquet(str(tmp_path / "sales"))
    assert seen.value == n
    assert _dense(spark.read.parquet(str(tmp_path / "sales")), 100)


def test_no_key_violations(star):
    audit = {(r.table_name, r.column_name, r.rule): r.violations for r in warehouse.constraint_audit(star).collect()}
    for key, v in audit.items():
        if key[2] in ("primary_key", "foreign_key"):
            assert v == 0, key


def test_repair_fills_only_the_named_city(spark, odd):
    lines = read_table(spark, odd, "order_lines")
    fixed = warehouse.postal_code_repair(lines)
    assert fixed.filter((F.col("city") == "Burlington") & F.col("postal_code").isNull()).count() == 0
    assert fixed.filter(F.col("postal_code").isNull()).count() == lines.filter((F.col("city") != "Burlington") & F.col("postal_code").isNull()).count() + \
        lines.filter(F.col("city").isNull() & F.col("postal_code").isNull()).count()


def test_flat_equals_star(spark, odd):
    for r in retail_kpis.kpi_flat_star_reconcile(spark, odd).collect():
        assert r.mismatched == 0, r.report


def test_unmatched_lines_names_missing_dimensions(spark):
    fact = spark.createDataFrame([(101, "O1", 1, 2, 3, 4), (102, "O2", None, 2, None, 4), (103, "O3", 1, None, 3, None)],
                                 "id long, order_id string, product_id long, customer_id long, ship_id long, geo_id long")
    got = {r.order_id: r.missing for r in warehouse.unmatched_lines(fact).collect()}
    assert got == {"O2": "products,shipping", "O3": "customers,geo"}


def test_a_changed_input_reloads_the_star(spark, small, tmp_path):
    raw = str(tmp_path)
    for name in ("people", "returned_orders", "order_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{raw}/{name}.parquet")
    rows = {r.table_name: r["rows"] for r in warehouse.star_schema_load(spark, raw).collect()}
    assert warehouse.fact_sales_query(spark, raw).count() == rows["sales"]
    fewer = spark.read.parquet(f"{small}/order_lines.parquet").limit(100)
    fewer.write.mode("overwrite").parquet(f"{raw}/order_lines.parquet")
    assert warehouse.fact_sales_query(spark, raw).count() == 100
    assert {r.table_name: r["rows"] for r in warehouse.star_schema_load(spark, raw).collect()}["sales"] == 100
