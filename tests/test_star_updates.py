"""A star that grew by deliveries equals one that was loaded at once, but for its ids."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import warehouse
from tessera.plans.star_updates import GrowingStar
from tessera.tables import read_table


def spelled_out(tables):
    """The rows of every table with natural keys in place of ids."""
    named = {name: tables[name] for name in warehouse.STAR_TABLES}
    regions = named["regions"].select(F.col("id").alias("region_id"), F.col("name").alias("region"))
    for name in ("geo", "region_managers"):
        named[name] = named[name].join(regions, "region_id").drop("region_id")
    fact = named["sales"].select(*warehouse.FACT_COLUMNS).drop("id")
    for name, key in (("products", "product_id"), ("customers", "customer_id"), ("shipping", "ship_id"), ("geo", "geo_id")):
        whole = named[name].select(F.col("id").alias(key), F.to_json(F.struct(*named[name].columns[1:])).alias(name))
        fact = fact.join(whole, key, "left").drop(key)
    named["sales"] = fact
    return {name: sorted(map(str, (t.drop("id") if "id" in t.columns else t).select(*sorted(c for c in t.columns if c != "id")).collect()))
            for name, t in named.items()}


@pytest.fixture(scope="module")
def raw(spark, odd):
    lines = read_table(spark, odd, "order_lines").limit(400).cache()
    return lines, read_table(spark, odd, "people"), read_table(spark, odd, "returned_orders")


def test_deliveries_add_up_to_a_whole_load(spark, raw, tmp_path):
    lines, people, returned = raw
    part = F.coalesce(F.pmod(F.hash("region"), F.lit(3)), F.lit(0))  # some regions come late, and their managers with them
    star = GrowingStar(spark, str(tmp_path / "star"))
    kept = {}
    for i in range(3):
        extra = {0: (people.limit(2), None), 1: (None, returned), 2: (people.subtract(people.limit(2)), returned)}[i]
        assert star.add(f"part {i}", lines.where((part == i) | (F.lit(i == 2) & (part == 0))), *extra)
        for name in set(warehouse.STAR_TABLES) - ({"returns"} if i == 0 else set()):
            rows = {r[0]: r for r in star.table(name).collect()}
            assert all(rows[i] == row for i, row in kept.get(name, {}).items())  # ids stay with their rows
            kept[name] = rows
    first = {"customers": 101, "regions": 111, "region_managers": 1001, "geo": 101, "shipping": 101, "products": 101, "sales": 101}
    for name, start in first.items():
        assert sorted(kept[name]) == list(range(start, start + len(kept[name]))), name
    # Lines of the first delivery came again with the last: they count again.
    whole = warehouse.load_star(spark, lines.unionByName(lines.where(part == 0)), people, returned, str(tmp_path / "whole"))
    assert spelled_out({name: star.table(name) for name in warehouse.STAR_TABLES}) == spelled_out(whole)


def test_empty_deliveries(spark, raw, tmp_path):
    lines, people, returned = (t.limit(0) for t in raw)
    star = GrowingStar(spark, str(tmp_path / "star"))
    assert star.add("nothing", lines, people, returned) and star.add("still nothing", lines)
    assert star.table("sales").count() == star.table("customers").count() == 0
    with pytest.raises(LookupError):
        GrowingStar(spark, str(tmp_path / "none")).table("sales")
