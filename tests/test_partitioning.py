"""Results do not depend on how the input is partitioned or how many shuffle partitions are used."""

from __future__ import annotations

import pytest

from tabula.operators import profiling as P
from tabula.plans import housing, prices, shop
from tests.helpers import assert_same_rows


@pytest.fixture
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return {name: spark.read.parquet(f"{root}/{name}.parquet")
            for name in ["shop_orders", "shop_customers", "asset_prices", "property_sales"]}


def _runs(spark, build):
    results = []
    for parts in ["3", "17"]:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(build().collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    return results


def test_numbered_results_do_not_depend_on_partitioning(spark, tables):
    orders = tables["shop_orders"]
    a, b = _runs(spark, lambda: shop.order_quartiles(orders))
    assert_same_rows(a, b)
    c = shop.order_quartiles(orders.repartition(13)).collect()
    assert_same_rows(a, c)
    a, b = _runs(spark, lambda: shop.serial_customers(tables["shop_customers"].repartition(5)))
    assert_same_rows(a, b)


def test_bucketed_windows_do_not_depend_on_partitioning(spark, tables):
    a, b = _runs(spark, lambda: shop.purchase_gaps(tables["shop_customers"], tables["shop_orders"].repartition(7)))
    assert_same_rows(a, b)
    a, b = _runs(spark, lambda: housing.find_duplicates(tables["property_sales"].repartition(9)))
    assert_same_rows(a, b)


def test_quantiles_do_not_depend_on_partitioning(spark, tables):
    a, b = _runs(spark, lambda: P.describe(tables["asset_prices"].repartition(11), prices.MEASURES))
    assert_same_rows(a, b)


def test_normalising_twice_changes_nothing(tables):
    once = housing.normalize_vacant(tables["property_sales"])
    twice = housing.normalize_vacant(once)
    assert_same_rows(once.collect(), twice.collect())
