"""Warehouse marts against DuckDB SQL and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import marts
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (marts.orders_report_job, marts.ORDERS_REPORT_SQL),
        (marts.customers_report_job, marts.CUSTOMERS_REPORT_SQL),
        (marts.customers_report_median_job, marts.CUSTOMERS_REPORT_MEDIAN_SQL),
        (marts.suppliers_report_job, marts.SUPPLIERS_REPORT_SQL),
        (marts.suppliers_report_median_job, marts.SUPPLIERS_REPORT_MEDIAN_SQL),
    ],
)
def test_mart_matches_duckdb_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_orders_report_sorted_nulls_first(spark, sf001):
    rows = marts.orders_report_job(spark, sf001).select("O_MONTH", "N_NAME").collect()
    keys = [(r[0] is not None, r[0] or "", r[1] is not None, r[1] or "") for r in rows]
    assert keys == sorted(keys)


def test_orders_report_keeps_unmatched_orders(spark):
    # Made-up orders, customers and nations for the test.
    orders = spark.createDataFrame(
        [(1, 10, "F", 5.0, "2020-01-02", "1-URGENT"), (2, 99, "O", 7.0, "2020-01-03", "1-URGENT"),
         (3, 10, "P", None, None, "2-HIGH")],
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
        "o_orderdate string, o_orderpriority string",
    ).withColumn("o_orderdate", F.to_timestamp("o_orderdate"))
    customer = spark.createDataFrame([(10, 1)], "c_custkey long, c_nationkey int")
    nation = spark.createDataFrame([(1, "FRANCE")], "n_nationkey int, n_name string")
    out = {(r.O_MONTH, r.N_NAME): r for r in marts.orders_report(orders, customer, nation).collect()}
    assert out[("2020-01", None)].orders_count == 1
    assert out[("2020-01", None)].o_order_status == 1
    assert out[("2020-01", "FRANCE")].f_order_status == 1
    assert out[(None, "FRANCE")].avg_order_price is None


def test_lineitem_counts_and_medians(spark):
    # Made-up order lines for the test, including NULL fields.
    li = spark.createDataFrame(
        [(1, None, 1.0, 0.01, 0.1, "A", "2020-01-01", "2020-01-03"),
         (1, 2, 2.0, 0.02, 0.1, "R", "2020-01-01", "2020-01-02"),
         (1, 3, 9.0, 0.09, None, None, "2020-01-01", "2020-01-06"),
         (2, 1, 4.0, 0.05, 0.2, "N", "2020-01-01", "2020-01-01"),
         (2, 2, 4.0, 0.07, 0.2, "N", "2020-01-01", "2020-01-01")],
        "l_orderkey long, l_linenumber int, l_extendedprice double, l_discount double, "
        "l_tax double, l_returnflag string, l_shipdate string, l_receiptdate string",
    ).withColumn("l_shipdate", F.to_timestamp("l_shipdate")).withColumn(
        "l_receiptdate", F.to_date("l_receiptdate")
    )
    avg = {r.L_ORDERKEY: r for r in marts.lineitems_report(li).collect()}
    med = {r.L_ORDERKEY: r for r in marts.lineitems_report(li, median_discount=True).collect()}
    assert avg[1]["count"] == 2 and avg[1].sum_extendprice == 12.0
    assert avg[1].A_return_flags == 1 and avg[1].R_return_flags == 1 and avg[1].N_return_flags == 0
    assert avg[1].delivery_days == pytest.approx(8 / 3)
    assert avg[1].mean_discount == pytest.approx(0.04)
    assert med[1].mean_discount == pytest.approx(0.02)
    assert med[2].mean_discount == pytest.approx(0.06)
    assert med[1].mean_tax == pytest.approx(0.1)


def test_suppliers_counted_by_name(spark):
    # Made-up suppliers for the test: two keys share one name.
    supplier = spark.createDataFrame(
        [(1, "Supplier A", 0, 1.0), (2, "Supplier A", 0, 2.0), (3, "Supplier B", 0, 9.0),
         (4, "Supplier C", 7, 3.0)],
        "s_suppkey long, s_name string, s_nationkey int, s_acctbal double",
    )
    nation = spark.createDataFrame([(0, "ALGERIA", 0)], "n_nationkey int, n_name string, n_regionkey int")
    region = spark.createDataFrame([(0, "AFRICA")], "r_regionkey int, r_name string")
    out = {r.N_NAME: r for r in marts.suppliers_report(supplier, nation, region, median_balance=True).collect()}
    assert out["ALGERIA"].unique_supplers_count == 2
    assert out["ALGERIA"].avg_acctbal == pytest.approx(4.0)
    assert out["ALGERIA"].mean_acctbal == pytest.approx(2.0)
    assert out[None].R_NAME is None and out[None].unique_supplers_count == 1


def test_parts_grain_is_part_supplier_pair(spark):
    # Made-up parts and offers for the test.
    part = spark.createDataFrame(
        [(1, "T", "SM BOX", 5, 10.0), (2, "T", "SM BOX", 7, 20.0)],
        "p_partkey long, p_type string, p_container string, p_size int, p_retailprice double",
    )
    partsupp = spark.createDataFrame(
        [(1, 100, 1.0), (1, 101, 3.0)], "ps_partkey long, ps_suppkey long, ps_supplycost double"
    )
    supplier = spark.createDataFrame([(100, 0), (101, 0)], "s_suppkey long, s_nationkey int")
    nation = spark.createDataFrame([(0, "ALGERIA")], "n_nationkey int, n_name string")
    (row,) = marts.parts_report(part, partsupp, supplier, nation).collect()
    assert row.parts_count == 2 and row.size == 10
    assert row.avg_supplycost == pytest.approx(2.0)


def test_grouped_median_matches_brute_force(spark):
    import random
    import statistics

    from quarry.operators import grouped_median

    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", "c", None]:
        for _ in range(rnd.randint(1, 40)):
            rows.append((g, rnd.choice([None, float(rnd.randint(-5, 5)), rnd.random()])))
    rows.append(("hot", 1.0))
    rows += [("hot", 2.0)] * 500 + [("hot", 3.0)] * 499
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in grouped_median(df, ["g"], "v", "m").collect()}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if values:
            assert got[g] == pytest.approx(statistics.median(values)), g
        else:
            assert g not in got
