"""Mart refresh and publication over a root of full TPC-H-shaped tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import marts
from quarry.plans.refresh import publish_mart_tables, refresh_marts, trade_flows_report_job
from quarry.sources import read_table
from tests.helpers import assert_matches_sql


@pytest.fixture(scope="module")
def tpch_root(spark, sf0001, tmp_path_factory):
    """A small root with every table the marts read, built for the test from
    the smallest tables (receipt dates, containers and partsupp invented)."""
    root = str(tmp_path_factory.mktemp("tpch"))
    li = read_table(spark, sf0001, "lineitem").withColumn(
        "l_receiptdate", F.date_add(F.to_date("l_shipdate"), 3)
    )
    li.write.parquet(f"{root}/lineitem.parquet")
    read_table(spark, sf0001, "part").withColumn("p_container", F.lit("SM BOX")).write.parquet(
        f"{root}/part.parquet"
    )
    li.select(
        F.col("l_partkey").alias("ps_partkey"),
        F.col("l_suppkey").alias("ps_suppkey"),
        F.lit(5.0).alias("ps_supplycost"),
    ).distinct().write.parquet(f"{root}/partsupp.parquet")
    for name in ("orders", "customer", "supplier", "nation", "region"):
        read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    return root


EXPECTED_COLUMNS = {"lineitem": 9, "orders": 11, "customer": 8, "supplier": 7, "part": 13}


def test_refresh_writes_registers_and_repeats(spark, tpch_root, tmp_path):
    out = str(tmp_path / "marts")
    first = {r.task: r for r in refresh_marts(spark, tpch_root, out).collect()}
    assert {t: r.column_count for t, r in first.items()} == EXPECTED_COLUMNS
    for task, row in first.items():
        assert spark.table(row.table_name).count() == row.row_count
        assert spark.read.parquet(f"{out}/{row.table_name}").count() == row.row_count
    before = sorted(tuple(r) for r in spark.read.parquet(f"{out}/orders_report").collect())
    again = {r.task: r for r in refresh_marts(spark, tpch_root, out, ["orders"]).collect()}
    assert set(again) == {"orders"} and again["orders"].row_count == first["orders"].row_count
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/orders_report").collect()) == before


def test_written_marts_carry_declared_schemas(spark, tpch_root, tmp_path):
    from quarry.sources import schema_matches

    out = str(tmp_path / "marts")
    refresh_marts(spark, tpch_root, out, register=False)
    for name, ddl in marts.MART_SCHEMAS.items():
        assert schema_matches(spark.read.parquet(f"{out}/{name}").schema, ddl), name


def test_failed_task_leaves_others_and_stays_unregistered(spark, tpch_root, tmp_path):
    out = str(tmp_path / "marts")
    refresh_marts(spark, tpch_root, out, tasks=["part"])
    assert spark.catalog.tableExists("parts_report")

    def reader(name):
        if name == "partsupp":
            raise FileNotFoundError("partsupp is missing")
        return read_table(spark, tpch_root, name)

    got = {r.task: r for r in refresh_marts(spark, tpch_root, out, reader=reader).collect()}
    assert got["part"].row_count is None
    assert all(got[t].row_count is not None for t in ("lineitem", "orders", "customer", "supplier"))
    assert not spark.catalog.tableExists("parts_report")


def test_publish_refuses_mismatched_folders(spark, tpch_root, tmp_path):
    out = str(tmp_path / "marts")
    refresh_marts(spark, tpch_root, out, register=False)
    bad = spark.read.parquet(f"{out}/suppliers_report").withColumn(
        "unique_supplers_count", F.col("unique_supplers_count").cast("int")
    )
    bad.write.parquet(str(tmp_path / "staged"))
    spark.read.parquet(str(tmp_path / "staged")).write.mode("overwrite").parquet(
        f"{out}/suppliers_report"
    )
    got = {r.table_name: r for r in publish_mart_tables(spark, out).collect()}
    assert got["suppliers_report"].matches is False and got["suppliers_report"].row_count is None
    assert not spark.catalog.tableExists("suppliers_report")
    assert got["orders_report"].matches is True
    assert got["orders_report"].row_count == spark.read.parquet(f"{out}/orders_report").count()
    spark.sql("DROP TABLE orders_report")
    assert spark.read.parquet(f"{out}/orders_report").count() == got["orders_report"].row_count


def test_failed_build_leaves_the_old_files(spark, tpch_root, tmp_path):
    out = str(tmp_path / "marts")
    refresh_marts(spark, tpch_root, out, ["orders"])
    before = sorted(spark.read.parquet(f"{out}/orders_report").inputFiles())

    def reader(name):
        table = read_table(spark, tpch_root, name)
        if name == "orders":
            late = F.col("o_orderkey") == table.agg(F.max("o_orderkey")).first()[0]
            table = table.withColumn("o_totalprice", F.when(late, F.raise_error("lost")).otherwise(F.col("o_totalprice")))
        return table

    assert refresh_marts(spark, tpch_root, out, ["orders"], reader=reader).first().row_count is None
    assert sorted(spark.read.parquet(f"{out}/orders_report").inputFiles()) == before


def test_trade_flows_match_duckdb_sql(spark, sf0001):
    found = trade_flows_report_job(spark, sf0001)
    assert_matches_sql(found, sf0001, marts.TRADE_FLOWS_REPORT_SQL, ordered=True)
