"""Warehouse marts over TPC-H tables.

Six summary marts, each a function from input DataFrames to the mart:

- ``lineitems_report``: one row per order summarising its lines.
- ``orders_report``: orders by month, customer nation and priority.
- ``customers_report``: customer balances by region, nation and segment.
- ``suppliers_report``: supplier balances by region and nation.
- ``parts_report``: part-supplier offers by supplier nation, part type and
  container.
- ``trade_flows_report``: revenue by month, supplier nation and customer nation.

Columns named ``mean_*`` are averages, as the published marts compute them;
each builder also has a median mode that puts the exact median there instead.
Published names keep their historical spelling (``unique_supplers_count``).

Plans: Spark broadcasts ``nation`` and ``region``, which are below its byte
threshold, so the large side is never shuffled for them. Dimension chains are
joined small-to-small first (customer to nation before orders), which keeps
the one big join narrow. Aggregates combine on the map side, so hot groups do
not pile up in one task; distinct counts shuffle on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import count_each, days_between, month_label
from quarry.operators import attach_by_key, attach_median, attach_medians, join_dimensions
from quarry.session import checkpoint_root
from quarry.sources import read_table

# Declared column lists and types of the published marts.
MART_SCHEMAS: dict[str, str] = {
    "lineitems_report": (
        "L_ORDERKEY bigint, count bigint, sum_extendprice double, mean_discount double, "
        "mean_tax double, delivery_days double, A_return_flags bigint, "
        "R_return_flags bigint, N_return_flags bigint"
    ),
    "orders_report": (
        "O_MONTH string, N_NAME string, O_ORDERPRIORITY string, orders_count bigint, "
        "avg_order_price double, sum_order_price double, min_order_price double, "
        "max_order_price double, f_order_status bigint, o_order_status bigint, "
        "p_order_status bigint"
    ),
    "customers_report": (
        "R_NAME string, N_NAME string, C_MKTSEGMENT string, unique_customers_count bigint, "
        "avg_acctbal double, mean_acctbal double, min_acctbal double, max_acctbal double"
    ),
    "suppliers_report": (
        "R_NAME string, N_NAME string, unique_supplers_count bigint, avg_acctbal double, "
        "mean_acctbal double, min_acctbal double, max_acctbal double"
    ),
    "parts_report": (
        "N_NAME string, P_TYPE string, P_CONTAINER string, parts_count bigint, "
        "avg_retailprice double, size bigint, mean_retailprice double, "
        "min_retailprice double, max_retailprice double, avg_supplycost double, "
        "mean_supplycost double, min_supplycost double, max_supplycost double"
    ),
}

TRADE_FLOWS_SCHEMA = (
    "O_MONTH string, SUPPLIER_NATION string, CUSTOMER_NATION string, lines_count bigint, "
    "orders_count bigint, revenue double"
)


def _nation_region(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Nation names with their region name (nations without a region kept)."""
    n = nation.select("n_nationkey", "n_name", "n_regionkey")
    r = region.select("r_regionkey", "r_name")
    return n.join(r, n["n_regionkey"] == r["r_regionkey"], "left").select(
        "n_nationkey", "n_name", "r_name"
    )


def lineitems_report(lineitem: DataFrame, median_discount: bool = False) -> DataFrame:
    """One row per order: line count, revenue, mean discount and tax, mean
    delivery days and return-flag counts, sorted by order key.

    Needs ``l_receiptdate``; delivery days are receipt minus ship date.
    With ``median_discount`` the ``mean_discount`` column holds the exact
    median discount of each order.
    """
    stats = lineitem.groupBy(F.col("l_orderkey").alias("L_ORDERKEY")).agg(
        F.count("l_linenumber").alias("count"),
        F.sum("l_extendedprice").alias("sum_extendprice"),
        F.avg("l_discount").alias("mean_discount"),
        F.avg("l_tax").alias("mean_tax"),
        F.avg(days_between(F.col("l_receiptdate"), F.col("l_shipdate"))).alias("delivery_days"),
        *count_each(
            F.col("l_returnflag"),
            ["A", "R", "N"],
            ["A_return_flags", "R_return_flags", "N_return_flags"],
        ),
    )
    if median_discount:
        rows = lineitem.select(F.col("l_orderkey").alias("L_ORDERKEY"), "l_discount")
        stats = attach_median(stats, rows, ["L_ORDERKEY"], "l_discount", "mean_discount")
    return stats.orderBy("L_ORDERKEY")


def orders_report(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Order statistics per (month, customer nation, priority), sorted by all
    three with NULLs first. Every order is kept: orders whose customer or
    nation is unknown fall into a group with a NULL nation name.
    """
    n = nation.select("n_nationkey", "n_name")
    cust = customer.select("c_custkey", "c_nationkey")
    cust_nation = join_dimensions(cust, [(n, cust["c_nationkey"] == n["n_nationkey"])]).select(
        "c_custkey", "n_name"
    )
    o = orders.select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"
    )
    joined = o.join(cust_nation, o["o_custkey"] == cust_nation["c_custkey"], "left")
    return (
        joined.groupBy(
            month_label(F.col("o_orderdate")).alias("O_MONTH"),
            F.col("n_name").alias("N_NAME"),
            F.col("o_orderpriority").alias("O_ORDERPRIORITY"),
        )
        .agg(
            F.count("o_orderkey").alias("orders_count"),
            F.avg("o_totalprice").alias("avg_order_price"),
            F.sum("o_totalprice").alias("sum_order_price"),
            F.min("o_totalprice").alias("min_order_price"),
            F.max("o_totalprice").alias("max_order_price"),
            *count_each(
                F.col("o_orderstatus"),
                ["F", "O", "P"],
                ["f_order_status", "o_order_status", "p_order_status"],
            ),
        )
        .orderBy(
            F.asc_nulls_first("O_MONTH"),
            F.asc_nulls_first("N_NAME"),
            F.asc_nulls_first("O_ORDERPRIORITY"),
        )
    )


def _balance_stats(distinct_col: str, distinct_name: str, balance: str) -> list:
    return [
        F.count_distinct(distinct_col).alias(distinct_name),
        F.avg(balance).alias("avg_acctbal"),
        F.avg(balance).alias("mean_acctbal"),
        F.min(balance).alias("min_acctbal"),
        F.max(balance).alias("max_acctbal"),
    ]


def customers_report(
    customer: DataFrame, nation: DataFrame, region: DataFrame, median_balance: bool = False
) -> DataFrame:
    """Customer counts and balance statistics per (region, nation, segment),
    sorted by nation then segment. Repeated customers count once in
    ``unique_customers_count`` but every time in the balance statistics.
    With ``median_balance`` ``mean_acctbal`` is the exact median balance.
    """
    nr = _nation_region(nation, region)
    c = customer.select("c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment")
    joined = c.join(nr, c["c_nationkey"] == nr["n_nationkey"], "left").select(
        F.col("r_name").alias("R_NAME"),
        F.col("n_name").alias("N_NAME"),
        F.col("c_mktsegment").alias("C_MKTSEGMENT"),
        "c_custkey",
        "c_acctbal",
    )
    keys = ["R_NAME", "N_NAME", "C_MKTSEGMENT"]
    stats = joined.groupBy(*keys).agg(
        *_balance_stats("c_custkey", "unique_customers_count", "c_acctbal")
    )
    if median_balance:
        stats = attach_median(stats, joined, keys, "c_acctbal", "mean_acctbal", large_groups=True)
    return stats.orderBy(F.asc_nulls_first("N_NAME"), F.asc_nulls_first("C_MKTSEGMENT"))


def suppliers_report(
    supplier: DataFrame, nation: DataFrame, region: DataFrame, median_balance: bool = False
) -> DataFrame:
    """Supplier counts and balance statistics per (region, nation), sorted by
    both. Suppliers are counted by distinct name, not key.
    With ``median_balance`` ``mean_acctbal`` is the exact median balance.
    """
    nr = _nation_region(nation, region)
    s = supplier.select("s_name", "s_nationkey", "s_acctbal")
    joined = s.join(nr, s["s_nationkey"] == nr["n_nationkey"], "left").select(
        F.col("r_name").alias("R_NAME"), F.col("n_name").alias("N_NAME"), "s_name", "s_acctbal"
    )
    keys = ["R_NAME", "N_NAME"]
    stats = joined.groupBy(*keys).agg(
        *_balance_stats("s_name", "unique_supplers_count", "s_acctbal")
    )
    if median_balance:
        stats = attach_median(stats, joined, keys, "s_acctbal", "mean_acctbal", large_groups=True)
    return stats.orderBy(F.asc_nulls_first("R_NAME"), F.asc_nulls_first("N_NAME"))


def parts_report(
    part: DataFrame,
    partsupp: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    median_prices: bool = False,
) -> DataFrame:
    """Offer statistics per (supplier nation, part type, container).

    Inner joins part to partsupp to supplier to nation, so the grain is the
    part-supplier pair and unmatched rows drop. Needs ``p_container``.
    With ``median_prices`` ``mean_retailprice`` and ``mean_supplycost`` are
    exact medians over the group's part-supplier rows.
    """
    n = nation.select("n_nationkey", "n_name")
    s = supplier.select("s_suppkey", "s_nationkey")
    supp_nation = s.join(n, s["s_nationkey"] == n["n_nationkey"], "inner").select(
        "s_suppkey", "n_name"
    )
    ps = partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    p = part.select("p_partkey", "p_type", "p_container", "p_size", "p_retailprice")
    offers = (
        ps.join(p, ps["ps_partkey"] == p["p_partkey"], "inner")
        .join(supp_nation, ps["ps_suppkey"] == supp_nation["s_suppkey"], "inner")
        .select(
            F.col("n_name").alias("N_NAME"),
            F.col("p_type").alias("P_TYPE"),
            F.col("p_container").alias("P_CONTAINER"),
            "p_partkey",
            "p_size",
            "p_retailprice",
            "ps_supplycost",
        )
    )
    keys = ["N_NAME", "P_TYPE", "P_CONTAINER"]
    if median_prices:
        # Statistics and medians read the offers in two branches that prune
        # different columns, so Spark would run the joins twice. Writing the
        # offers once to the shared checkpoint folder runs them once and cuts
        # the lineage that a lost executor would otherwise replay.
        checkpoint_root(offers.sparkSession)
        offers = offers.checkpoint(eager=True)
    stats = offers.groupBy(*keys).agg(
        F.count("p_partkey").alias("parts_count"),
        F.avg("p_retailprice").alias("avg_retailprice"),
        F.sum("p_size").alias("size"),
        F.avg("p_retailprice").alias("mean_retailprice"),
        F.min("p_retailprice").alias("min_retailprice"),
        F.max("p_retailprice").alias("max_retailprice"),
        F.avg("ps_supplycost").alias("avg_supplycost"),
        F.avg("ps_supplycost").alias("mean_supplycost"),
        F.min("ps_supplycost").alias("min_supplycost"),
        F.max("ps_supplycost").alias("max_supplycost"),
    )
    if median_prices:
        stats = attach_medians(
            stats,
            offers,
            keys,
            {"mean_retailprice": "p_retailprice", "mean_supplycost": "ps_supplycost"},
        )
    return stats.orderBy(
        F.asc_nulls_first("N_NAME"), F.asc_nulls_first("P_TYPE"), F.asc_nulls_first("P_CONTAINER")
    )


def trade_flows_report(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame, nation: DataFrame
) -> DataFrame:
    """Lines, orders and revenue per order month, supplier nation and customer nation.

    Every line is kept; what cannot be looked up is NULL. The lines of an order
    are summed per supplier nation before they meet the order, so orders are
    joined once per nation, not once per line, and counting them needs no
    distinct count: an order has one month and one customer.
    """

    def nation_of(table: DataFrame, key: str, nation_key: str, alias: str) -> DataFrame:
        names = nation.select(F.col("n_nationkey").alias(nation_key), F.col("n_name").alias(alias))
        return table.select(key, nation_key).join(names, nation_key, "left").select(key, alias)

    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    lines = lineitem.select("l_orderkey", F.col("l_suppkey").alias("s_suppkey"), revenue.alias("revenue"))
    sold = (
        attach_by_key(lines, nation_of(supplier, "s_suppkey", "s_nationkey", "SUPPLIER_NATION"), "s_suppkey")
        .groupBy("l_orderkey", "SUPPLIER_NATION")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    )
    placed = orders.select(
        F.col("o_orderkey").alias("l_orderkey"),
        F.col("o_custkey").alias("c_custkey"),
        month_label("o_orderdate").alias("O_MONTH"),
    )
    bought = attach_by_key(placed, nation_of(customer, "c_custkey", "c_nationkey", "CUSTOMER_NATION"), "c_custkey")
    keys = ["O_MONTH", "SUPPLIER_NATION", "CUSTOMER_NATION"]
    return (
        sold.join(bought, "l_orderkey", "left")
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("lines_count"),
            F.count("l_orderkey").alias("orders_count"),
            F.sum("revenue").alias("revenue"),
        )
        .orderBy(*[F.asc_nulls_first(k) for k in keys])
    )


# Jobs over a root folder of tables. The line-item and parts marts need
# columns that only full TPC-H input carries (l_receiptdate, p_container and
# the partsupp table); they read them from the root as they are.


def orders_report_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_report(
        read_table(spark, root, "orders"),
        read_table(spark, root, "customer"),
        read_table(spark, root, "nation"),
    )


def customers_report_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_report(
        read_table(spark, root, "customer"),
        read_table(spark, root, "nation"),
        read_table(spark, root, "region"),
    )


def customers_report_median_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_report(
        read_table(spark, root, "customer"),
        read_table(spark, root, "nation"),
        read_table(spark, root, "region"),
        median_balance=True,
    )


def suppliers_report_job(spark: SparkSession, root: str) -> DataFrame:
    return suppliers_report(
        read_table(spark, root, "supplier"),
        read_table(spark, root, "nation"),
        read_table(spark, root, "region"),
    )


def suppliers_report_median_job(spark: SparkSession, root: str) -> DataFrame:
    return suppliers_report(
        read_table(spark, root, "supplier"),
        read_table(spark, root, "nation"),
        read_table(spark, root, "region"),
        median_balance=True,
    )


# DuckDB SQL stating what the marts above return, over tables
# registered as views under their own names. Used by the tests.

ORDERS_REPORT_SQL = """
SELECT strftime(o.o_orderdate, '%Y-%m') AS O_MONTH,
       n.n_name AS N_NAME,
       o.o_orderpriority AS O_ORDERPRIORITY,
       count(o.o_orderkey) AS orders_count,
       avg(o.o_totalprice) AS avg_order_price,
       sum(o.o_totalprice) AS sum_order_price,
       min(o.o_totalprice) AS min_order_price,
       max(o.o_totalprice) AS max_order_price,
       count(*) FILTER (WHERE o.o_orderstatus = 'F') AS f_order_status,
       count(*) FILTER (WHERE o.o_orderstatus = 'O') AS o_order_status,
       count(*) FILTER (WHERE o.o_orderstatus = 'P') AS p_order_status
FROM orders o
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""


def _customers_sql(mean: str) -> str:
    return f"""
SELECT r.r_name AS R_NAME,
       n.n_name AS N_NAME,
       c.c_mktsegment AS C_MKTSEGMENT,
       count(DISTINCT c.c_custkey) AS unique_customers_count,
       avg(c.c_acctbal) AS avg_acctbal,
       {mean}(c.c_acctbal) AS mean_acctbal,
       min(c.c_acctbal) AS min_acctbal,
       max(c.c_acctbal) AS max_acctbal
FROM customer c
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY 1, 2, 3
ORDER BY N_NAME NULLS FIRST, C_MKTSEGMENT NULLS FIRST
"""


def _suppliers_sql(mean: str) -> str:
    return f"""
SELECT r.r_name AS R_NAME,
       n.n_name AS N_NAME,
       count(DISTINCT s.s_name) AS unique_supplers_count,
       avg(s.s_acctbal) AS avg_acctbal,
       {mean}(s.s_acctbal) AS mean_acctbal,
       min(s.s_acctbal) AS min_acctbal,
       max(s.s_acctbal) AS max_acctbal
FROM supplier s
LEFT JOIN nation n ON s.s_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


CUSTOMERS_REPORT_SQL = _customers_sql("avg")
CUSTOMERS_REPORT_MEDIAN_SQL = _customers_sql("median")
SUPPLIERS_REPORT_SQL = _suppliers_sql("avg")
SUPPLIERS_REPORT_MEDIAN_SQL = _suppliers_sql("median")
TRADE_FLOWS_REPORT_SQL = """
SELECT strftime(o.o_orderdate, '%Y-%m') AS O_MONTH,
       sn.n_name AS SUPPLIER_NATION,
       cn.n_name AS CUSTOMER_NATION,
       count(*) AS lines_count,
       count(DISTINCT l.l_orderkey) AS orders_count,
       sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l
LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nation cn ON c.c_nationkey = cn.n_nationkey
LEFT JOIN supplier s ON l.l_suppkey = s.s_suppkey
LEFT JOIN nation sn ON s.s_nationkey = sn.n_nationkey
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""
