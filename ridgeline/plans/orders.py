"""Order facts over the order header and line tables.

Lines are aggregated per order *before* joining the header, so the join moves
one row per order rather than one per line, and the aggregation is computed
map-side (partial sums) before its shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.keys import hash_key
from ridgeline.session import lake_root, materialize, pin_utc
from ridgeline.sources.tables import read_table
from ridgeline.sources.versioned import publish_version


def line_discount(price: str = "l_extendedprice", rate: str = "l_discount") -> F.Column:
    """-(price x rate), both taken as 2-place decimals, rounded half away from zero.

    Money is cast to decimal before multiplying so the product is exact.
    """
    exact = F.col(price).cast("decimal(18,2)") * F.col(rate).cast("decimal(18,2)")
    return (-F.round(exact, 2)).cast("decimal(16,2)")


def order_items(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per line joined to its order, with hashed line key and discount."""
    lines = lineitem.select(
        "l_orderkey", "l_partkey", "l_linenumber", "l_extendedprice",
        line_discount().alias("item_discount_amount"),
    )
    hdr = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    return lines.join(hdr, lines.l_orderkey == hdr.o_orderkey, "inner").select(
        hash_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        F.col("o_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_extendedprice").alias("extended_price"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderdate").cast("timestamp").alias("order_date"),
        "item_discount_amount",
    )


def fct_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Order header with gross line sales and total line discount; orders without lines drop."""
    per_order = lineitem.groupBy("l_orderkey").agg(
        F.sum("l_extendedprice").alias("gross_item_sales_amount"),
        F.sum(line_discount()).alias("item_discount_amount"),
    )
    return orders.join(per_order, orders.o_orderkey == per_order.l_orderkey, "inner").select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderstatus").alias("status_code"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderdate").cast("timestamp").alias("order_date"),
        "gross_item_sales_amount",
        "item_discount_amount",
    )


def order_revenue_by_nation(fact: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Orders and revenue per customer nation and month; orders of unknown customers keep a NULL nation.

    The fact is summed per customer and month first, so the joins move far fewer rows than it has.
    """
    month = F.to_date(F.date_trunc("month", "order_date"))
    sums = fact.groupBy("customer_key", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_item_sales_amount").alias("gross_sales"),
        F.sum("item_discount_amount").alias("discount"))
    placed = (sums.join(customer.select(F.col("c_custkey").alias("customer_key"), "c_nationkey"), "customer_key", "left")
              .join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    out = placed.groupBy(F.col("n_nationkey").cast("int").alias("nation_key"), F.col("n_name").alias("nation_name"),
                         "month").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("gross_sales"), F.lit(0.0)).alias("gross_sales"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast("decimal(36,2)").alias("discount"))
    return out.withColumn("revenue", F.col("gross_sales") + F.col("discount").cast("double"))


def readable_orders(orders: DataFrame, customer: DataFrame, entitlements: DataFrame,
                    policies: dict[str, list[str]]) -> DataFrame:
    """The orders each principal may read, one row per principal and order.

    ``entitlements`` (principal, nation_key) opens the orders of a nation's
    customers; ``policies`` names, per principal, SQL conditions of which one
    must be true.  A NULL condition or an unknown nation opens nothing.
    """
    columns = [F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"),
               F.col("o_orderstatus").alias("status_code"), F.col("o_totalprice").alias("total_price"),
               F.col("o_orderdate").cast("timestamp").alias("order_date")]
    granted = (customer.join(entitlements.distinct(), F.col("c_nationkey") == F.col("nation_key"))
               .select("principal", F.col("c_custkey").alias("o_custkey")))
    grants = [orders.join(granted, "o_custkey").select("principal", *columns)]
    for principal, conditions in policies.items():
        allowed = orders.filter(" or ".join(f"({c})" for c in conditions))
        grants.append(allowed.select(F.lit(principal).alias("principal"), *columns))
    both = grants[0]
    for grant in grants[1:]:
        both = both.unionByName(grant)
    return both.dropDuplicates(["principal", "order_key"])


def order_fact_tests(fact: DataFrame, orders: DataFrame, as_of: str = "2026-04-01") -> DataFrame:
    """Data tests on the order fact, one row per test with failures and status.

    All row-level tests are counted in a single aggregation pass over the fact;
    uniqueness needs one grouped count and the relationship test one anti join.
    """
    row_checks = fact.agg(
        F.count_if(F.col("order_key").isNull()).alias("not_null_order_key"),
        F.count_if(~F.col("status_code").isin("P", "O", "F")).alias("accepted_values_status_code"),
        F.count_if((F.col("order_date") > F.lit(as_of).cast("timestamp"))
                   | (F.col("order_date") < F.lit("1990-01-01").cast("timestamp"))).alias("order_date_valid"),
        F.count_if(F.col("item_discount_amount") > 0).alias("discount_not_positive"),
    ).selectExpr(
        "stack(4, 'not_null_order_key', not_null_order_key,"
        " 'accepted_values_status_code', accepted_values_status_code,"
        " 'order_date_valid', order_date_valid,"
        " 'discount_not_positive', discount_not_positive) as (test_name, failures)"
    )
    dup = (fact.groupBy("order_key").count().filter("count > 1")
           .agg(F.lit("unique_order_key").alias("test_name"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("failures")))
    orphan = (fact.select("order_key")
              .join(orders.select(F.col("o_orderkey").alias("order_key")), "order_key", "left_anti")
              .agg(F.lit("relationships_order_key").alias("test_name"), F.count(F.lit(1)).alias("failures")))
    warn_only = ["relationships_order_key"]
    return (row_checks.unionByName(dup).unionByName(orphan)
            .withColumn("failures", F.col("failures").cast("bigint"))
            .withColumn("severity", F.when(F.col("test_name").isin(*warn_only), "warn").otherwise("error"))
            .withColumn("status", F.when(F.col("failures") == 0, "pass")
                        .when(F.col("severity") == "warn", "warn").otherwise("fail"))
            .select("test_name", "severity", "failures", "status"))


def run_order_items(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return order_items(read_table(spark, base, "orders"), read_table(spark, base, "lineitem"))


def run_fct_orders(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return fct_orders(read_table(spark, base, "orders"), read_table(spark, base, "lineitem"))


def publish_order_fact(fact: DataFrame, orders: DataFrame, table_dir: str) -> DataFrame:
    """Test the order fact and, if no test of severity error fails, make it the next version of its table.

    Returns the test results; a fact that fails leaves the table as it was.
    """
    fact = materialize(fact, "order-fact")
    results = materialize(order_fact_tests(fact, orders), "order-fact-tests")
    if results.filter("status = 'fail'").isEmpty():
        publish_version(fact, table_dir)
    return results


def run_fct_orders_tests(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    orders = read_table(spark, base, "orders")
    return publish_order_fact(fct_orders(orders, read_table(spark, base, "lineitem")), orders, os.path.join(lake_root(spark), "marts", "fct_orders"))


# Reference SQL (DuckDB) for the order facts; used by the tests as an oracle.
def run_order_revenue_by_nation(spark: SparkSession, base: str) -> DataFrame:
    return order_revenue_by_nation(run_fct_orders(spark, base), read_table(spark, base, "customer"),
                                   read_table(spark, base, "nation"))


FCT_ORDERS_SQL = """
with li as (
  select l_orderkey,
         sum(l_extendedprice) as gross_item_sales_amount,
         sum(cast(-round(cast(l_extendedprice as decimal(18,2)) * cast(l_discount as decimal(18,2)), 2)
                  as decimal(16,2))) as item_discount_amount
  from lineitem group by l_orderkey)
select o_orderkey as order_key, o_custkey as customer_key, o_orderstatus as status_code,
       o_totalprice as total_price, o_orderdate as order_date,
       gross_item_sales_amount, item_discount_amount
from orders join li on o_orderkey = l_orderkey
"""

ORDER_ITEMS_SQL = """
select md5(concat_ws('-', coalesce(cast(l_orderkey as varchar), ''), coalesce(cast(l_linenumber as varchar), '')))
         as order_item_key,
       o_orderkey as order_key, l_partkey as part_key, l_linenumber as line_number,
       l_extendedprice as extended_price, o_custkey as customer_key, o_orderdate as order_date,
       cast(-round(cast(l_extendedprice as decimal(18,2)) * cast(l_discount as decimal(18,2)), 2)
            as decimal(16,2)) as item_discount_amount
from lineitem join orders on l_orderkey = o_orderkey
"""

ORDER_REVENUE_BY_NATION_SQL = """
with line as (
  select l_orderkey, sum(l_extendedprice) as gross,
    -sum(round(l_extendedprice::decimal(18,2) * l_discount::decimal(18,2), 2)) as discount
  from lineitem group by 1)
select n_nationkey as nation_key, n_name as nation_name, date_trunc('month', o_orderdate)::date as month,
  count(*) as orders, coalesce(sum(gross), 0) as gross_sales, coalesce(sum(discount), 0) as discount,
  coalesce(sum(gross), 0) + coalesce(sum(discount), 0)::double as revenue
from orders join line on o_orderkey = l_orderkey
left join customer on o_custkey = c_custkey left join nation on c_nationkey = n_nationkey
group by 1, 2, 3
"""
