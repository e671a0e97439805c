from ridgeline.plans import orders
from tests.oracle import assert_same


def test_fct_orders_matches_sql(spark, sf001):
    assert_same(orders.run_fct_orders(spark, sf001), sf001, orders.FCT_ORDERS_SQL)


def test_order_items_matches_sql(spark, sf001):
    assert_same(orders.run_order_items(spark, sf001), sf001, orders.ORDER_ITEMS_SQL)


def test_order_fact_tests_shape(spark, sf001):
    res = {r.test_name: r for r in orders.run_fct_orders_tests(spark, sf001).collect()}
    assert set(res) == {"unique_order_key", "not_null_order_key", "relationships_order_key",
                        "accepted_values_status_code", "order_date_valid", "discount_not_positive"}
    assert res["relationships_order_key"].severity == "warn"
    assert res["unique_order_key"].failures == 0


def test_discount_rounds_half_away_from_zero(spark):
    from pyspark.sql import Row
    li = spark.createDataFrame([Row(l_orderkey=1, l_partkey=1, l_linenumber=1, l_extendedprice=10.05, l_discount=0.05),
                                Row(l_orderkey=1, l_partkey=2, l_linenumber=1, l_extendedprice=0.0, l_discount=0.1)])
    od = spark.createDataFrame([Row(o_orderkey=1, o_custkey=7, o_orderstatus="F", o_totalprice=1.0,
                                    o_orderdate=None)], "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp")
    r = orders.fct_orders(od, li).collect()[0]
    # 10.05 * 0.05 = 0.5025 -> 0.50
    assert str(r.item_discount_amount) == "-0.50"
    assert r.gross_item_sales_amount == 10.05


def test_revenue_by_nation_matches_sql(spark, sf001):
    assert_same(orders.run_order_revenue_by_nation(spark, sf001), sf001, orders.ORDER_REVENUE_BY_NATION_SQL)


def test_orders_are_readable_once_and_null_conditions_grant_nothing(spark):
    rows = spark.createDataFrame([(1, 7, "F", 9.0, None), (2, None, "F", None, None), (3, 8, "O", 1.0, None)],
                                 "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp")
    customers = spark.createDataFrame([(7, 1), (8, None)], "c_custkey long, c_nationkey int")
    grants = spark.createDataFrame([("north", 1), ("north", 1)], "principal string, nation_key int")
    got = orders.readable_orders(rows, customers, grants, {"north": ["o_totalprice > 5", "o_orderstatus = 'F' and o_totalprice > 1"],
                                                           "audit": ["o_totalprice < 5"]})
    assert sorted((r.principal, r.order_key) for r in got.collect()) == [("audit", 3), ("north", 1)]
