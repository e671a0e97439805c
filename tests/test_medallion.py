import datetime as dt
import decimal
import os

import pytest

from ridgeline.plans import medallion, orders, quality
from ridgeline.session import lake_root
from ridgeline.sources.versioned import read_current
from tests.oracle import assert_same


def test_table_checksum_matches_sql(spark, sf001):
    assert_same(quality.run_table_checksum(spark, sf001), sf001, quality.TABLE_CHECKSUM_SQL)


def test_checksum_ignores_row_order_and_sees_changes(spark):
    rows = [("a", 1, None), ("b", None, "x"), ("a", 1, None), (None, 3, "y")]
    schema = "k string, v bigint, t string"
    one = quality.table_checksum(spark.createDataFrame(rows, schema), "t").first()
    two = quality.table_checksum(spark.createDataFrame(rows[::-1], schema).repartition(3), "t").first()
    changed = quality.table_checksum(spark.createDataFrame(rows[:-1] + [(None, 4, "y")], schema), "t").first()
    assert (one.row_count, one.checksum) == (two.row_count, two.checksum) == (4, one.checksum)
    assert changed.checksum != one.checksum
    empty = quality.table_checksum(spark.createDataFrame([], schema), "t").first()
    assert (empty.row_count, empty.checksum) == (0, 0)


def test_profile_matches_brute_force(spark):
    rows = [("x", 5), ("yy", None), ("x", 5), (None, -2), ("zzz", 10), ("x", 10)]
    out = {r.column_name: r for r in quality.profile_table(spark.createDataFrame(rows, "s string, n bigint")).collect()}
    s, n = out["s"], out["n"]
    assert (s.row_count, s.null_count, s.distinct_count) == (6, 1, 3)
    assert (s.min_value, s.max_value, s.min_length, s.max_length) == ("x", "zzz", 1, 3)
    assert (s.top_value, s.top_count, s.mean) == ("x", 3, None)
    assert (n.row_count, n.null_count, n.distinct_count) == (6, 1, 3)
    # numbers compare as numbers, not as text ("-2" < "10" < "5")
    assert (n.min_value, n.max_value) == ("-2", "10")
    assert n.mean == pytest.approx((5 + 5 - 2 + 10 + 10) / 5)
    # 5 and 10 both occur twice; the tie goes to the smaller value
    assert (n.top_value, n.top_count, n.min_length) == ("5", 2, None)


def test_rules_count_and_gate(spark):
    rows = [("SO1", dt.date(2024, 1, 1), dt.date(2024, 1, 3), 10, 2, 5.0),
            ("SO2", None, dt.date(2024, 1, 3), 10, 2, 5.0),
            ("X3", dt.date(2024, 1, 5), dt.date(2024, 1, 3), 9, 2, 5.0)]
    df = spark.createDataFrame(rows, "order_number string, order_date date, ship_date date, "
                                     "sales_amount bigint, quantity bigint, price double")
    got = {r.rule_name: r for r in quality.check_rules(df).collect()}
    assert (got["order_date_present"].evaluated, got["order_date_present"].passed_rows) == (3, 2)
    assert (got["ship_after_order"].evaluated, got["ship_after_order"].passed_rows) == (2, 1)
    assert (got["sales_consistent"].passed_rows, got["order_number_format"].passed_rows) == (2, 2)
    assert got["overall"].passed is False
    with pytest.raises(Exception):
        quality.assert_gate(quality.check_rules(df))


def test_int_to_date_rejects_bad_values(spark):
    df = spark.createDataFrame([(20240131,), (0,), (2024013,), (20230230,), (None,)], "d bigint")
    got = [r.v for r in df.select(medallion.int_to_date("d").alias("v")).collect()]
    assert got == [dt.date(2024, 1, 31), None, None, None, None]


def test_cohorts_match_brute_force(spark):
    rows = [(1, "A", dt.date(2024, 1, 5), 10, 1), (1, "A", dt.date(2024, 1, 6), 5, 2),
            (1, "B", dt.date(2024, 3, 1), 7, 1), (2, "C", dt.date(2024, 2, 9), None, 4),
            (2, "D", None, 3, 1)]
    sales = spark.createDataFrame(rows, "customer_id bigint, order_number string, order_date date, "
                                        "sales_amount bigint, quantity bigint")
    got = {(r.customer_id, r.month): (r.month_number, r.orders_in_month, r.spend_in_month, r.items_in_month,
                                      r.lifetime_orders, r.lifetime_spend, r.lifetime_items)
           for r in medallion.customer_cohorts(sales).collect()}
    jan, feb, mar = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    assert got == {
        (1, jan): (0, 1, 15, 3, 1, 15, 3), (1, feb): (1, 0, 0, 0, 1, 15, 3), (1, mar): (2, 1, 7, 1, 2, 22, 4),
        (2, feb): (0, 1, 0, 4, 1, 0, 4), (2, mar): (1, 0, 0, 0, 1, 0, 4),
    }


def test_scd2_opens_a_version_per_change(spark):
    rows = [(1, "N1", "Ann", "Lee", "S", "F", dt.date(2024, 1, 1)),
            (1, "N1", "Ann", "Lee", "S", "F", dt.date(2024, 2, 1)),
            (1, "N1", "Ann", "Lee", "M", "F", dt.date(2024, 3, 1)),
            (2, "N2", "Bo", None, "S", "M", dt.date(2024, 1, 1)),
            (2, "N2", "Bo", "Ng", "S", "M", None)]
    customers = spark.createDataFrame(rows, "customer_id bigint, customer_number string, first_name string, "
                                            "last_name string, marital_status string, gender string, "
                                            "created_date date")
    got = sorted((r.customer_id, r.version, r.marital_status, r.valid_from, r.valid_to, r.is_current)
                 for r in medallion.scd2_customers(customers).collect())
    assert got == [(1, 1, "S", dt.date(2024, 1, 1), dt.date(2024, 2, 29), False),
                   (1, 2, "M", dt.date(2024, 3, 1), None, True),
                   (2, 1, "S", dt.date(2024, 1, 1), None, True)]


def test_fact_has_one_row_per_match_and_keeps_unmatched(spark, sf0001):
    sales = medallion.run_silver_crm_sales(spark, sf0001).toPandas()
    products = medallion.run_gold_dim_products(spark, sf0001).toPandas()
    customers = medallion.run_gold_dim_customers(spark, sf0001).toPandas()
    per_product = products.groupby("product_number").size()
    per_customer = customers.groupby("customer_id").size()
    # a sale appears once per matching product version times matching customer row, at least once
    want = sum(max(1, int(per_product.get(p, 0))) * max(1, int(per_customer.get(c, 0)))
               for p, c in zip(sales.product_number, sales.customer_id))
    fact = medallion.run_gold_fact_sales(spark, sf0001)
    assert fact.count() == want
    assert fact.select("order_number").distinct().count() == sales.order_number.nunique()


@pytest.mark.parametrize("name", ["crm_customers", "erp_customers", "erp_locations"])
def test_silver_tables_match_sql(spark, sf001, name):
    assert_same(getattr(medallion, f"run_silver_{name}")(spark, sf001), sf001, getattr(medallion, f"SILVER_{name.upper()}_SQL"))


def test_silver_products_and_categories_decode_odd_rows(spark):
    day = dt.date(2024, 1, 1)
    products = spark.createDataFrame([(1, " AC-BT-X-1 ", "a", None, " r ", day, None), (2, "CY-FR-Y", "b", 5, None, day, day)],
                                     "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, prd_start_dt date, prd_end_dt date")
    rows = {r.product_id: r.asDict() for r in medallion.silver_crm_products(products).collect()}
    assert rows[1]["category_id"] == "AC_BT" and rows[1]["product_number"] == "X-1" and 0 in rows[1].values() and rows[2]["product_number"] == "Y"
    categories = spark.createDataFrame([("A", "a", "b", " yes "), ("B", "a", "b", "NO"), ("C", "a", "b", "Y"), ("D", "a", "b", None)],
                                       "id string, cat string, subcat string, maintenance string")
    assert {r.category_id: r[3] for r in medallion.silver_erp_categories(categories).collect()} == {"A": True, "B": False, "C": None, "D": None}


def test_a_closed_gate_keeps_the_published_gold_table(spark):
    name = "gate-test"
    gate = lambda passed: spark.createDataFrame([("rule", passed), ("overall", passed)], "rule_name string, passed boolean")
    table = os.path.join(lake_root(spark), "gold", name)
    assert medallion.publish_gold(spark.range(3), name, gate(True)).count() == 3
    assert medallion.publish_gold(spark.range(5), name, gate(False)).count() == 5
    assert read_current(spark, table).count() == 3


def test_an_order_fact_that_fails_its_tests_is_not_published(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    schema = "order_key bigint, status_code string, order_date timestamp, item_discount_amount decimal(16,2)"
    orders_of = spark.createDataFrame([(1,)], "o_orderkey bigint")
    good, bad = (spark.createDataFrame([(key, "O", at, decimal.Decimal(0))], schema) for key in (1, None))
    for fact, status in ((good, "pass"), (bad, "fail")):
        results = {r.test_name: r.status for r in orders.publish_order_fact(fact, orders_of, str(tmp_path / "fact")).collect()}
        assert results["not_null_order_key"] == status
    assert [r.order_key for r in read_current(spark, str(tmp_path / "fact")).collect()] == [1]
