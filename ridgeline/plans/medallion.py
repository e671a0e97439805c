"""Bronze, silver and gold tables of the CRM and ERP extracts.

Bronze copies the six raw extracts unchanged.  Silver cleans each one
(trimming, decoding codes, repairing dates and prices).  Gold builds the
customer and product dimensions with dense surrogate keys and the sales fact
keyed to them.  Every run replaces the table that it makes; gold tables keep
their last version while the sales quality rules fail.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ridgeline.operators.keys import sequence_key
from ridgeline.session import lake_root, materialize, pin_utc
from ridgeline.sources.tables import read_table
from ridgeline.sources.versioned import publish_version

log = logging.getLogger(__name__)

# Raw extract -> bronze table name, in load order.
BRONZE_TABLES = [
    ("crm_customers", "crm_cust_info"),
    ("crm_products", "crm_prd_info"),
    ("crm_sales", "crm_sales_details"),
    ("erp_customers", "erp_cust_az12"),
    ("erp_locations", "erp_loc_a101"),
    ("erp_categories", "erp_px_cat_g1v2"),
]


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return df.withColumns({f.name: F.trim(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, StringType)})


# ---------------------------------------------------------------- bronze

def bronze_ingest(spark: SparkSession, base: str, target_root: str) -> DataFrame:
    """Copy each raw extract into its bronze table (overwrite) and report row counts.

    A failing source stops the job with the source named in the error.
    """
    report = []
    for source, table in BRONZE_TABLES:
        path = os.path.join(target_root, "bronze", table)
        try:
            read_table(spark, base, source).write.mode("overwrite").parquet(path)
            loaded = spark.read.parquet(path).count()
        except Exception as exc:  # report which source broke, then stop
            raise RuntimeError(f"bronze load of {source} into bronze.{table} failed") from exc
        report.append((source, f"bronze.{table}", loaded))
    return spark.createDataFrame(report, "source string, target_table string, rows_loaded bigint")


# ---------------------------------------------------------------- silver

def silver_crm_customers(raw: DataFrame) -> DataFrame:
    c = trim_strings(raw)
    marital = F.upper(F.col("cst_marital_status"))
    gender = F.upper(F.col("cst_gndr"))
    return c.filter(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.when(marital == "S", "Single").when(marital == "M", "Married").otherwise("n/a").alias("marital_status"),
        F.when(gender == "F", "Female").when(gender == "M", "Male").otherwise("n/a").alias("gender"),
        F.col("cst_create_date").alias("created_date"),
    )


def silver_crm_products(raw: DataFrame) -> DataFrame:
    c = trim_strings(raw)
    line = F.upper(F.col("prd_line"))
    return c.select(
        F.col("prd_id").alias("product_id"),
        F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("category_id"),
        F.expr("substring(prd_key, 7)").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.coalesce(F.col("prd_cost"), F.lit(0).cast("bigint")).alias("product_cost"),
        F.when(line == "M", "Mountain").when(line == "R", "Road").when(line == "S", "Other Sales")
         .when(line == "T", "Touring").otherwise("n/a").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )


def int_to_date(c: str):
    """``yyyyMMdd`` integer to a date; NULL for 0, for text not 8 long, or for no such date."""
    text = F.col(c).cast("string")
    return F.when((F.col(c) == 0) | (F.length(text) != 8), F.lit(None).cast("date")) \
            .otherwise(F.try_to_date(text, "yyyyMMdd"))


def silver_crm_sales(raw: DataFrame) -> DataFrame:
    c = trim_strings(raw)
    repaired = F.when(F.col("sls_quantity") != 0,
                      F.col("sls_sales").cast("double") / F.col("sls_quantity").cast("double"))
    return c.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        int_to_date("sls_order_dt").alias("order_date"),
        int_to_date("sls_ship_dt").alias("ship_date"),
        int_to_date("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.when(F.col("sls_price") > 0, F.col("sls_price").cast("double")).otherwise(repaired).alias("price"),
    )


def silver_erp_customers(raw: DataFrame, as_of: str = "2026-04-01") -> DataFrame:
    c = trim_strings(raw)
    gen = F.upper(F.col("gen"))
    return c.select(
        F.when(F.col("cid").startswith("NAS"), F.expr("substring(cid, 4)")).otherwise(F.col("cid")).alias("customer_number"),
        F.when(F.col("bdate") > F.lit(as_of).cast("date"), F.lit(None).cast("date")).otherwise(F.col("bdate")).alias("birth_date"),
        F.when(gen.isin("F", "FEMALE"), "Female").when(gen.isin("M", "MALE"), "Male").otherwise("n/a").alias("gender"),
    )


def silver_erp_locations(raw: DataFrame) -> DataFrame:
    c = trim_strings(raw)
    country = F.col("cntry")
    return c.select(
        F.replace(F.col("cid"), F.lit("-"), F.lit("")).alias("customer_number"),
        F.when(country == "DE", "Germany").when(country.isin("US", "USA"), "United States")
         .when(country.isNull() | (country == ""), "n/a").otherwise(country).alias("country"),
    )


def silver_erp_categories(raw: DataFrame) -> DataFrame:
    c = trim_strings(raw)
    m = F.upper(F.col("maintenance"))
    return c.select(
        F.col("id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.when(m == "YES", True).when(m == "NO", False).otherwise(F.lit(None).cast("boolean")).alias("maintenance_flag"),
    )


# ---------------------------------------------------------------- gold

def gold_dim_customers(crm: DataFrame, erp: DataFrame, loc: DataFrame) -> DataFrame:
    ci, ca, la = crm.alias("ci"), erp.alias("ca"), loc.alias("la")
    joined = (ci.join(ca, F.col("ci.customer_number") == F.col("ca.customer_number"), "left")
                .join(la, F.col("ci.customer_number") == F.col("la.customer_number"), "left")
                .select(
                    F.col("ci.customer_id").alias("customer_id"),
                    F.col("ci.customer_number").alias("customer_number"),
                    F.col("ci.first_name").alias("first_name"),
                    F.col("ci.last_name").alias("last_name"),
                    F.col("la.country").alias("country"),
                    F.col("ci.marital_status").alias("marital_status"),
                    F.when(F.col("ci.gender") != "n/a", F.col("ci.gender"))
                     .otherwise(F.coalesce(F.col("ca.gender"), F.lit("n/a"))).alias("gender"),
                    F.col("ca.birth_date").alias("birthdate"),
                    F.col("ci.created_date").alias("create_date"),
                ))
    order = [F.col("customer_id").asc(), F.col("create_date").asc_nulls_first(),
             F.col("customer_number").asc(), F.col("first_name").asc(), F.col("last_name").asc(),
             F.col("marital_status").asc()]
    keyed = sequence_key(joined, order, "customer_key")
    return keyed.select("customer_key", "customer_id", "customer_number", "first_name", "last_name",
                        "country", "marital_status", "gender", "birthdate", "create_date")


def gold_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    p, c = products.alias("p"), categories.alias("c")
    joined = p.join(c, F.col("p.category_id") == F.col("c.category_id"), "left").select(
        F.col("p.product_id").alias("product_id"),
        F.col("p.product_number").alias("product_number"),
        F.col("p.product_name").alias("product_name"),
        F.col("p.category_id").alias("category_id"),
        F.col("c.category").alias("category"),
        F.col("c.subcategory").alias("subcategory"),
        F.col("c.maintenance_flag").alias("maintenance_flag"),
        F.col("p.product_line").alias("product_line"),
        F.col("p.start_date").alias("start_date"),
    )
    order = [F.col("start_date").asc(), F.col("product_number").asc(), F.col("product_id").asc()]
    keyed = sequence_key(joined, order, "product_key")
    return keyed.select("product_key", "product_id", "product_number", "product_name", "category_id",
                        "category", "subcategory", "maintenance_flag", "product_line", "start_date")


def gold_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    s = sales.alias("s")
    p = dim_products.select("product_key", "product_number").alias("p")
    c = dim_customers.select("customer_key", "customer_id").alias("c")
    return (s.join(p, F.col("s.product_number") == F.col("p.product_number"), "left")
             .join(c, F.col("s.customer_id") == F.col("c.customer_id"), "left")
             .select("s.order_number", "p.product_key", "c.customer_key", "s.order_date", "s.ship_date",
                     "s.due_date", "s.sales_amount", "s.quantity", "s.price"))


# ---------------------------------------------------------------- history and cohorts

def scd2_customers(customers: DataFrame) -> DataFrame:
    """Customer history with a new version whenever a tracked attribute changes."""
    tracked = ["first_name", "last_name", "marital_status", "gender"]
    rows = customers.filter(F.col("created_date").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("created_date", *tracked)
    changed = F.lit(False)
    for t in tracked:
        changed = changed | ~F.col(t).eqNullSafe(F.lag(t).over(w))
    opened = rows.withColumn("_opens", F.row_number().over(w).eqNullSafe(1) | changed)
    versions = opened.filter("_opens")
    wv = Window.partitionBy("customer_id").orderBy("created_date", *tracked)
    nxt = F.lead("created_date").over(wv)
    return versions.select(
        "customer_id",
        F.row_number().over(wv).cast("int").alias("version"),
        "customer_number", *tracked,
        F.col("created_date").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Per customer and month since the first order: monthly and lifetime activity."""
    lines = (sales.filter(F.col("order_date").isNotNull())
             .select("customer_id", "order_number", "sales_amount", "quantity",
                     F.trunc("order_date", "month").alias("month")))
    # The latest order month over the whole input is a one-row aggregate; it is
    # read as a scalar so the month spine needs no cross join.
    last_month = lines.agg(F.max("month")).first()[0]
    spark = sales.sparkSession
    if last_month is None:
        return spark.createDataFrame([], _COHORT_SCHEMA)
    monthly = lines.groupBy("customer_id", "month").agg(
        F.count_distinct("order_number").alias("orders_in_month"),
        F.sum(F.coalesce("sales_amount", F.lit(0))).alias("spend_in_month"),
        F.sum("quantity").alias("items_in_month"),
    )
    first_month_of_order = lines.groupBy("customer_id", "order_number").agg(F.min("month").alias("month"))
    new_orders = first_month_of_order.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("new_orders"))
    cohort = lines.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    spine = cohort.select(
        "customer_id", "cohort_month",
        F.explode(F.sequence("cohort_month", F.lit(last_month), F.expr("interval 1 month"))).alias("month"),
    )
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    z = F.lit(0).cast("bigint")
    filled = (spine.join(monthly, ["customer_id", "month"], "left")
              .join(new_orders, ["customer_id", "month"], "left")
              .select("customer_id", "month", "cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("month_number"),
                      F.coalesce("orders_in_month", z).alias("orders_in_month"),
                      F.coalesce("spend_in_month", z).alias("spend_in_month"),
                      F.coalesce("items_in_month", z).alias("items_in_month"),
                      F.coalesce("new_orders", z).alias("_new")))
    return filled.select(
        "customer_id", "month", "cohort_month", "month_number", "orders_in_month", "spend_in_month",
        "items_in_month",
        F.sum("_new").over(w).cast("bigint").alias("lifetime_orders"),
        F.sum("spend_in_month").over(w).cast("bigint").alias("lifetime_spend"),
        F.sum("items_in_month").over(w).cast("bigint").alias("lifetime_items"),
    )


_COHORT_SCHEMA = ("customer_id bigint, month date, cohort_month date, month_number int, orders_in_month bigint, "
                  "spend_in_month bigint, items_in_month bigint, lifetime_orders bigint, lifetime_spend bigint, "
                  "lifetime_items bigint")


# ---------------------------------------------------------------- publishing

def publish(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` (``layer/name``) under the lake folder by ``df`` and return it as published."""
    return df.sparkSession.read.parquet(publish_version(df, os.path.join(lake_root(df.sparkSession), table)))


def publish_gold(df: DataFrame, name: str, gate: DataFrame) -> DataFrame:
    """Replace the gold table ``name`` if the quality ``gate`` is open.

    Otherwise the table keeps its last version, and ``df`` is returned
    unpublished so that its rows can be looked into.
    """
    failed = [r.rule_name for r in gate.filter("not passed and rule_name != 'overall'").collect()]
    if failed:
        log.warning("gold.%s is not published, these quality rules fail: %s", name, ", ".join(failed))
        return df
    return publish(df, f"gold/{name}")


# ---------------------------------------------------------------- entry points

def _silver(spark, base):
    return {
        "crm_customers": silver_crm_customers(read_table(spark, base, "crm_customers")),
        "crm_products": silver_crm_products(read_table(spark, base, "crm_products")),
        "crm_sales": silver_crm_sales(read_table(spark, base, "crm_sales")),
        "erp_customers": silver_erp_customers(read_table(spark, base, "erp_customers")),
        "erp_locations": silver_erp_locations(read_table(spark, base, "erp_locations")),
        "erp_categories": silver_erp_categories(read_table(spark, base, "erp_categories")),
    }


def run_bronze_ingest(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return bronze_ingest(spark, base, lake_root(spark))


def run_silver_crm_customers(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return publish(silver_crm_customers(read_table(spark, base, "crm_customers")), "silver/crm_customers")


def run_silver_crm_products(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return publish(silver_crm_products(read_table(spark, base, "crm_products")), "silver/crm_products")


def run_silver_crm_sales(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return publish(silver_crm_sales(read_table(spark, base, "crm_sales")), "silver/crm_sales")


def run_silver_erp_customers(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return publish(silver_erp_customers(read_table(spark, base, "erp_customers")), "silver/erp_customers")


def run_silver_erp_locations(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return publish(silver_erp_locations(read_table(spark, base, "erp_locations")), "silver/erp_customer_location")


def run_silver_erp_categories(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return publish(silver_erp_categories(read_table(spark, base, "erp_categories")), "silver/erp_product_category")


def _gate(silver: dict[str, DataFrame]) -> DataFrame:
    from ridgeline.plans.quality import sales_quality_rules  # that module reads the silver tables of this one

    return sales_quality_rules(silver["crm_sales"])


def run_gold_dim_customers(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    s = _silver(spark, base)
    return publish_gold(gold_dim_customers(s["crm_customers"], s["erp_customers"], s["erp_locations"]), "dim_customers", _gate(s))


def run_gold_dim_products(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    s = _silver(spark, base)
    return publish_gold(gold_dim_products(s["crm_products"], s["erp_categories"]), "dim_products", _gate(s))


def run_gold_fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """The sales fact, keyed to dimensions that are published with it."""
    pin_utc(spark)
    s = _silver(spark, base)
    gate = materialize(_gate(s), "sales-gate")
    products = publish_gold(gold_dim_products(s["crm_products"], s["erp_categories"]), "dim_products", gate)
    customers = publish_gold(gold_dim_customers(s["crm_customers"], s["erp_customers"], s["erp_locations"]), "dim_customers", gate)
    return publish_gold(gold_fact_sales(s["crm_sales"], products, customers), "fact_sales", gate)


def run_scd2_customers(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return scd2_customers(silver_crm_customers(read_table(spark, base, "crm_customers")))


def run_customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return customer_cohorts(silver_crm_sales(read_table(spark, base, "crm_sales")))


SILVER_CRM_CUSTOMERS_SQL = """
select cst_id as customer_id, trim(cst_key, ' ') as customer_number, trim(cst_firstname, ' ') as first_name, trim(cst_lastname, ' ') as last_name,
  case upper(trim(cst_marital_status, ' ')) when 'S' then 'Single' when 'M' then 'Married' else 'n/a' end as marital_status,
  case upper(trim(cst_gndr, ' ')) when 'F' then 'Female' when 'M' then 'Male' else 'n/a' end as gender, cst_create_date as created_date
from crm_customers where cst_id is not null
"""

SILVER_ERP_CUSTOMERS_SQL = """
select case when trim(cid, ' ') like 'NAS%' then substr(trim(cid, ' '), 4) else trim(cid, ' ') end as customer_number,
  case when bdate <= date '2026-04-01' then bdate end as birth_date,
  case when upper(trim(gen, ' ')) in ('F', 'FEMALE') then 'Female' when upper(trim(gen, ' ')) in ('M', 'MALE') then 'Male' else 'n/a' end as gender
from erp_customers
"""

SILVER_ERP_LOCATIONS_SQL = """
select replace(trim(cid, ' '), '-', '') as customer_number, case trim(cntry, ' ') when 'DE' then 'Germany' when 'US' then 'United States'
  when 'USA' then 'United States' when '' then 'n/a' else coalesce(trim(cntry, ' '), 'n/a') end as country
from erp_locations
"""
