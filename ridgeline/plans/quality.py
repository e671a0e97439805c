"""Data quality: rule checks with thresholds and a publishing gate, an
order-free table checksum for comparing copies, and a column profile.

Every check is a single aggregation pass (``count_if`` per rule) so cost does
not grow with the number of rules beyond one wide aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ridgeline.plans.medallion import silver_crm_sales
from ridgeline.session import pin_utc
from ridgeline.sources.tables import read_table

# rule name -> (predicate that passes, predicate that selects evaluated rows or None, threshold)
SALES_RULES = [
    ("order_date_present", "order_date is not null", None, 0.95),
    ("price_positive", "coalesce(price > 0, false)", None, 0.99),
    ("sales_consistent", "coalesce(cast(sales_amount as double) = cast(quantity as double) * price, false)", None, 0.95),
    ("ship_after_order", "ship_date >= order_date", "ship_date is not null and order_date is not null", 1.0),
    ("order_number_format", "coalesce(order_number rlike '^SO[0-9]+$', false)", None, 1.0),
]


def check_rules(df: DataFrame, rules=SALES_RULES) -> DataFrame:
    """One row per rule (evaluated, passed, rate, threshold) plus an ``overall`` row."""
    aggs = []
    for name, ok, scope, _ in rules:
        scope_expr = F.expr(scope) if scope else F.lit(True)
        aggs.append(F.count_if(scope_expr).alias(f"{name}__e"))
        aggs.append(F.count_if(scope_expr & F.expr(ok)).alias(f"{name}__p"))
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{n}', {n}__e, {n}__p, cast({t} as double)" for n, _, _, t in rules)
    long = wide.selectExpr(f"stack({len(rules)}, {parts}) as (rule_name, evaluated, passed_rows, threshold)")
    per_rule = long.select(
        "rule_name",
        F.col("evaluated").cast("bigint").alias("evaluated"),
        F.col("passed_rows").cast("bigint").alias("passed_rows"),
        F.when(F.col("evaluated") == 0, F.lit(1.0))
         .otherwise(F.col("passed_rows") / F.col("evaluated")).alias("pass_rate"),
        "threshold",
    ).withColumn("passed", F.col("pass_rate") >= F.col("threshold"))
    overall = per_rule.agg(F.bool_and("passed").alias("passed")).select(
        F.lit("overall").alias("rule_name"), F.lit(None).cast("bigint").alias("evaluated"),
        F.lit(None).cast("bigint").alias("passed_rows"), F.lit(None).cast("double").alias("pass_rate"),
        F.lit(None).cast("double").alias("threshold"), "passed")
    return per_rule.unionByName(overall)


def sales_quality_rules(silver_sales: DataFrame) -> DataFrame:
    return check_rules(silver_sales, SALES_RULES)


def assert_gate(results: DataFrame) -> None:
    """Block publishing: raise when the ``overall`` row did not pass."""
    row = results.filter("rule_name = 'overall'").select("passed").first()
    if row is None or not row.passed:
        failed = [r.rule_name for r in results.filter("not passed and rule_name <> 'overall'").collect()]
        raise RuntimeError(f"quality gate failed: {', '.join(failed) or 'overall'}")


# ---------------------------------------------------------------- checksum

def table_checksum(df: DataFrame, table_name: str) -> DataFrame:
    """Order-free checksum: sum of each row's MD5 first-15-hex-digit value mod 2^63-1.

    Each row's text joins its values with '|' (NULL as empty text).  The sum is
    a decimal(38,0) so it cannot overflow before the modulo.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    value = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(value), F.lit(0).cast("decimal(38,0)")).alias("_sum"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.pmod(F.col("_sum"), F.lit(9223372036854775807).cast("decimal(38,0)")).cast("bigint").alias("checksum"),
    )


# ---------------------------------------------------------------- profile

def profile_table(df: DataFrame) -> DataFrame:
    """Per column: nulls, distinct values, typed range, mean, lengths, top value, suggestions.

    The table is unpivoted once to (column, value) and counted per value - one
    shuffle whose map side pre-aggregates - and every statistic is derived from
    those value counts.
    """
    fields = [f for f in df.schema.fields]
    numeric = {f.name for f in fields if isinstance(f.dataType, NumericType)}
    text = {f.name for f in fields if isinstance(f.dataType, StringType)}
    entries = []
    for f in fields:
        num = F.col(f.name).cast("double") if f.name in numeric else F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f.name).cast("string").alias("sval"),
            num.alias("nval"),
        ))
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    counts = long.groupBy("column_name", "data_type", "sval", "nval").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(*text) if text else F.lit(False)
    is_num = F.col("column_name").isin(*numeric) if numeric else F.lit(False)
    present = F.col("sval").isNotNull()
    typed_key = F.struct(F.col("nval"), F.col("sval"))
    stats = counts.groupBy("column_name", "data_type").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count_if(present).alias("distinct_count"),
        F.min_by(F.when(present, F.col("sval")), F.when(present, typed_key)).alias("min_value"),
        F.max_by(F.when(present, F.col("sval")), F.when(present, typed_key)).alias("max_value"),
        (F.sum(F.col("nval") * F.col("n")) / F.sum(F.when(F.col("nval").isNotNull(), F.col("n")))).alias("_mean"),
        F.min(F.when(present, F.length("sval"))).alias("_minlen"),
        F.max(F.when(present, F.length("sval"))).alias("_maxlen"),
        # most frequent value; ties go to the smallest typed value
        F.min_by(F.when(present, F.struct("sval", "n")),
                 F.when(present, F.struct((-F.col("n")).alias("k"), F.col("nval"), F.col("sval")))).alias("_top"),
    )
    non_null = F.col("row_count") - F.col("null_count")
    return stats.select(
        "column_name", "data_type",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        "min_value", "max_value",
        F.when(is_num, F.col("_mean")).alias("mean"),
        F.when(is_text, F.col("_minlen")).cast("int").alias("min_length"),
        F.when(is_text, F.col("_maxlen")).cast("int").alias("max_length"),
        F.col("_top.sval").alias("top_value"),
        F.col("_top.n").cast("bigint").alias("top_count"),
        (non_null > F.col("row_count") * 0.9).alias("suggest_not_null"),
        (F.col("distinct_count") >= non_null * 0.9).alias("suggest_unique"),
    )


# ---------------------------------------------------------------- entry points

def run_sales_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return sales_quality_rules(silver_crm_sales(read_table(spark, base, "crm_sales")))


def run_table_checksum(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return table_checksum(read_table(spark, base, "crm_sales"), "crm_sales")


def run_profile_table(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return profile_table(read_table(spark, base, "crm_sales"))


# Reference SQL (DuckDB): the checksum of crm_sales.
TABLE_CHECKSUM_SQL = """
select 'crm_sales' as table_name, count(*) as row_count,
  cast(coalesce(sum(cast(cast(('0x' || substr(md5(concat_ws('|',
      coalesce(sls_ord_num, ''), coalesce(sls_prd_key, ''), coalesce(cast(sls_cust_id as varchar), ''),
      coalesce(cast(sls_order_dt as varchar), ''), coalesce(cast(sls_ship_dt as varchar), ''),
      coalesce(cast(sls_due_dt as varchar), ''), coalesce(cast(sls_sales as varchar), ''),
      coalesce(cast(sls_quantity as varchar), ''), coalesce(cast(sls_price as varchar), ''))), 1, 15))
      as ubigint) as hugeint)), 0) % 9223372036854775807 as bigint) as checksum
from crm_sales
"""
