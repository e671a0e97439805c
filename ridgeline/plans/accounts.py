"""A current copy of the account table, kept from the account database's change log.

Changes arrive late, twice and out of order.  The stored state is the change
with the greatest ``change_id`` per account, deletes included, so applying any
batch again or in another order gives the same table and a late older change
cannot bring a deleted account back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import lake_root, pin_utc, scratch_path
from ridgeline.sources.tables import read_table
from ridgeline.sources.versioned import publish_version, read_current

ACCOUNT_FIELDS = ["email", "phone", "post_code", "marketing_consent", "key_disabled"]
LANDED_FILES = 8
FILES_PER_BATCH = 3


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The last change of every account in ``state`` and ``changes``."""
    columns = ["change_id", "operation", *ACCOUNT_FIELDS]
    rows = changes.select("account_id", *columns)
    if state is not None:
        rows = state.select("account_id", *columns).unionByName(rows)
    last = rows.groupBy("account_id").agg(F.max(F.struct(*columns)).alias("c"))
    return last.select("account_id", "c.*")


def current_accounts(state: DataFrame) -> DataFrame:
    """Accounts whose last change is not a delete."""
    return (state.filter(~F.col("operation").eqNullSafe("delete"))
            .select("account_id", *ACCOUNT_FIELDS, F.col("change_id").alias("last_change_id")))


def apply_changes(spark: SparkSession, inbox: str, table_dir: str, checkpoint_dir: str,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Apply all change files in ``inbox`` that the checkpoint does not know yet; return the accounts."""
    schema = spark.read.parquet(inbox).schema
    changes = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)

    def apply(batch: DataFrame, batch_id: int) -> None:
        publish_version(merge_changes(read_current(spark, table_dir), batch), table_dir)

    query = (changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_accounts(read_current(spark, table_dir))


def run_apply_account_changes(spark: SparkSession, base: str) -> DataFrame:
    """Land the log in several files, as deliveries would, and apply them batch by batch."""
    inbox = scratch_path(pin_utc(spark), "account-changes")
    read_table(spark, base, "account_changes").repartition(LANDED_FILES).write.parquet(inbox)
    table_dir = os.path.join(lake_root(spark), f"accounts-{uuid.uuid4().hex[:12]}")
    return apply_changes(spark, inbox, table_dir, scratch_path(spark, "account-stream"))


APPLY_ACCOUNT_CHANGES_SQL = """
select account_id, email, phone, post_code, marketing_consent, key_disabled, change_id as last_change_id
from (select distinct * from account_changes)
qualify row_number() over (partition by account_id order by change_id desc) = 1 and operation <> 'delete'
"""
