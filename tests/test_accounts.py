from ridgeline.plans import accounts
from tests.oracle import assert_same

CHANGE = ("change_id bigint, account_id string, operation string, email string, phone string, post_code string, "
          "marketing_consent boolean, key_disabled boolean")


def _change(change_id, account, operation, email=None):
    return (change_id, account, operation, email, None, None, None, None)


def test_account_table_matches_sql(spark, sf001):
    assert_same(accounts.run_apply_account_changes(spark, sf001), sf001, accounts.APPLY_ACCOUNT_CHANGES_SQL)


def test_late_and_repeated_changes_after_a_restart_alter_nothing(spark, tmp_path):
    inbox, table, checkpoint = (str(tmp_path / n) for n in ("inbox", "table", "checkpoint"))

    def deliver(*changes):
        spark.createDataFrame(changes, CHANGE).coalesce(1).write.mode("append").parquet(inbox)
        rows = accounts.apply_changes(spark, inbox, table, checkpoint).collect()
        return {r.account_id: (r.email, r.last_change_id) for r in rows}

    assert deliver(_change(1, "a", "insert", "old"), _change(5, "b", "delete")) == {"a": ("old", 1)}
    assert deliver(_change(4, "b", "update", "late"), _change(7, "a", "update", None)) == {"a": (None, 7)}
    assert deliver(_change(1, "a", "insert", "old"), _change(5, "b", "delete")) == {"a": (None, 7)}
    assert deliver(_change(9, "b", "insert", "again")) == {"a": (None, 7), "b": ("again", 9)}
