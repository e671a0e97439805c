"""User profiles from a message log: streaming upsert, point-in-time rebuild,
personal-data scanning, masking for employee access and crypto-shredding.

Ordering of messages is (timestamp, partition, offset); "last write wins"
is a ``max`` over a struct led by that key, so it is one grouped aggregation
that combines map-side and is idempotent - merging the same batch twice,
or merging batches in any order, gives the same table.
"""

from __future__ import annotations

import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ridgeline.operators.compare import table_diff
from ridgeline.session import checkpoint_root, lake_root, materialize
from ridgeline.sources.corrections import update_where
from ridgeline.sources.paths import is_file
from ridgeline.sources.tables import read_table, table_path
from ridgeline.sources.versioned import publish_version, read_current

PROFILE_FIELDS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
                  "registered_date", "phone", "picture"]
PROFILE_SCHEMA = StructType([StructField(f, StringType()) for f in PROFILE_FIELDS])
ORDER_KEY = ["_ts", "_partition", "_offset"]
SNAPSHOT_AS_OF = "2026-02-15T00:00:00Z"


# ---------------------------------------------------------------- parsing and last write wins

def parse_profiles(messages: DataFrame) -> DataFrame:
    """Profile fields of every message whose value is a JSON object with a non-empty id.

    Anything else (not JSON, an array, a scalar, no id) parses to a NULL id and
    is skipped.  Unknown fields are ignored and missing ones are NULL.
    """
    v = F.trim(F.col("value"))
    obj = F.when(v.startswith("{"), F.from_json(v, PROFILE_SCHEMA, {"mode": "PERMISSIVE"}))
    parsed = messages.select(F.col("timestamp").alias("_ts"), F.col("partition").alias("_partition"),
                             F.col("offset").alias("_offset"), obj.alias("p"))
    return (parsed.select(*ORDER_KEY, *[F.col(f"p.{f}").alias(f) for f in PROFILE_FIELDS])
            .filter(F.col("id").isNotNull() & (F.col("id") != "")))


def last_write_wins(rows: DataFrame) -> DataFrame:
    """One row per id: the fields of its greatest (timestamp, partition, offset)."""
    fields = [f for f in PROFILE_FIELDS if f != "id"]
    latest = rows.groupBy("id").agg(F.max(F.struct(*ORDER_KEY, *fields)).alias("r"))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in ORDER_KEY + fields])


def merge_profiles(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert parsed batch rows into the profile table (which keeps its order key)."""
    incoming = last_write_wins(batch)
    if target is None:
        return incoming
    return last_write_wins(target.unionByName(incoming))


def profile_table(table: DataFrame) -> DataFrame:
    return table.select(*PROFILE_FIELDS)


# ---------------------------------------------------------------- streaming upsert

MESSAGE_SCHEMA = StructType([
    StructField("key", StringType()), StructField("value", StringType()), StructField("topic", StringType()),
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])


def start_profile_upsert(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 8, trigger: dict | None = None):
    """Stream messages into the versioned profile table at ``table_dir``.

    Each micro-batch is merged with the current version and published as the
    next one.  The merge is idempotent, so a micro-batch replayed after a
    failure (between publish and commit) leaves the table unchanged, and the
    checkpoint makes a restarted query continue after its last batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, source_path):
        # a single landed file: watch its folder, admitting only that file name
        reader = reader.option("pathGlobFilter", os.path.basename(source_path))
        source_path = os.path.dirname(source_path)
    stream = reader.parquet(source_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = merge_profiles(read_current(spark, table_dir), parse_profiles(batch))
        publish_version(merged, table_dir)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_profile_stream(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process every available message and return the resulting profile table."""
    q = start_profile_upsert(spark, source_path, table_dir, checkpoint_dir)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_current(spark, table_dir)


def profile_snapshot_as_of(messages: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The profile table as it stood at ``as_of``, rebuilt from the log (the time filter reaches the scan)."""
    upto = messages.filter(F.col("timestamp") <= F.to_timestamp(F.lit(as_of)))
    t = last_write_wins(parse_profiles(upto))
    return t.select("id", "first_name", "last_name", "email", "phone", "address",
                    F.col("_ts").alias("last_change_at"))


# ---------------------------------------------------------------- personal-data scan

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IP_PATTERN = rf"(?<![0-9]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9])"
CARD_CANDIDATE = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _luhn_ok(candidate: Column) -> Column:
    """Luhn checksum over the digits of a candidate (separators removed)."""
    digits = F.reverse(F.regexp_replace(candidate, "[ -]", ""))
    idx = F.sequence(F.lit(0), F.length(digits) - 1)

    def step(acc, i):
        d = F.substring(digits, i + 1, 1).cast("int")
        dd = F.when(i % 2 == 1, F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)).otherwise(d)
        return acc + dd

    return F.aggregate(idx, F.lit(0), step) % 10 == 0


def pii_counts(value: Column) -> Column:
    """Array of (info_type, findings) for one text value."""
    cards = F.filter(F.regexp_extract_all(value, F.lit(CARD_CANDIDATE), 0), _luhn_ok)
    dates = F.filter(F.regexp_extract_all(value, F.lit(DATE_PATTERN), 0),
                     lambda m: F.try_to_timestamp(m, F.lit("yyyy-MM-dd")).isNotNull())
    return F.array(
        F.struct(F.lit("EMAIL_ADDRESS").alias("info_type"), F.regexp_count(value, F.lit(EMAIL_PATTERN)).alias("n")),
        F.struct(F.lit("IP_ADDRESS").alias("info_type"), F.regexp_count(value, F.lit(IP_PATTERN)).alias("n")),
        F.struct(F.lit("CREDIT_CARD_NUMBER").alias("info_type"), F.size(cards).alias("n")),
        F.struct(F.lit("DATE").alias("info_type"), F.size(dates).alias("n")))


def scan_pii(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Findings per (column, info type) over every text column of ``table``."""
    cols = columns or [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
    cells = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                             for c in cols])).alias("c")).select("c.*")
    hits = (cells.filter(F.col("value").isNotNull())
            .select("column_name", F.explode(pii_counts(F.col("value"))).alias("h"))
            .filter(F.col("h.n") > 0))
    return hits.groupBy("column_name", F.col("h.info_type").alias("info_type")).agg(
        F.count(F.lit(1)).alias("rows_with_findings"), F.sum(F.col("h.n").cast("bigint")).alias("findings"))


# ---------------------------------------------------------------- masking

MASK = "XXXXX"


def mask_profiles(table: DataFrame) -> DataFrame:
    email = F.col("email")
    parts = F.split(email, "@", -1)
    one_at = (F.size(parts) == 2) & (F.length(parts[0]) > 0) & (F.length(parts[1]) > 0)
    masked_email = F.when(email.isNull(), None).when(one_at, F.concat(F.lit(MASK + "@"), parts[1])).otherwise(MASK)
    addr = F.col("address")
    masked_addr = F.when(addr.isNotNull(), F.concat(F.lit(MASK), F.when(F.length(addr) <= 4, addr)
                                                   .otherwise(F.substring(addr, -4, 4))))
    return table.select(F.sha2(F.col("id"), 256).alias("id_hash"), "first_name", "last_name", "gender",
                        masked_addr.alias("address"), "post_code", masked_email.alias("email"), "username",
                        "registered_date", F.lit(None).cast("string").alias("phone"))


# ---------------------------------------------------------------- crypto-shredding

ENCRYPTED_FIELDS = ["first_name", "last_name", "address", "post_code", "email", "phone"]
KEY_ENABLED, KEY_DISABLED, KEY_DESTROYED = "ENABLED", "DISABLED", "DESTROYED"


def _random_keys(ids: pd.Series) -> pd.Series:
    """A 256-bit key per row from the operating system's secure generator."""
    return pd.Series([secrets.token_bytes(32) for _ in range(len(ids))], index=ids.index)


def create_user_keys(table: DataFrame, keystore_dir: str, buckets: int = 16) -> DataFrame:
    """One random AES-256 key per user id, written once and read back.

    Keys are random per evaluation, so they are persisted before use: every
    later step reads the same keys even if a task is retried.  The store is
    partitioned by a hash of the id, so a key changes by rewriting one bucket.
    """
    keys = table.select("id", F.pandas_udf(_random_keys, "binary").asNondeterministic()("id").alias("key"), F.lit(KEY_ENABLED).alias("state"),
                        F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket"))
    keys.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(keystore_dir)
    return read_user_keys(table.sparkSession, keystore_dir)


def read_user_keys(spark: SparkSession, keystore_dir: str) -> DataFrame:
    return spark.read.schema("id string, key binary, state string, bucket int").parquet(keystore_dir)


def set_key_state(keystore_dir: str, ids: DataFrame, state: str) -> DataFrame:
    """Disable or destroy the stored keys of ``ids``; the bytes of a destroyed key are in no file afterwards."""
    hit = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    rows = read_user_keys(ids.sparkSession, keystore_dir).join(hit, "id", "left")
    # a destroyed key has no bytes left to disable
    changes = {"state": F.when(F.col("state") == KEY_DESTROYED, KEY_DESTROYED).otherwise(state)}
    if state == KEY_DESTROYED:
        changes["key"] = F.lit(None).cast("binary")
    update_where(rows, keystore_dir, "bucket", F.col("_hit"), changes)
    return read_user_keys(ids.sparkSession, keystore_dir)


def encrypt_profiles(table: DataFrame, keys: DataFrame) -> DataFrame:
    """AES-GCM per field with the user's key, the user id as associated data, a random IV per value."""
    j = table.join(keys.select("id", "key"), "id")
    enc = {f: F.base64(F.aes_encrypt(F.col(f), F.col("key"), F.lit("GCM"), F.lit("DEFAULT"),
                                     F.lit(b"").cast("binary"), F.col("id").cast("binary"))).alias(f)
           for f in ENCRYPTED_FIELDS}
    return j.select("id", *[enc.get(c, F.col(c)) for c in table.columns if c != "id"])


def decrypt_profiles(encrypted: DataFrame, keys: DataFrame) -> DataFrame:
    """Plain fields for users whose key is enabled; NULL fields for disabled or destroyed keys."""
    j = encrypted.join(keys.select("id", "key", "state"), "id", "left")
    usable = F.col("state") == KEY_ENABLED
    dec = {f: F.when(usable, F.try_aes_decrypt(F.unbase64(F.col(f)), F.col("key"), F.lit("GCM"), F.lit("DEFAULT"),
                                               F.col("id").cast("binary")).cast("string")).alias(f)
           for f in ENCRYPTED_FIELDS}
    return j.select("id", F.coalesce(F.col("state"), F.lit(KEY_DESTROYED)).alias("key_state"),
                    *[dec.get(c, F.col(c)) for c in encrypted.columns if c != "id"])


# ---------------------------------------------------------------- runners

def _profile_table(spark: SparkSession, base: str) -> DataFrame:
    run = os.urandom(6).hex()
    table_dir = os.path.join(lake_root(spark), f"user_profiles-{run}")
    chk = os.path.join(checkpoint_root(spark), f"user_profiles-stream-{run}")
    return run_profile_stream(spark, table_path(base, "profile_messages"), table_dir, chk)


def run_user_profile_upsert(spark, base):
    return profile_table(_profile_table(spark, base))


def run_profile_snapshot_as_of(spark, base):
    return profile_snapshot_as_of(read_table(spark, base, "profile_messages"))


def run_profile_table_diff(spark, base):
    """What changed in the profile table since the snapshot."""
    return table_diff(run_profile_snapshot_as_of(spark, base), run_user_profile_upsert(spark, base),
                      ["id", "first_name", "last_name", "email", "phone", "address"])


def run_scan_pii_profiles(spark, base):
    return scan_pii(profile_table(_profile_table(spark, base)))


def run_mask_profiles(spark, base):
    return mask_profiles(profile_table(_profile_table(spark, base)))


def run_crypto_shred_profiles(spark, base):
    """Encrypt every profile, disable one in five keys and destroy another one in five, then decrypt.

    The keys to disable and destroy are picked by a hash of the id, standing
    in for the access and erasure requests a deployment would feed in.
    """
    table = profile_table(_profile_table(spark, base))
    keystore = os.path.join(lake_root(spark), f"keystore-{os.urandom(6).hex()}")
    encrypted = materialize(encrypt_profiles(table, create_user_keys(table, keystore)), "encrypted-profiles")
    bucket = F.abs(F.xxhash64("id")) % 5
    set_key_state(keystore, table.filter(bucket == 1), KEY_DISABLED)
    return decrypt_profiles(encrypted, set_key_state(keystore, table.filter(bucket == 2), KEY_DESTROYED))


PROFILE_TABLE_SQL = """
with parsed as (
  select timestamp, partition, "offset", json_extract_string(value, '$.id') as id,
    json_extract_string(value, '$.first_name') as first_name, json_extract_string(value, '$.last_name') as last_name,
    json_extract_string(value, '$.gender') as gender, json_extract_string(value, '$.address') as address,
    json_extract_string(value, '$.post_code') as post_code, json_extract_string(value, '$.email') as email,
    json_extract_string(value, '$.username') as username,
    json_extract_string(value, '$.registered_date') as registered_date,
    json_extract_string(value, '$.phone') as phone, json_extract_string(value, '$.picture') as picture
  from profile_messages where try(json_valid(value)) and json_type(value) = 'OBJECT'),
ranked as (
  select *, row_number() over (partition by id order by timestamp desc, partition desc, "offset" desc) as rn
  from parsed where id is not null and id <> '')
select id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
from ranked where rn = 1
"""

USER_PROFILE_UPSERT_SQL = PROFILE_TABLE_SQL

MASK_PROFILES_SQL = """
with t as (""" + PROFILE_TABLE_SQL + """)
select sha256(id) as id_hash, first_name, last_name, gender,
  case when address is null then null else 'XXXXX' || right(address, 4) end as address,
  post_code,
  case when email is null then null
       when len(string_split(email, '@')) = 2 and split_part(email, '@', 1) <> '' and split_part(email, '@', 2) <> ''
         then 'XXXXX@' || split_part(email, '@', 2) else 'XXXXX' end as email,
  username, registered_date, cast(null as varchar) as phone
from t
"""

PROFILE_SNAPSHOT_AS_OF_SQL = """
with parsed as (
  select timestamp, partition, "offset", json_extract_string(value, '$.id') as id,
    json_extract_string(value, '$.first_name') as first_name, json_extract_string(value, '$.last_name') as last_name,
    json_extract_string(value, '$.email') as email, json_extract_string(value, '$.phone') as phone,
    json_extract_string(value, '$.address') as address
  from profile_messages
  where try(json_valid(value)) and json_type(value) = 'OBJECT' and timestamp <= timestamptz '2026-02-15 00:00:00+00'),
ranked as (
  select *, row_number() over (partition by id order by timestamp desc, partition desc, "offset" desc) as rn
  from parsed where id is not null and id <> '')
select id, first_name, last_name, email, phone, address, timestamp as last_change_at from ranked where rn = 1
"""
