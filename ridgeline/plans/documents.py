"""Model-driven jobs over text tables: prompt assembly for conversation
summaries, streaming sentiment, document embeddings and batch inference.

The caller brings the model.  A model is a plain Python callable over a
list of texts that returns one result per text; the jobs run it inside
Arrow-batched pandas tasks (``mapInPandas``/``pandas_udf``), so rows travel
to Python in columnar batches and each call sees a whole batch.  For runs
without a caller model, the defaults are JVM-side: a word-list sentiment
classifier and a feature-hashing text embedding.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.topk import first_rows_per_key
from ridgeline.session import checkpoint_root, lake_root
from ridgeline.sources.paths import is_file
from ridgeline.sources.tables import read_table, table_path

PROMPT_HEADER = "Summarize this conversation."
MAX_TURNS = 49
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


# ---------------------------------------------------------------- prompts

def assemble_conversation_prompts(conversations: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """One prompt per conversation from its first ``max_turns`` rows by (turn, role, text)."""
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    kept = first_rows_per_key(conversations.select("conv_id", "turn", "role", "text"), "conv_id", order, max_turns)
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(": "), F.coalesce("text", F.lit("")))
    per = kept.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("rows"))
    lines = F.transform("rows", lambda r: r["line"])
    return per.select("conv_id", F.size("rows").cast("int").alias("n_turns"),
                      F.concat(F.lit(PROMPT_HEADER + "\n"), F.array_join(lines, "\n")).alias("prompt"))


# ---------------------------------------------------------------- sentiment

# Word lists of the default sentiment classifier.
POSITIVE_WORDS = ["good", "great", "excellent", "love", "loved", "happy", "wonderful", "best", "amazing",
                  "fantastic", "nice", "perfect", "recommend", "enjoyed", "pleased", "awesome"]
NEGATIVE_WORDS = ["bad", "terrible", "awful", "hate", "hated", "worst", "poor", "horrible", "disappointed",
                  "broken", "refund", "angry", "useless", "slow", "sad", "boring"]


def lexicon_sentiment(text: Column) -> Column:
    """POSITIVE, NEGATIVE or NEUTRAL by counts of list words; 'Empty' for blank text, NULL for NULL."""
    toks = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    pos = F.size(F.filter(toks, lambda t: t.isin(POSITIVE_WORDS)))
    neg = F.size(F.filter(toks, lambda t: t.isin(NEGATIVE_WORDS)))
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(F.trim(text) == "", F.lit("Empty"))
            .when(pos > neg, F.lit("POSITIVE")).when(neg > pos, F.lit("NEGATIVE")).otherwise(F.lit("NEUTRAL")))


def model_udf(model: Callable[[list], Sequence], return_type="string"):
    """Wrap a caller's batch model as an Arrow-batched pandas UDF."""
    @F.pandas_udf(return_type)
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model(texts.tolist())), index=texts.index)
    return apply


def classify_sentiment(texts: DataFrame, text_col: str = "text", key_col: str = "doc_id",
                       model: Callable | None = None) -> DataFrame:
    """``key`` and a JSON ``value`` with the row and its sentiment label, ready to publish."""
    t = F.col(text_col)
    label = lexicon_sentiment(t) if model is None else (
        F.when(t.isNull(), F.lit(None).cast("string")).when(F.trim(t) == "", F.lit("Empty"))
        .otherwise(model_udf(model)(t)))
    row = texts.withColumn("sentiment", label)
    return row.select(F.col(key_col).cast("string").alias("key"),
                      F.to_json(F.struct(*[F.col(c) for c in row.columns])).alias("value"),
                      F.col("sentiment"))


def start_sentiment_stream(spark: SparkSession, source_path: str, schema, sink_path: str, checkpoint_dir: str,
                           text_col: str = "text", key_col: str = "doc_id", model: Callable | None = None,
                           trigger: dict | None = None):
    """Stream landed text files through the classifier into a key/value sink (checkpointed)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 8)
    if is_file(spark, source_path):
        reader = reader.option("pathGlobFilter", os.path.basename(source_path))
        source_path = os.path.dirname(source_path)
    out = classify_sentiment(reader.parquet(source_path), text_col, key_col, model).select("key", "value")
    return (out.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start())


# ---------------------------------------------------------------- embeddings

EMBED_DIM = 256


def hashing_embedding(docs: DataFrame, text_col: str = "text", dim: int = EMBED_DIM) -> DataFrame:
    """Default embedding: L2-normalized hashed token counts (JVM-side Spark ML stages)."""
    toks = docs.withColumn("_toks", F.coalesce(F.regexp_extract_all(F.lower(F.col(text_col)),
                                                                    F.lit(TOKEN_PATTERN), 0), F.array()))
    tf = HashingTF(inputCol="_toks", outputCol="_tf", numFeatures=dim).transform(toks)
    normed = Normalizer(inputCol="_tf", outputCol="_norm", p=2.0).transform(tf)
    return normed.withColumn("embedding", vector_to_array("_norm", "float32")).drop("_toks", "_tf", "_norm")


def embed_documents(docs: DataFrame, model: Callable | None = None, text_col: str = "text") -> DataFrame:
    """Add ``embedding`` (array<float>) per document; NULL text gets a NULL embedding with a caller model."""
    if model is None:
        return hashing_embedding(docs, text_col)
    emb = model_udf(lambda texts: [None if t is None else [float(x) for x in v]
                                   for t, v in zip(texts, model([t or "" for t in texts]))], "array<float>")
    return docs.withColumn("embedding", emb(F.col(text_col)))


# ---------------------------------------------------------------- batch inference

def _infer_partition(model: Callable, key_col: str, text_col: str, batch_size: int, retries: int, backoff: float):
    def run(frames):
        for pdf in frames:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                texts = chunk[text_col].tolist()
                result, error = None, None
                for attempt in range(retries + 1):
                    try:
                        result = list(model(texts))
                        if len(result) != len(texts):
                            raise ValueError(f"model returned {len(result)} results for {len(texts)} texts")
                        error = None
                        break
                    except Exception as exc:  # the caller's model or service failed: retry, then record
                        error = f"{type(exc).__name__}: {exc}"
                        if attempt < retries:
                            time.sleep(backoff * (2 ** attempt))
                yield pd.DataFrame({
                    key_col: chunk[key_col].to_numpy(),
                    "prediction": [None] * len(texts) if error else [None if r is None else json.dumps(r)
                                                                     for r in result],
                    "error": [error] * len(texts),
                    "attempts": [attempt + 1] * len(texts),
                })
    return run


def batch_infer(docs: DataFrame, model: Callable, previous: DataFrame | None = None, key_col: str = "doc_id",
                text_col: str = "text", batch_size: int = 64, retries: int = 3, backoff: float = 0.5) -> DataFrame:
    """Score new or previously failed rows in batches; earlier successes are kept as they were.

    ``prediction`` is the model's result as JSON text, ``error`` the last
    failure after all retries (NULL on success).
    """
    todo = docs.select(key_col, text_col).dropDuplicates([key_col])
    kept = None
    if previous is not None:
        ok = previous.filter(F.col("error").isNull())
        todo = todo.join(ok.select(key_col), key_col, "left_anti")
        kept = ok.select(key_col, "prediction", "error", "attempts")
    schema = f"{key_col} {dict(docs.dtypes)[key_col]}, prediction string, error string, attempts int"
    scored = todo.mapInPandas(_infer_partition(model, key_col, text_col, batch_size, retries, backoff), schema)
    return scored if kept is None else kept.unionByName(scored)


# ---------------------------------------------------------------- runners

def run_assemble_conversation_prompts(spark, base):
    return assemble_conversation_prompts(read_table(spark, base, "conversations"))


def run_stream_sentiment(spark, base):
    docs = read_table(spark, base, "documents")
    run = os.urandom(6).hex()
    sink = os.path.join(lake_root(spark), f"sentiment-{run}")
    q = start_sentiment_stream(spark, table_path(base, "documents"), docs.schema, sink,
                               os.path.join(checkpoint_root(spark), f"sentiment-stream-{run}"))
    q.awaitTermination()
    return spark.read.parquet(sink)


def run_embed_documents(spark, base):
    return embed_documents(read_table(spark, base, "documents")).select("doc_id", "embedding")


def _sentiment_model(texts: list) -> list:
    """The word-list classifier as a plain batch model, for runs without a caller model."""
    out = []
    for t in texts:
        words = [w for w in "".join(ch.lower() if ch.isalnum() else " " for ch in (t or "")).split()]
        pos = sum(w in POSITIVE_WORDS for w in words)
        neg = sum(w in NEGATIVE_WORDS for w in words)
        out.append({"label": "POSITIVE" if pos > neg else "NEGATIVE" if neg > pos else "NEUTRAL"})
    return out


def run_batch_infer_documents(spark, base):
    return batch_infer(read_table(spark, base, "documents"), _sentiment_model)


ASSEMBLE_CONVERSATION_PROMPTS_SQL = """
with r as (
  select *, row_number() over (partition by conv_id order by turn nulls first, role nulls first, text nulls first)
    as rn
  from conversations)
select conv_id, cast(count(*) as integer) as n_turns,
  'Summarize this conversation.' || chr(10) || string_agg(coalesce(role, '') || ': ' || coalesce(text, ''), chr(10)
    order by turn nulls first, role nulls first, text nulls first) as prompt
from r where rn <= 49 group by conv_id
"""
