"""Turn a raw document table into a training corpus.

Each stage reads what the one before it wrote and returns the same columns;
the last one adds how often training should see each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.decontaminate import find_contamination
from ridgeline.llm.mixing import TARGETS, fit_domains, labelled_domains, mixing_rates
from ridgeline.llm.near_dedup import near_duplicates
from ridgeline.llm.private_data import replace_private_data, surrogate_key
from ridgeline.llm.selection import drop_documents, one_row_per_id
from ridgeline.llm.toxicity import drop_toxic, fit_toxicity
from ridgeline.session import materialize
from ridgeline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, base, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return one_row_per_id(drop_documents(docs, near_duplicates(docs, percent=80).filter("not kept")))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_documents(docs, find_contamination(docs, read_table(spark, base, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    changed = replace_private_data(docs, surrogate_key(spark), count=None)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def weigh_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with the rate at which to draw them; a rate of zero drops a document."""
    model = fit_domains(docs, labelled_domains(docs, read_table(spark, base, "labels")), list(TARGETS))
    return mixing_rates(docs, model, TARGETS, keep=docs.columns).filter("rate > 0").select(*docs.columns, "domain", "rate")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mixing", weigh_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``, each to the written result of the last."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name)
    return docs
