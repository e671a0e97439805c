import os
import re
from collections import defaultdict
from itertools import permutations

from ridgeline.llm.filter_audit import run_filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(docs, labels):
    """Run every order of the filters over all documents, one at a time."""
    marks = defaultdict(set)
    for doc_id, quality, toxic in labels:
        marks[doc_id] |= {m for m, v in (("good", quality), ("toxic", toxic)) if v == 1}
    least = {}
    for doc_id, text, _ in docs:
        least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    parts = defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": least[text] < doc_id}
        parts[source or ""].append(({f for f, v in fails.items() if v}, marks[doc_id]))
    out, credit = [], defaultdict(int)
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, own in enumerate(order, 1):
                removed = [r for r in left if own in r[0]]
                left = [r for r in left if own not in r[0]]
                fail = [r for r in rows if own in r[0]]
                credit[part, own] += len(removed)
                out.append([part, "".join(order), step, len(left), len(removed), len(fail) - len(removed), sum(r[0] == {own} for r in rows),
                            sum("good" in r[1] for r in removed), sum("toxic" in r[1] for r in removed), own])
    return sorted((*r[:-1], credit[r[0], r[-1]]) for r in out)


def audit(spark, folder, docs, labels, files=1):
    """Write the tables to ``folder``, later files holding smaller ids, and audit them."""
    schema = "doc_id long, text string, source string, n long, bucket string, failed string"
    rows = [(*r, 3, "x", "y") for r in sorted(docs, key=lambda r: -r[0])]
    step = -(-len(rows) // files) or 1
    for i in range(files):
        spark.createDataFrame(rows[i * step:(i + 1) * step], schema).coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return sorted(tuple(r) for r in run_filter_audit(spark, str(folder)).collect())


def test_copies_whose_least_id_arrives_last(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(200))
    texts = [long, long + " #", "a " * 250, "SHOUT " * 3, "", None, "x\x0by\x1cz", long.replace("word", "Word"), "Ä" * 50 + "AB"]
    docs = [(i, texts[i * 7 % len(texts)], ["a", "b", None, ""][i % 4]) for i in range(120)]
    docs += [docs[5], docs[5], (1000, long, "only copies"), (1001, long, "only copies")]
    labels = [(i, i % 2 if i % 5 else None, int(i % 3 == 0)) for i in range(0, 110)] + [(4, 1, 1), (4, 0, 0)]
    assert audit(spark, tmp_path, docs, labels, files=7) == plain_audit(docs, labels)


def test_real_documents(spark, sf0001):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).select(*columns).collect()]
    got = sorted(tuple(r) for r in run_filter_audit(spark, sf0001).collect())
    assert got == plain_audit(read("documents", "doc_id", "text", "source"), read("labels", "doc_id", "quality", "toxic"))


def test_empty_table(spark, tmp_path):
    assert audit(spark, tmp_path, [], []) == []
