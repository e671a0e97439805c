import json


from ridgeline.plans import documents as D
from tests.oracle import assert_same


def test_prompts_match_sql(spark, sf001):
    assert_same(D.run_assemble_conversation_prompts(spark, sf001), sf001, D.ASSEMBLE_CONVERSATION_PROMPTS_SQL)


def test_prompt_keeps_first_turns_in_order(spark):
    rows = [(1, t, "user" if t % 2 else None, f"t{t}") for t in range(60, 0, -1)] + [(2, 1, "assistant", "héllo\n")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in D.assemble_conversation_prompts(df).collect()}
    lines = got[1].prompt.split("\n")
    assert got[1].n_turns == 49 and lines[0] == D.PROMPT_HEADER
    assert lines[1] == "user: t1" and lines[2] == ": t2" and lines[-1] == "user: t49"
    assert got[2].prompt == D.PROMPT_HEADER + "\nassistant: héllo\n"


def test_sentiment_labels(spark):
    # made-up review texts for the test
    df = spark.createDataFrame([(1, "Great product, I love it"), (2, "terrible and broken"), (3, "it is a box"),
                                (4, "   "), (5, None)], "doc_id long, text string")
    got = {r.key: (r.sentiment, json.loads(r.value)["doc_id"]) for r in D.classify_sentiment(df).collect()}
    assert got == {"1": ("POSITIVE", 1), "2": ("NEGATIVE", 2), "3": ("NEUTRAL", 3), "4": ("Empty", 4),
                   "5": (None, 5)}
    caller = D.classify_sentiment(df, model=lambda texts: ["POSITIVE" for _ in texts]).collect()
    assert {r.key: r.sentiment for r in caller}["4"] == "Empty"


def test_embeddings_with_caller_model(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.embedding for r in D.embed_documents(df, model=lambda ts: [[len(t), 1.0] for t in ts]).collect()}
    assert got == {1: [3.0, 1.0], 2: None}
    default = D.embed_documents(df).collect()
    assert all(len(r.embedding) == D.EMBED_DIM for r in default)


def test_batch_inference_retries_and_rescoring(spark):
    docs = spark.createDataFrame([(i, "bad" if i == 3 else f"text {i}") for i in range(6)], "doc_id long, text string")

    def model(texts):
        if "bad" in texts:
            raise RuntimeError("service unavailable")
        return [{"n": len(t)} for t in texts]

    first = D.batch_infer(docs, model, batch_size=2, retries=1, backoff=0.0).cache()
    rows = {r.doc_id: r for r in first.collect()}
    assert len(rows) == 6
    assert rows[3].error.startswith("RuntimeError") and rows[3].attempts == 2 and rows[3].prediction is None
    failed = sorted(docs.filter(docs.doc_id.isin([i for i, r in rows.items() if r.error])).toPandas().text)
    assert len(failed) <= 2  # only the batch holding the failing text
    ok = [r for r in rows.values() if r.error is None]
    assert ok and all(json.loads(r.prediction) == {"n": 6} for r in ok)

    def fixed(texts):
        return [{"n": len(t), "rescored": True} for t in texts]

    second = {r.doc_id: r for r in D.batch_infer(docs, fixed, previous=first, batch_size=2).collect()}
    assert len(second) == 6 and all(r.error is None for r in second.values())
    rescored = sorted(t for i, t in docs.toPandas().itertuples(index=False)
                      if json.loads(second[i].prediction).get("rescored"))
    assert rescored == failed
