import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ridgeline.llm import byte_bpe


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def plain_encoder(vocabulary):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    alphabet = ["a", "b", "the", "'ll", "'", " ", "  ", "\n", "\t", "\x00", "\x1c", " ", "　", "é", "ß", "中", "१", "7", "²", "😀", "\U00033450",
                "࢏", "<|endoftext|>", "<unk>", "▁", "é", "$", "_", "�"]
    return ["", " ", "'S 's", "x" * 9000, " " * 5000, "<unk>", "Ā"] + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)]


def test_ids_equal_the_vocabularys_own_encoder_and_decode_to_the_text(spark, vocabulary):
    texts = odd_texts() + [None]
    rows = [(i % 50, text, "kept") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").withColumn("content", F.lit(1))
    encoded = byte_bpe.encode_texts(docs, vocabulary)
    assert encoded.columns == ["doc_id", "content", "token_ids"]
    plain = plain_encoder(vocabulary)
    want = sorted((i, plain.encode_ordinary(text or "")) for i, text, _ in rows)
    assert sorted((r.doc_id, r.token_ids) for r in encoded.collect()) == want
    decoded = byte_bpe.decode_ids(encoded, vocabulary)
    assert sorted((r.doc_id, bytes(r.content)) for r in decoded.collect()) == sorted((i, (text or "").encode()) for i, text, _ in rows)


def test_long_texts_split_alike_in_parts(vocabulary, monkeypatch):
    text = "".join(odd_texts()) * 3
    whole = [t for part in byte_bpe.Splitter()(text) for t in part]
    monkeypatch.setattr(byte_bpe, "AT_ONCE", 100)
    plain_ascii = text.encode("ascii", "ignore").decode()
    parts = list(byte_bpe.Splitter()(plain_ascii))
    assert max(map(len, parts)) == 100 and "".join(t for part in parts for t in part) == plain_ascii
    encoder = byte_bpe.Encoder(byte_bpe.piece_model(vocabulary))
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 300)  # forgets between the two calls
    for tokens in (whole, [t for part in parts for t in part]):
        ids, ends = encoder(tokens)
        assert ids.tolist() == plain_encoder(vocabulary).encode_ordinary("".join(tokens)) and ends[-1] == len(ids)


def test_empty_table_and_null_lists(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(empty, vocabulary), vocabulary).collect() == []
    rows = byte_bpe.decode_ids(spark.createDataFrame([(1, None), (2, [])], "doc_id long, token_ids array<int>"), vocabulary).collect()
    assert {r.doc_id: bytes(r.content) for r in rows} == {1: b"", 2: b""}


def test_gaps_in_the_ranks_are_refused(tmp_path):
    (tmp_path / "gap").write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        byte_bpe.read_vocabulary(str(tmp_path / "gap"))
