"""Token ids of texts under a byte-level BPE vocabulary, and the bytes that ids stand for.

The vocabulary file lists tokens with their ranks.  It is turned into a
sentencepiece BPE model without training: each byte becomes one character,
each token one piece, and a piece scores the higher the lower its rank, so the
model merges in rank order and its piece ids are the ranks.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from base64 import b64decode
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ridgeline.sources.tables import read_table

_split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^\s{letters}{digits}]+|\s+(?!\S)|\s+"""
SPLIT = _split.replace("{letters}", r"\p{L}").replace("{digits}", r"\p{N}")
ASCII_SPLIT = _split.replace("{letters}", "A-Za-z").replace("{digits}", "0-9")
AT_ONCE = 1 << 19
REMEMBERED = 1 << 18
FIRST_PIECE_CHARACTER = 0x100
_characters = {byte: FIRST_PIECE_CHARACTER + byte for byte in range(256)}


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token, blank, rank) in rank order; ranks must be 0, 1, 2 ..."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranked) - 1}")
    return [token for _, token in ranked]


def _mapped(token: str | bytes) -> str:
    """``token`` with one character per byte."""
    if isinstance(token, str) and not token.isascii():
        token = token.encode()
    return (token if isinstance(token, str) else token.decode("latin-1")).translate(_characters)


def piece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``vocabulary``."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=_mapped(token), score=-rank)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    normalizer = model.normalizer_spec
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


@cache
def _unassigned() -> tuple[re.Pattern, re.Pattern]:
    """Characters that Python's Unicode tables do not know, below and from U+10000."""
    runs: list[list[int]] = []
    for c in (c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"):
        if runs and runs[-1][1] == c - 1 and c != 0x10000:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    low, high = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs if (a < 0x10000) == is_low) for is_low in (True, False))
    return re.compile(f"[{low}]"), re.compile(f"[{high}]")


class Splitter:
    """Pre-tokens of a text: the matches of ``SPLIT``, in lists of bounded length.

    Libraries disagree on the class of characters that are new to Unicode, so
    texts that hold any go to the slower library, which classes them like the
    vocabulary's own encoder.
    """

    def __init__(self) -> None:
        self.ascii, self.pattern = re.compile(ASCII_SPLIT, re.ASCII), regex.compile(SPLIT)
        self.newest = Split(Regex(SPLIT), "isolated")
        self.low, self.high = _unassigned()
        self.beyond = re.compile("[\U00010000-\U0010ffff]")

    def __call__(self, text: str) -> Iterator[list[str]]:
        pattern = self.ascii if text.isascii() else self.pattern
        if pattern is self.pattern and (self.low.search(text) or self.beyond.search(text) and self.high.search(text)):
            yield [part for part, _ in self.newest.pre_tokenize_str(text)]
        elif len(text) <= AT_ONCE:
            yield pattern.findall(text)
        else:
            matches = (match.group() for match in pattern.finditer(text))
            while part := list(islice(matches, AT_ONCE)):
                yield part


class Encoder:
    """Ids of pre-tokens; those met before are looked up."""

    def __init__(self, model: bytes) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids up to the end of each token, after a leading 0."""
        fresh = list(set(tokens).difference(self.rows))
        if len(self.rows) + len(fresh) > REMEMBERED:
            self.forget()
            fresh = list(set(tokens))
        ids = self.pieces.encode([_mapped(t) for t in fresh], num_threads=1)
        self.rows.update(zip(fresh, range(len(self.rows), len(self.rows) + len(fresh))))
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        added = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.fromiter(chain.from_iterable(ids), np.int32)))
        self.ids = pa.concat_arrays([self.ids, added])
        found = self.ids.take(pa.array(np.fromiter(map(self.rows.__getitem__, tokens), np.int32, len(tokens))))
        return found.flatten().to_numpy(), np.append(0, np.cumsum(found.value_lengths()))


def encode_texts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``docs`` with ``token_ids array<int>`` in place of ``text``; every other column stays.

    Ids are those of whole texts, each pre-token encoded on its own, without
    special tokens: text that looks like one is ordinary text.  NULL and empty
    texts have no ids.  Repeated rows are encoded alike, an empty table gives
    an empty result, and an earlier column ``token_ids`` is replaced.
    """
    model = piece_model(vocabulary)
    kept = [c for c in docs.columns if c not in ("text", "token_ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, encoder = Splitter(), Encoder(model)
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                sizes, ids = np.zeros(part.num_rows + 1, np.int64), []
                waiting: list[str] = []
                ends: list[tuple[int, int]] = []

                def flush() -> None:
                    if waiting:
                        found, upto = encoder(waiting)
                        ids.append(found)
                        for (row, end), (_, start) in zip(ends, [(0, 0), *ends]):
                            sizes[row + 1] += upto[end] - upto[start]
                    waiting.clear()
                    ends.clear()

                for row, text in enumerate(part.column(0).to_pylist()):
                    for tokens in split(text or ""):
                        waiting += tokens
                        ends.append((row, len(waiting)))
                        if len(waiting) >= AT_ONCE:
                            flush()
                flush()
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], lists], [*kept, "token_ids"])

    rows = docs.select("text", *kept)
    return rows.mapInArrow(encode, StructType([*rows.drop("text").schema, StructField("token_ids", ArrayType(IntegerType()))]))


def decode_ids(tokens: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``tokens`` with ``content binary`` in place of ``token_ids``: the bytes that the ids stand for.

    A NULL list gives no bytes; an id outside the vocabulary is an error.
    """
    kept = [c for c in tokens.columns if c not in ("token_ids", "content")]
    model = piece_model(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        content = pa.array([bytes(ord(c) - FIRST_PIECE_CHARACTER for c in pieces.id_to_piece(i)) for i in range(len(vocabulary))], pa.binary())
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                ids = part.column(0)
                ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)))
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), content.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pc.binary_join(tokens, b"")], [*kept, "content"])

    rows = tokens.select("token_ids", *kept)
    return rows.mapInArrow(decode, StructType([*rows.drop("token_ids").schema, StructField("content", BinaryType())]))


def run_byte_tokens(spark: SparkSession, base: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them.

    ``vocabulary_path`` defaults to the 50k vocabulary in the folder that
    ``TOKENIZER_DIR`` names; only the calling process reads it.
    """
    vocabulary = read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    ids = F.col("token_ids")
    encoded = encode_texts(docs, vocabulary).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"), ids)
    return decode_ids(encoded, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("content", 256).alias("decoded_sha256"))
