"""Exact token counts of documents without tokenizing every word again.

A text is cut into pre-tokens, between which the tokenizer never joins
pieces. Each task counts the pieces of a distinct pre-token once, joins
these counts to the pre-tokens of its documents, and adds them up. No token
ids are kept, and no text leaves its task.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.arrow_words import slices
from aerolake.sources.tables import read_table

KEPT_COUNTS = 500_000      # distinct pre-tokens that a task remembers before it starts anew
KEPT_LENGTH = 64           # longer pre-tokens are counted and forgotten
CONTEXT_TOKENS = 4096
PIECE_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"     # stands for a space inside the vocabulary
_PRE_TOKEN = re.compile(r"[\t\n]| *[^ \t\n]+| +")
_WHOLE = re.compile(r"(?s).+")


class PieceCounter:
    """Counts the pieces of texts for one sentencepiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self._encode = SentencePieceProcessor(model_proto=model).encode
        self._cut = _PRE_TOKEN if self._separable(model) else _WHOLE
        self._lead = len(self._encode("\n"))
        self._known: dict[str, int] = {}

    @staticmethod
    def _separable(model: bytes) -> bool:
        """Whether no piece spans two pre-tokens and the text reaches the model as it is."""
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        crossing = re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}|.[\t\n]|[\t\n].")
        return (proto.trainer_spec.model_type == proto.trainer_spec.BPE and not spec.precompiled_charsmap
                and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
                and not any(piece.type == piece.USER_DEFINED or crossing.search(piece.piece) for piece in proto.pieces))

    def counts(self, texts: list[str]) -> list[int]:
        if self._cut is _WHOLE:
            return [len(ids) for ids in self._encode(texts, num_threads=1)]
        # The model puts a space before each text, and its space mark in a text counts as a space.
        parts = [Counter(self._cut.findall(" " + text.replace(_SPACE_MARK, " "))) if text else {} for text in texts]
        if len(self._known) > KEPT_COUNTS:
            self._known.clear()
        fresh = list(set().union(*parts).difference(self._known))
        # A leading line break keeps the model from adding its own space to the pre-token.
        own = dict(zip(fresh, (len(ids) - self._lead for ids in
                               self._encode(["\n" + part for part in fresh], num_threads=1))))
        self._known.update(own)
        found = [sum(self._known[word] * times for word, times in part.items()) for part in parts]
        for part in own:
            if len(part) > KEPT_LENGTH:
                del self._known[part]
        return found


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text",
                      carry: list[str] | None = None) -> DataFrame:
    """``carry`` columns (all by default) of every row with ``n_bytes`` and ``n_tokens`` of its text.

    ``model_path`` names a sentencepiece model that the Spark driver can
    read; it is sent along with the tasks. Null and empty texts have no
    tokens. Begin and end tokens aren't counted. Input columns that bear one
    of the new names are replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    wanted = [c for c in (docs.columns if carry is None else carry) if c not in ("n_bytes", "n_tokens")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in slices(batches, text):
            texts = pc.fill_null(batch.column(text), "")
            counts = counter.counts(texts.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in wanted), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(counts, pa.int64())], names=[*wanted, "n_bytes", "n_tokens"])

    schema = docs.select(*wanted).schema.add("n_bytes", "long").add("n_tokens", "long")
    return docs.select(*dict.fromkeys([*wanted, text])).mapInArrow(rows, schema)


def document_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return (with_token_counts(docs, path, carry=["doc_id"])
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))
