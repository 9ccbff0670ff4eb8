"""Conversations as training text: marked turns, a loss mask, and nothing in a text that reads as a mark.

A turn is written as ``<|role|>``, a line break, the text, ``<|end|>`` and a
line break. Marks and the usual control strings inside a text get a
backslash after their first character, which reading back removes.

Turns are assembled by columns: numpy computes the length of every segment
and where it goes, and copies headers and contents into one buffer per
batch, which becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.arrow_words import slices, text_bytes

LEARNED_ROLE = "assistant"     # whose texts are under the loss mask
# Control strings without their first character: marks of this template, sentence ends, instruction marks.
_CONTROL = r"\||/?s>|/?INST\]"
_ROLE_ESCAPES = {"%": "%25", "|": "%7C", "\n": "%0A"}
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_CONTROL}))")

FORMATTED = "part long, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*)({_CONTROL})", r"\1\\\2\3")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted text."""
    found = []
    for role, text in _TURN.findall(formatted):
        for plain, code in reversed(_ROLE_ESCAPES.items()):
            role = role.replace(code, plain)
        found.append((role, unescaped(text)))
    return found


def _scatter(segments: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave columns of byte strings: the bytes of all rows, and where each segment starts (rows x columns).

    A column is its bytes and the offsets of its rows.
    """
    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    buffer = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for column, (data, offsets) in enumerate(segments):
        shift = np.repeat(starts[:, column] - offsets[:-1], lengths[:, column])
        buffer[shift + np.arange(len(data))] = data
    return buffer, starts


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Formatted text per run of turns, and the byte spans under its loss mask.

    ``firsts`` has the row at which each run starts. Null roles and texts
    are empty.
    """
    roles = pc.fill_null(roles, "")
    learned = np.flatnonzero(pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
    for plain, code in _ROLE_ESCAPES.items():
        roles = pc.replace_substring(roles, plain, code)
    headers = pc.binary_join_element_wise("<|", roles, "|>\n", "")
    footers = pa.array(["<|end|>\n"] * len(texts), pa.string())
    buffer, starts = _scatter([text_bytes(c) for c in (headers, escaped(pc.fill_null(texts, "")), footers)])
    offsets = np.append(starts[firsts, 0], len(buffer))
    formatted = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets.astype(np.int64)),
                                                 pa.py_buffer(buffer)).cast(pa.string())
    run = np.searchsorted(firsts, learned, "right") - 1
    bounds = pa.array(np.searchsorted(run, np.arange(len(firsts) + 1)), pa.int32())
    spans = [pa.ListArray.from_arrays(bounds, pa.array(starts[learned, side] - offsets[run], pa.int64()))
             for side in (1, 2)]
    return formatted, *spans


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Conversations as rows (conversation, part, n_turns, formatted, loss_starts, loss_ends).

    The loss spans are byte offsets into ``formatted``. Turns go by number,
    then role and text, so that ties and repeated rows have a fixed order. A
    conversation of several megabytes comes in parts, numbered from 0 and
    cut between turns, so no row and no task's memory grows with it. Turns
    without a conversation id form one conversation.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, -1
        for batch in slices(batches, text):
            ids = batch.column(0)
            keys = ids.to_pylist()
            firsts = np.array([i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]], np.int64)
            parts = np.zeros(len(firsts), np.int64)
            if part >= 0 and keys[0] == last:
                parts[0] = part + 1
            last, part = keys[-1], int(parts[-1])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(firsts)), pa.array(parts), pa.array(np.diff(np.append(firsts, len(keys)))),
                 *assemble(batch.column(1), batch.column(2), firsts)],
                names=[conversation, "part", "n_turns", "formatted", "loss_starts", "loss_ends"])

    ordered = (turns.select(conversation, role, text, turn).repartition(conversation)
               .sortWithinPartitions(conversation, turn, role, text).select(conversation, role, text))
    kind = turns.select(conversation).schema.fields[0].dataType.simpleString()
    return ordered.mapInArrow(rows, f"`{conversation}` {kind}, {FORMATTED}")


class _Digest:
    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, starts: list[int], ends: list[int]) -> None:
        self.formatted_chars += len(formatted)
        for role, text in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        data = formatted.encode()
        for start, end in zip(starts, ends):
            learned = unescaped(data[start:end].decode())
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self, key) -> dict:
        return {"conv_id": key, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.formatted_chars}


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with what reading its formatted text back gives: counts and SHA-256 digests."""
    formatted = format_conversations(turns)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, key = None, None
        for batch in batches:
            done = []
            for conv, part, _, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    if own is not None:
                        done.append(own.row(key))
                    own, key = _Digest(), conv
                own.add(text, starts, ends)
            if done:
                yield pa.RecordBatch.from_pylist(done, batch_schema(batch))
            last = batch
        if own is not None:
            yield pa.RecordBatch.from_pylist([own.row(key)], batch_schema(last))

    def batch_schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([("conv_id", batch.schema.field(0).type), ("n_turns", pa.int64()),
                          ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                          ("formatted_chars", pa.int64())])

    return formatted.mapInArrow(rows, schema)
