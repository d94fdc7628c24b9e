r"""Chat messages with typed parts, formatted as training text.

A turn is written as ``<turn role>``, a line break, its parts, ``</turn>`` and a
line break. Inside texts and roles the characters ``\``, ``<`` and ``>`` get a
backslash, so a text can hold any control string and is still read back exactly.
Parts other than text become one placeholder each (``<image>``, ``<audio>``,
``<document>``); the attachment behind a placeholder is recorded in the same
order, with the number of tokens it will take when it is expanded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = ("formatted string, loss_spans array<struct<start: int, end: int>>, "
             "attachments array<struct<kind: string, ref: string, tokens: long>>, attachment_tokens long")

_CONTROL = re.compile(r"[\\<>]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn ((?:[^\\<>]++|\\.)*+)>\n((?:[^\\<>]++|\\.|<\w++>)*+)</turn>\n", re.S)
_PLACEHOLDER = re.compile(r"((?:[^\\<>]++|\\.)*+)(<\w++>)?", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Flattens the typed parts of one turn into text with placeholders."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 750
    written: list[str] = field(default_factory=list)
    length: int = 0
    text_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part.get('kind')}", self.visit_text)(part)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit_text(self, part: dict) -> None:
        start = self.length
        self.write(escape(part.get("text") or ""))
        self.text_spans.append((start, self.length))

    def attach(self, part: dict, tokens: int) -> None:
        self.write(f"<{part['kind']}>")
        self.attachments.append({"kind": part["kind"], "ref": part.get("ref"), "tokens": tokens})

    def visit_image(self, part: dict) -> None:
        across, down = (-(-max(part.get(side) or 0, 1) // self.patch_pixels) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, max(1, round((part.get("seconds") or 0) * self.tokens_per_second)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, max(1, part.get("pages") or 0) * self.tokens_per_page)


def format_turn(role: str | None, parts: list[dict] | None, trained_roles: tuple[str, ...] = ("assistant",)) -> dict:
    """One turn as text, the spans of it that count for the loss, and its attachments."""
    visitor = PartVisitor()
    visitor.write(f"<turn {escape(role or '')}>\n")
    for part in parts or []:
        visitor.visit(part or {})
    visitor.write("</turn>\n")
    return {
        "formatted": "".join(visitor.written),
        "loss_spans": [{"start": a, "end": b} for a, b in visitor.text_spans] if role in trained_roles else [],
        "attachments": visitor.attachments,
        "attachment_tokens": sum(a["tokens"] for a in visitor.attachments),
    }


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, text without placeholders) of a formatted turn."""
    role, body = _TURN.fullmatch(formatted).groups()
    return unescape(role), "".join(unescape(m[1]) for m in _PLACEHOLDER.finditer(body))


def text_messages(turns: DataFrame) -> DataFrame:
    """Plain turns (``conv_id``, ``turn``, ``role``, ``text``) as messages with one text part."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"),
                                                              ("seconds", "double"), ("pages", "int"))])
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_chats(messages: DataFrame) -> DataFrame:
    """Format every message (``conv_id``, ``turn``, ``role``, ``parts`` as an array of ``PART``).

    Returns one row per message with ``conv_id``, ``turn``, ``role``, the text
    ``formatted``, ``loss_spans`` (code points of it that a model is trained on),
    ``attachments`` and ``attachment_tokens``. A conversation is the
    concatenation of its turns in order. Null roles, parts and texts count as
    empty; parts of an unknown kind are read as text; repeated rows stay.
    """
    keys = ["conv_id", "turn", "role"]
    added = _parse_datatype_string(FORMATTED)
    schema = StructType([*(StructField(f.name, f.dataType) for f in messages.select(*keys).schema), *added])

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            turns = [format_turn(role, parts) for role, parts in zip(rows["role"].to_pylist(), rows["parts"].to_pylist())]
            columns = [[t[f.name] for t in turns] for f in added]
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            files = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
            kinds = (pa.string(), spans, files, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(rows[k] for k in keys), *(pa.array(c, k) for c, k in zip(columns, kinds))], [*keys, *added.names])

    return messages.select(*keys, "parts").mapInArrow(form, schema)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and fingerprint every conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text and
    line break of each turn), ``loss_chars``, ``loss_sha256`` (all text a model is
    trained on) and ``formatted_chars``. Turns are streamed in order, so a
    conversation of any length needs little memory. Turns with the same number
    are ordered by role and text.
    """
    ordered = (formatted.select("conv_id", "turn", "role", "formatted", "loss_spans").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "formatted"))
    schema = StructType([StructField("conv_id", formatted.schema["conv_id"].dataType), *_parse_datatype_string(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def close() -> None:
            if current:
                conv_id, turns, said, chars, learned, size = current
                done.append((conv_id, turns, said.hexdigest(), chars, learned.hexdigest(), size))

        def batch() -> pa.RecordBatch:
            kinds = (id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], schema.names)

        for rows in batches:
            id_type, done = rows["conv_id"].type, []
            for conv_id, text, spans in zip(*(rows[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                if not current or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(text)
            if done:
                yield batch()
        done = []
        close()
        if done:
            yield batch()

    return ordered.mapInArrow(digest, schema)
