"""Training text from conversations in mixed layouts.

Data sets name the parts of a conversation differently.  The nested field paths
of a record, hashed, are its fingerprint; the fingerprint selects a declarative
mapping that says where the turns are.  The canonical turns are then written in
one template, with the places that a model shall learn to produce.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.session import ship_library


class Layout(NamedTuple):
    """Where a layout keeps its turns.

    ``turns`` is the field with the list of turns, and ``role`` and ``text``
    are fields of a turn.  Without a list, ``parts`` names the record's own
    fields that are turns, each with its role; null or missing optional parts
    are no turns.
    """

    paths: tuple[str, ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("turns[].role", "turns[].text", "turns[].turn"), turns="turns", role="role", text="text"),
    Layout(("messages[].content", "messages[].role"), turns="messages", role="role", text="content"),
    Layout(("conversations[].from", "conversations[].value"), turns="conversations", role="from", text="value"),
    Layout(("instruction", "output"), parts=(("instruction", "user"), ("output", "assistant"))),
    Layout(("input", "instruction", "output"), parts=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout(("instruction", "output", "system"), parts=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
    Layout(("completion", "prompt"), parts=(("prompt", "user"), ("completion", "assistant"))),
    Layout(("prompt", "response"), parts=(("prompt", "user"), ("response", "assistant"))),
    Layout(("prompt", "response", "system"), parts=(("system", "system"), ("prompt", "user"), ("response", "assistant"))),
)
#: Other names of the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_PATHS = {path for layout in LAYOUTS for path in layout.paths}
_LISTS = {layout.turns for layout in LAYOUTS if layout.turns}


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves; a list adds ``[]``, and an empty list or object is a leaf itself."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


_BY_PRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def canonical_turns(record: dict) -> list[tuple[str, str]]:
    """Role and text of each turn.

    Paths that no layout has are left out of the fingerprint.  A null text or
    role is an empty one, and a null or empty list has no turns.  A record in an
    unknown layout, or with something else than text in a turn, is an error.
    """
    if not isinstance(record, dict):
        raise ValueError("the record is no object")
    paths = field_paths(record) & _PATHS
    if not paths and any(name in record and not record[name] for name in _LISTS):
        return []
    layout = _BY_PRINT.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no layout has the fields {sorted(field_paths(record))[:9]}")
    if layout.turns:
        turns = [(t.get(layout.role), t.get(layout.text)) for t in record[layout.turns]]
    else:
        turns = [(role, record[field]) for field, role in layout.parts if record[field] is not None]
    if not all(part is None or isinstance(part, str) for turn in turns for part in turn):
        raise ValueError("a turn holds something else than text")
    return [(ROLES.get(role, role) or "", text or "") for role, text in turns]


_HEAD, _CLOSE = "### ", "</turn>\n"
_ESCAPES = {"\\": "\\\\", _HEAD: "\\h", "</turn>": "\\t"}
_PLAIN = {v[1]: k for k, v in _ESCAPES.items()}


def escaped(text: str) -> str:
    """The text without the template's control strings; ``unescaped`` gives it back."""
    for control, code in _ESCAPES.items():
        text = text.replace(control, code)
    return text


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def format_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans (start, length) under the loss mask."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{_HEAD}{json.dumps(escaped(role), ensure_ascii=False)}\n", escaped(text)
        if role == "assistant":
            spans.append((at + len(head), len(body)))
        out += [head, body, _CLOSE]
        at += len(head) + len(body) + len(_CLOSE)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were."""
    turns = []
    for part in formatted.split(_CLOSE)[:-1]:
        head, _, body = part.partition("\n")
        turns.append((unescaped(json.loads(head.removeprefix(_HEAD))), unescaped(body)))
    return turns


def gather_turns(rows: DataFrame) -> DataFrame:
    """Records (conv_id, record) from one row per turn, in order of ``turn``.

    Null turn numbers come first and equal ones are ordered by role and text;
    repeated rows stay repeated turns.  Rows with a null conv_id form one record.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    return rows.groupBy("conv_id").agg(turns).select(
        "conv_id", F.to_json(F.struct("turns"), {"ignoreNullFields": "false"}).alias("record"))


def format_conversations(records: DataFrame) -> DataFrame:
    """Format JSON records (conv_id, record) of any known layout.

    ``formatted`` is the text and ``loss_spans`` lists start and length, in code
    points, of the assistant texts in it.  A null record has no turns.  A record
    that can't be read has an ``error`` that says why, and no text.
    """
    ship_library(records.sparkSession)

    def formatted(record: str | None) -> tuple[str | None, list[tuple[int, int]], str | None]:
        try:
            return *format_turns(canonical_turns(json.loads(record)) if record else []), None
        except ValueError as error:
            return None, [], str(error)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [formatted(r) for r in batch.column(1).to_pylist()]
            spans = [[{"start": a, "length": n} for a, n in spans] for _, spans, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _, _ in found], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                 pa.array([error for _, _, error in found], pa.string())],
                names=["conv_id", "formatted", "loss_spans", "error"])

    return records.select(F.col("conv_id").cast("long"), "record").mapInArrow(
        run, "conv_id long, formatted string, loss_spans array<struct<start:long,length:long>>, error string")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of turns and of the text under the loss mask, read back from the output.

    Records with an error count as ones without turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = text or ""
                turns = read_turns(text)
                loss = "".join(unescaped(text[s["start"]:s["start"] + s["length"]]) for s in spans)
                whole = "".join(f"{role}\n{body}\n" for role, body in turns)
                out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                            hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = list(zip(*out)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
