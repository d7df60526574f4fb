"""Chat formatting: heterogeneous chat layouts to canonical turns, and turns to one training text.

Layouts are declared below by the nested field paths they need and an expression
for their turns.  The paths are hashed; data whose own paths hash to a layout's
fingerprint is read by that layout's expression.  Tables are matched by their
schema, JSON records each by the fields they hold, so one column may mix layouts.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
LINE = "<|nl|>"


def _speaker(name: str) -> str:
    return f"CASE lower({name}) WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE {name} END"


def _turns(*parts: tuple[str, str]) -> str:
    turns = ", ".join(f"named_struct('role', '{role}', 'text', {text})" for role, text in parts)
    return f"array({turns})"


@dataclass(frozen=True)
class Layout:
    """``paths``: fields that must be there; ``turns``: SQL for array<struct<role, text>> over them."""

    name: str
    paths: tuple[str, ...]
    turns: str

    @property
    def fingerprint(self) -> str:
        return fingerprint(self.paths)


def fingerprint(paths) -> str:
    """Hash of a set of nested field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


# Tried in this order; fields beyond a layout's own are ignored.
LAYOUTS = (
    Layout("messages", ("messages[].role", "messages[].content"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("speakers", ("conversations[].from", "conversations[].value"),
           f"transform(conversations, m -> named_struct('role', {_speaker('m.from')}, 'text', m.value))"),
    Layout("instruction with input", ("instruction", "input", "output"),
           _turns(("user", "concat_ws('\\n\\n', instruction, nullif(input, ''))"), ("assistant", "output"))),
    Layout("instruction", ("instruction", "output"), _turns(("user", "instruction"), ("assistant", "output"))),
    Layout("prompt with system", ("system", "prompt", "response"),
           _turns(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("prompt", ("prompt", "response"), _turns(("user", "prompt"), ("assistant", "response"))),
    Layout("completion", ("prompt", "completion"), _turns(("user", "prompt"), ("assistant", "completion"))),
)
TURN_ROWS = fingerprint(("conv_id", "turn", "role", "text"))
RECORD = ("messages array<struct<role string, content string>>, conversations array<struct<from string, value string>>, "
          "instruction string, input string, output string, system string, prompt string, response string, completion string")


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """All leaf paths of a schema; ``[]`` marks the elements of an array."""
    if isinstance(schema, T.StructType):
        return {p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    return {prefix}


def canonical_turns(chats: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, turns array<struct<role, text>>.

    A table with a row per turn (conv_id, turn, role, text) is gathered in the
    order of ``turn``; nulls come first and ties are ordered by role and text.
    Rows without conv_id form one conversation.  Otherwise each row is a
    conversation in one of LAYOUTS, with conv_id null if there is no such column.
    Null roles and texts become empty.  Raises ValueError for an unknown layout.
    """
    paths = field_paths(chats.schema)
    if fingerprint(paths & {"conv_id", "turn", "role", "text"}) == TURN_ROWS:
        rows = chats.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
        return _clean(rows.select("conv_id", F.expr("transform(rows, r -> named_struct('role', r.role, 'text', r.text))").alias("turns")))
    for layout in LAYOUTS:
        if fingerprint(paths & set(layout.paths)) == layout.fingerprint:
            conv_id = F.col("conv_id") if "conv_id" in chats.columns else F.lit(None).cast("bigint")
            return _clean(chats.select(conv_id.alias("conv_id"), F.expr(layout.turns).alias("turns")))
    raise ValueError(f"no layout for the fields {sorted(paths)}")


def canonical_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Like canonical_turns for JSON text in ``column``, each record in a layout of its own.

    Adds ``layout``, the name of the one chosen.  A record that is null, malformed or of no
    known layout has no turns and a null layout.
    """
    conv_id = F.col("conv_id") if "conv_id" in records.columns else F.lit(None).cast("bigint")
    parsed = records.select(conv_id.alias("conv_id"), F.from_json(F.col(column), RECORD).alias("r")).select("conv_id", "r.*")
    turns, name = F.lit(None), F.lit(None)
    for layout in reversed(LAYOUTS):
        held = F.array(*[F.when(_holds(path), F.lit(path)) for path in sorted(layout.paths)])
        same = F.sha2(F.array_join(held, "\n"), 256) == layout.fingerprint
        turns = F.when(same, F.expr(layout.turns)).otherwise(turns)
        name = F.when(same, F.lit(layout.name)).otherwise(name)
    parsed = parsed.select("conv_id", turns.alias("turns"), name.alias("layout"))
    return _clean(parsed.withColumn("turns", F.coalesce("turns", F.expr("CAST(array() AS array<struct<role string, text string>>)"))))


def _holds(path: str) -> Column:
    """Whether a record has the field; one within a list must be there in some element, unless the list is empty."""
    name, _, field = path.partition("[].")
    held = F.col(name).isNotNull()
    return held & ((F.size(name) == 0) | F.exists(name, lambda x: x[field].isNotNull())) if field else held


def _clean(chats: DataFrame) -> DataFrame:
    return chats.withColumn("turns", F.expr(
        "transform(turns, t -> named_struct('role', coalesce(t.role, ''), 'text', coalesce(t.text, '')))"))


# A backslash more between "<" and "|" keeps control strings apart from text; taking it out restores the text.
def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _restored(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Adds the training text of canonical turns as ``segments`` array<struct<text, train>>.

    Joined, the segments are the formatted text; ``train`` is the loss mask, true
    for the texts of ``trained_role``.  Control strings inside texts and roles are escaped.
    """
    def pieces(turn: Column) -> Column:
        role = F.replace(_escaped(turn["role"]), F.lit("\n"), F.lit(LINE))
        part = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
        return F.array(part(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
                       part(_escaped(turn["text"]), turn["role"] == trained_role), part(F.lit(END), F.lit(False)))
    return chats.withColumn("segments", F.flatten(F.transform("turns", pieces)))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["train"]), lambda s: _restored(s["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The canonical turns that a formatted text was made from."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(_restored(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), _restored(text).alias("text"))
    pieces = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read, to audit a formatted corpus.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars and
    loss_sha256 (text under the loss mask), formatted_chars.
    """
    formatted = format_chats(canonical_turns(chats)).select(
        "conv_id", formatted_text().alias("formatted"), trained_text().alias("trained"))
    read = formatted.withColumn("turns", parsed_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
