"""Repair of conversations whose turns were lost, repeated, emptied, cut or given to the wrong speaker.

A sound conversation is an optional system turn, then one or more pairs of a user's and an
assistant's turn, or nothing at all.  The cheapest edits that make one are found by weighted
CYK parsing.  In Chomsky normal form, the repair grammar knows eight kinds of segment, named
by their first and last role.  Each span of turns has a cell with the minimum (cost, audit) of
every kind, where the audit names the edits in order.  A cell is the best over all splits into
two shorter spans, closed under insertions on either side.  Spans are combined bottom-up by length.

As a cell holds every kind of segment, any one split of a long span gives its minimum.  So
all splits are tried within ``SPAN`` turns, and spans double in length from there: long
conversations take time in proportion to their length.

Turns stream through the tasks in order, and only one byte per turn of a conversation is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 8
RETAG, DELETE, CUT, INSERT = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
FOLLOWS = {"su", "ua", "au"}
KINDS = ["", "ss", "su", "sa", "uu", "ua", "au", "aa"]
RULES = [(x, y, x[:1] + y[1:] if x and y else x or y) for x in KINDS for y in KINDS if not x or not y or x[1] + y[0] in FOLLOWS]
INSERTED = {"uu": (INSERT, "I"), "aa": (INSERT, "I"), "ua": (2 * INSERT, "II"), "au": (2 * INSERT, "II")}
SOUND = ["", "ua", "sa"]
Cell = dict[str, tuple[int, str]]


def _combine(cell: Cell, left: Cell, right: Cell) -> bool:
    """Take into ``cell`` what the rules make of two neighbouring segments; whether that bettered it."""
    better = False
    for x, y, kind in RULES:
        if x in left and y in right:
            made = left[x][0] + right[y][0], left[x][1] + right[y][1]
            if kind not in cell or made < cell[kind]:
                cell[kind], better = made, True
    return better


def _closed(cell: Cell) -> Cell:
    """The cell with turns inserted before and after."""
    while _combine(cell, dict(cell), INSERTED) | _combine(cell, INSERTED, dict(cell)):
        pass
    return cell


def _turn(symbol: str) -> Cell:
    """Cell of one turn: its role's initial, a capital if its text is cut short, or ``x`` if it must go."""
    cell = {"": (DELETE, "D")}
    if symbol != "x":
        cut = CUT if symbol.isupper() else 0
        for role in "ua":
            cell[role * 2] = (cut + RETAG, "R")
        if symbol.lower() in "sua":
            cell[symbol.lower() * 2] = (cut, "K")
    return _closed(cell)


@lru_cache(1 << 16)
def _parse(symbols: str) -> Cell:
    """Cell of a few turns, by CYK over all their spans."""
    cells = {(i, i + 1): _turn(symbol) for i, symbol in enumerate(symbols)}
    for length in range(2, len(symbols) + 1):
        for i in range(len(symbols) - length + 1):
            cell: Cell = {}
            for split in range(i + 1, i + length):
                _combine(cell, cells[i, split], cells[split, i + length])
            cells[i, i + length] = _closed(cell)
    return cells[0, len(symbols)]


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equal costs, the audit that sorts first.

    ``symbols`` has one character per turn, see ``_turn``.  The audit says K for keep, R for another role,
    D for delete and I for an inserted empty turn.
    """
    if not symbols:
        return 0, ""
    cells = [_parse(symbols[i : i + SPAN]) for i in range(0, len(symbols), SPAN)]
    while len(cells) > 1:
        pairs = []
        for i in range(0, len(cells) - 1, 2):
            cell: Cell = {}
            _combine(cell, cells[i], cells[i + 1])
            pairs.append(_closed(cell))
        cells = pairs + cells[len(pairs) * 2 :]
    return min(cells[0][kind] for kind in SOUND if kind in cells[0])


def _ordered(turns: DataFrame) -> DataFrame:
    """Adds ``key``, which tells texts of a role apart; null roles and texts become empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(text.cast("binary"))).alias("key"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4096, characters: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``most`` rows, and no more once they hold so many characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == most or size > characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _diagnose(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Per conversation of ordered (conv_id, turn, role, initial, last, key): its faults and its cheapest repair."""
    current, started = None, False

    def told() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return current, gaps, faults["x"], faults["seen"], faults["cut"], illegal, *cheapest_edits("".join(symbols))

    for conversation, turn, role, initial, last, key in rows:
        if not started or conversation != current:
            if started:
                yield told()
            current, started = conversation, True
            symbols, turns, seen, illegal, before = [], None, set(), 0, None
            faults = {"x": 0, "seen": 0, "cut": 0}
        if turn is not None:  # they come in order: lowest, highest, distinct
            turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
        illegal += before is not None and before + initial not in FOLLOWS
        before = initial
        fault = "x" if not last else "seen" if (role, key) in seen else "cut" if last not in ".!?" else None
        seen.add((role, key))
        if fault:
            faults[fault] += 1
        symbol = initial if initial in ("s", "u", "a") else "o"
        symbols.append("x" if fault in ("x", "seen") else symbol.upper() if fault else symbol)
    if started:
        yield told()


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns of ordered (conv_id, role, text, audit), where each conversation starts with a row for its audit."""
    audit, at, place, system = "", 0, 0, False

    def speaker() -> str:
        return "user" if place % 2 == system else "assistant"

    for conversation, role, text, edits in rows:
        if edits is not None:
            audit, at, place = edits, 0, 0
            system = (len(audit) - audit.count("D")) % 2 == 1
        else:
            edit = audit[at]
            at += 1
            if edit != "D":
                yield conversation, place, role if edit == "K" else speaker(), text, edit
                place += 1
        while at < len(audit) and audit[at] == "I":
            yield conversation, place, speaker(), "", "I"
            at, place = at + 1, place + 1


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, SHA-256 of its turns as ``role:text`` lines) of ordered repaired turns."""
    current, digest = None, None
    for conversation, place, role, text, _ in rows:
        if place == 0:
            if digest:
                yield current, digest.hexdigest()
            current, digest = conversation, hashlib.sha256()
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if digest:
        yield current, digest.hexdigest()


def _streamed(rows: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """The rows, in their order within partitions, through ``step``."""
    types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in columns.items()])
    return rows.mapInArrow(lambda batches: _batches(step(_rows(batches)), schema), ", ".join(f"{n} {k}" for n, k in columns.items()))


def diagnose(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    Input columns: conv_id (integer), turn (integer), role, text; others are ignored.  Turns come by ``turn``
    (null first); those of equal number by role, then in a fixed order of their texts.  Null roles and texts are
    empty, and rows without conv_id are one conversation.  Output, one row per conv_id:

    gaps: numbers missing between the first and the last turn; blank, duplicate, truncated: turns without text,
    with role and text of an earlier one, and whose text ends without ``.``, ``!`` or ``?``, each counted under its first fault;
    illegal: neighbours whose roles do not follow each other; cost, audit: see ``cheapest_edits``.
    """
    text = F.rtrim("text", F.lit(BLANKS))
    rows = _ordered(turns).select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role",
                                  F.left("role", F.lit(1)).alias("initial"), F.right(text, F.lit(1)).alias("last"), "key")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key")
    return _streamed(rows, _diagnose, {"conv_id": "bigint", **dict.fromkeys(
        ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "bigint"), "audit": "string"})


def repair(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, place (from 0), role, text and edit (K, R or I), by place within partitions.

    ``diagnosed`` is what ``diagnose`` says of the same turns.  Conversations of which nothing is left have no rows.
    """
    rows = _ordered(turns).select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text", "key",
                                  F.lit(None).cast("string").alias("audit"))
    audits = diagnosed.select("conv_id", *[F.lit(None).alias(c) for c in ("turn", "role", "text", "key")], "audit")
    rows = rows.unionByName(audits).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "key")
    return _streamed(rows.select("conv_id", "role", "text", "audit"), _repair, {
        "conv_id": "bigint", "place": "bigint", "role": "string", "text": "string", "edit": "string"})


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and ``repaired_sha256``: the digest of each mended conversation, as lines of role, colon and text."""
    return _streamed(repaired, _digest, {"conv_id": "bigint", "repaired_sha256": "string"})
