"""Conversation repair against a shortest path over (turn, last role), on made-up damaged chats."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from marquee.llm.dialogue_repair import cheapest_edits, diagnose, repair, repaired_digests

NEXT = {"u": {"", "s", "a"}, "a": {"u"}, "s": {""}}


def shortest(symbols):
    """Cheapest (cost, audit) by Dijkstra's algorithm."""
    done, queue = set(), [(0, "", 0, "")]
    while queue:
        cost, audit, at, last = heapq.heappop(queue)
        if at == len(symbols) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(5, "I", 0, role) for role in "ua"]
        if at < len(symbols):
            symbol = symbols[at]
            steps.append((2, "D", 1, None))
            if symbol != "x":
                cut = 5 * symbol.isupper()
                steps += [(1 + cut, "R", 1, role) for role in "ua"]
                steps += [(cut, "K", 1, symbol.lower())] * (symbol.lower() in NEXT)
        for price, edit, turns, role in steps:
            if role is None or last in NEXT[role]:
                heapq.heappush(queue, (cost + price, audit + edit, at + turns, last if role is None else role))


def test_cheapest_edits_equal_the_shortest_path():
    draw = random.Random(5)
    for _ in range(1500):
        symbols = "".join(draw.choice("uauauasoSUAOx") for _ in range(draw.randint(0, 40)))
        assert cheapest_edits(symbols) == shortest(symbols), symbols


def test_long_conversations_take_linear_time():
    cost, audit = cheapest_edits("ua" * 20_000 + "x")
    assert (cost, len(audit), audit[-1]) == (2, 40_001, "D")


# Made up for the test: (conv_id, turn, role, text).
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Who?"), (2, 0, "user", "Who?"), (2, 3, "user", "Me."), (2, 4, "assistant", " \t\n"),
    (3, 5, "assistant", "So it goes"), (4, None, None, None), (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    (5, -2, "tool", "x."), (5, 2, "assistant", "é."),
]


def test_faults_and_repairs_of_a_few_chats(spark):
    turns = spark.createDataFrame(CHATS, "conv_id bigint, turn bigint, role string, text string").withColumn(
        "key", F.lit("clash"))
    found = diagnose(turns)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 2, 5, "KDRD"),
        3: (0, 0, 0, 1, 0, 2, "D"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        5: (3, 0, 0, 0, 1, 1, "RK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    mended = repair(turns, found)
    rows = sorted((r for r in mended.collect() if r.conv_id), key=lambda r: (r.conv_id, r.place))
    assert [tuple(r) for r in rows if r.conv_id > 1] == [
        (2, 0, "user", "Who?", "K"), (2, 1, "assistant", "Me.", "R"), (5, 0, "user", "x.", "R"), (5, 1, "assistant", "é.", "K")]
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(mended).collect()}
    assert digests == {
        1: hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello!").hexdigest(),
        2: hashlib.sha256(b"user:Who?\nassistant:Me.").hexdigest(),
        5: hashlib.sha256("user:x.\nassistant:é.".encode()).hexdigest(),
        None: hashlib.sha256(b"user:No id.\nassistant:None.").hexdigest(),
    }


def test_missing_turns_are_inserted(spark):
    turns = spark.createDataFrame([(1, 0, "system", "A."), (1, 1, "user", "B."), (1, 2, "assistant", "C."), (1, 3, "user", "D."),
                                   (1, 4, "assistant", "E."), (1, 5, "assistant", "F."), (1, 6, "user", "G."), (1, 7, "assistant", "H.")],
                                  "conv_id bigint, turn bigint, role string, text string")
    row = diagnose(turns).first()
    assert (row.cost, row.audit) == shortest("suauaaua")


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert diagnose(empty).count() == 0 and repaired_digests(repair(empty, diagnose(empty))).count() == 0
