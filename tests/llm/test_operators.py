"""Training-data operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import base64
import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import (chat, decontaminate, embedding_dedup, language_id, mixing, near_dedup, quality,
                         sharding, token_lengths)
from marquee.llm.words import word_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, size_mb double, epoch int"
ODD = [None, "", " \n\t ", "one", "one two", "Ünï ßtraße \x0b x", "a " * 5000, "\0 nul <|x|>"]


def prose(rng, n, letters="abcde"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Families of edited copies, exact copies, odd texts, a repeated row and null ids; columns with clashing names."""
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(6):
        base = prose(rng, rng.randint(20, 120)).split()
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    rows = [(i, t, "xy"[i % 2], f"s{i % 3}", 1.0, 9) for i, t in enumerate(texts)]
    rows += [rows[20], (None, "alone with no id", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def shingles(text, width):
    w = WORDS.findall(lower(text))
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, width, percent):
    sets = {r.doc_id: shingles(r.text, width) for r in docs.collect() if r.doc_id is not None}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = near_dedup.near_duplicates(docs, width, percent).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    kept = near_dedup.drop_near_duplicates(docs, width, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(n for n, c in want.items() if n == c)


def test_long_texts_without_common_shingles_share_no_bucket():
    rng = random.Random(8)
    texts = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array([prose(rng, 4000, "abcdefghij") for _ in range(40)])], ["doc_id", "text"])
    signed = pa.Table.from_batches(near_dedup._sign(3)(iter([texts])))
    for slot, (chunk, mask) in enumerate(near_dedup._SLOTS):
        assert len({value & mask for value in signed[chunk].to_pylist()}) == 40, slot


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in base[i % 12] + rng.normal(size=8) * 0.25], i % 2) for i in range(1300)]
    rows += [(2000, rows[0][1], 0), (2001, None, 0), (2002, [0.0] * 8, 0), (2003, [float("nan")] * 8, 0), (2004, rows[0][1], None),
             (2005, [None] + [1.0] * 7, 0), (2006, [], 0), (2007, [x * 3e200 for x in rows[0][1]], 0)]
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), 0.93).collect()}
    good = [r for r in rows if r[0] < 2001 or r[0] == 2007]
    v = np.array([np.array(r[1]) / max(map(abs, r[1])) for r in good])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    linked = (v @ v.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in good]
    want = components(ids[:0] + ids, []) if not linked.any() else dict(zip(ids, ids))
    changed = True
    while changed:
        now = np.array([want[i] for i in ids])
        low = np.minimum(now, np.where(linked, now, 1 << 60).min(axis=1))
        changed = (low != now).any()
        want = dict(zip(ids, low.tolist()))
    assert len(got) == len(rows)
    assert [got[i].n_links for i in ids] == linked.sum(axis=1).tolist()
    assert {i: got[i].component_id for i in ids} == want
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (2001, 2002, 2003, 2004, 2005, 2006))


def test_chats_round_trip(spark):
    # Made-up turns; some hold control strings as text.
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "", None, "plain\ntext", "<|nl|>", "é" * 3]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(8) for t, role in enumerate(["user", "assistant", "a\nb<|nl|>"])]
    chats = chat.canonical_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    out = chat.format_chats(chats).select("turns", chat.parsed_turns(chat.formatted_text()).alias("read"), chat.trained_text().alias("said"))
    for r in out.collect():
        assert r.read == r.turns
        assert r.said == "".join(t.text for t in r.turns if t.role == "assistant")


def test_layouts_of_records(spark):
    records = ['{"prompt": "p", "response": "r"}', '{"instruction": "i", "input": "x", "output": "o"}',
               '{"messages": [{"role": "user", "content": "m"}]}', '{"conversations": [{"from": "gpt", "value": "v"}]}', "{", None]
    got = chat.canonical_records(spark.createDataFrame([(r,) for r in records], "record string")).collect()
    assert [[tuple(t) for t in r.turns] for r in got] == [
        [("user", "p"), ("assistant", "r")], [("user", "i\n\nx"), ("assistant", "o")], [("user", "m")], [("assistant", "v")], [], []]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1,)], "unknown int"))


def test_token_lengths_answer_every_limit(spark):
    lengths = [0, 3, 3, 5, 2000, 1500, 1500, 7]
    h = token_lengths.length_histogram(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id bigint, length bigint"))
    for r in h.collect():
        assert r.longer_documents == sum(n > r.length for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
    answers = {r.context_limit: r for r in token_lengths.at_limits(h, [4, 1700]).collect()}
    assert answers[4].truncated_tokens == sum(min(n, 4) for n in lengths) and answers[1700].cut_documents == 1
    assert token_lengths.length_at_quantile(h, 0.5) == 5


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": "abcde", "bb": "bcdefg", "cc": "xyzab"}
    rows = [(i, prose(rng, 60, kinds[k]), k, "s", 0.0, 0) for i, k in enumerate(list(kinds) * 80)]
    learned = language_id.fit_language_model(spark.createDataFrame(rows[:150], DOCS))
    odd = [(1000 + i, t, None, None, None, None) for i, t in enumerate(ODD)]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows[150:] + odd, DOCS), learned).collect()}
    assert sum(got[r[0]].lang_pred == r[2] for r in rows[150:]) >= 0.97 * len(rows[150:])
    assert [got[1000 + i].lang_pred == "und" for i in range(3)] == [True] * 3 and all(0 <= r.score <= 1 for r in got.values())


def test_copies_teach_a_language_once(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 40, k), k[:2], "s", 0.0, 0) for i, k in enumerate(["abcde", "xyzab"] * 30)]
    once, often = (language_id.fit_language_model(spark.createDataFrame(r, DOCS)) for r in (rows, rows + rows[:4] * 200))
    assert once.sharpness == often.sharpness and once.limits == pytest.approx(often.limits)


def test_copies_do_not_crowd_out_other_texts(spark):
    rng = random.Random(3)
    rows = [(prose(rng, 40, k), k[:2]) for k in ["abcde", "xyzab"] * 40]
    once, often = (language_id.fit_language_model(spark.createDataFrame(r, "text string, lang string"), 25)
                   for r in (rows, rows + rows[:1] * 5000))
    assert once.models.langs == often.models.langs == ["ab", "xy"]
    assert once.limits.tolist() == pytest.approx(often.limits.tolist())


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = lambda: prose(rng, 40).capitalize() + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in prose(rng, 40).split())
    rows = [(i, good() if i % 3 else bad(), None, None, None, None) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id bigint, quality int")
    docs = spark.createDataFrame(rows + [(1000 + i, t, None, None, None, None) for i, t in enumerate(ODD)], DOCS)
    model = quality.fit_quality(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((got[i] >= 0.7) == (i % 3 > 0) for i in range(150, 240))
    assert len(got) == 248 and all(0 <= s <= 1 for s in got.values())
    assert quality.keep_good(docs, model).columns == docs.columns


def test_quality_tells_texts_by_their_words(spark):
    rng = random.Random(6)
    # Made-up words: good and bad texts differ in nothing else, neither in spelling nor in punctuation.
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words[:250] if i % 3 else words[150:], k=60)), None, None, None, None) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id bigint, quality int")
    got = quality.score_quality(docs, quality.fit_quality(docs, labels)).where("doc_id >= 200").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in got) >= 95


def test_terms_of_scripts_without_spaces():
    runs = list(word_runs(pa.array(["Ab,cd2 é!", None, "猫が a犬", "แมว", "x"])))
    text, term = quality._terms(runs[0][2])
    assert text.tolist() == [0, 0, 0, 2, 2, 2, 2, 3, 3, 3, 4]
    alone = [quality._terms(next(word_runs(pa.array([t])))[2])[1][0] for t in ("ab", "CD2", "É".lower(), "猫", "が", "a", "犬")]
    assert term[:7].tolist() == alone


def test_budgets_fill_siblings_first(spark):
    rows = [(i, f"w{i} " * 10, "x" if i < 30 else "y", "small" if i < 10 else "big", None, None) for i in range(130)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, ["lang", "source"], share=0.4, max_epochs=1).collect()
    tokens = {}
    for r in mixed:
        tokens[r.lang, r.source] = tokens.get((r.lang, r.source), 0) + r.tokens
    # 520 tokens: half to each language; "small" has 100 of its 130, and its sibling takes the rest.
    assert tokens == {("x", "small"): 100, ("x", "big"): 160, ("y", "big"): 260}
    twice = mixing.mix_sources(docs, ["lang", "source"], {("y",): 0.0}, share=0.4, max_epochs=2).collect()
    assert {r.lang for r in twice} == {"x"} and max(r.epoch for r in twice) == 2


def test_hilbert_neighbours_touch(spark):
    cells = spark.range(512).selectExpr("id & 7 AS x", "shiftright(id, 3) & 7 AS y", "shiftright(id, 6) AS z")
    got = sorted((r.h, r.x, r.y, r.z) for r in cells.withColumn("h", sharding.hilbert_index(["x", "y", "z"], 3)).collect())
    assert [r[0] for r in got] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(got, got[1:]))


def test_shards_are_equal_and_gapless(docs):
    got = sharding.hilbert_shards(docs, 4).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert len(got) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(map(str, (tuple(r)[:-2] for r in got))) == sorted(map(str, (tuple(r) for r in docs.collect())))


def test_checksums_of_texts(docs):
    got = sharding.measured(docs, "text").collect()
    assert all((r.text_crc32, r.size) == (zlib.crc32((r.text or "").encode()), len((r.text or "").encode()) + 1) for r in got)


def test_shards_keep_columns_of_any_name(docs):
    clashing = docs.withColumns({c: F.lit(1) for c in ("size", "text_key", "row", "_place", "slot")})
    got = sharding.hilbert_shards(clashing, 4)
    assert got.columns == [*clashing.columns[:-1], "shard", "slot"]
    assert {tuple(r) for r in got.select("size", "text_key", "row", "_place").collect()} == {(1, 1, 1, 1)}


def test_rows_alike_share_out_their_places(spark):
    rows = [(i % 3 or None, [None, "", "a b"][i % 5 % 3], "xy"[i % 2], None) for i in range(300)] + [(None, "a b", None, "x")] * 40
    got = sharding.hilbert_shards(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(5), 7).collect()
    assert sorted(map(str, (tuple(r)[:-2] for r in got))) == sorted(map(str, rows))
    sizes = [sum(r.shard == s for r in got) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, slot) for s, n in enumerate(sizes) for slot in range(n)]


def test_texts_are_not_copied_before_they_are_sharded(docs, monkeypatch):
    written, write = [], sharding.materialize
    monkeypatch.setattr(sharding, "materialize", lambda df: written.append(set(df.columns)) or write(df))
    assert sharding.hilbert_shards(docs, 4).count() == docs.count()
    assert written and not any(columns & {"text", "document"} for columns in written)


def test_planted_passages_are_found(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, 20 + i)) for i in range(6)] + [(6, "too short"), (7, None)]
    edited = items[5][1].split()
    edited[12] = "changed"
    texts = [prose(rng, 80), items[0][1].upper(), prose(rng, 9) + "\n" + items[3][1] + ", " + prose(rng, 30), prose(rng, 5) + " " + items[4][1],
             None, "too short", prose(rng, 7) + " " + " ".join(items[5][1].split()[:12])]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): (r.start_word, r.similarity) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == {(1, 0): (0, 1.0), (2, 3): (9, 1.0), (3, 4): (5, 1.0), (5, 6): (0, 1.0)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()) == [0, 4, 6]


def test_short_items_are_found_by_their_very_words(spark):
    items = [(0, "Yes!"), (1, "one two"), (2, "..."), (3, "one two"), (4, "a b c d")]
    texts = ["yes", "No, one TWO three one two", "two one", "", None, "x a b c d", "a b c"]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    got = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.n_words) for r in got) == [(0, 0, 0, 1), (1, 1, 1, 2), (1, 3, 1, 2), (5, 4, 1, 4)]


def test_shuffled_shingles_find_the_same(spark, docs, monkeypatch):
    bench = docs.where(f"doc_id >= {len(ODD)} AND doc_id % 5 = 0").select(F.col("doc_id").alias("item_id"), "text")
    found = [sorted(map(str, decontaminate.find_leaks(docs, bench).collect()))]
    monkeypatch.setattr(decontaminate, "BROADCAST_SHINGLES", 0)
    assert sorted(map(str, decontaminate.find_leaks(docs, bench).collect())) == found[0]


def test_no_language_is_lost_in_large_tables():
    for texts in (1, 2_000, 10**6, 10**11, 10**15):
        share = (language_id.highest_hash(2_000, texts) + 1) / 2**63
        assert share == pytest.approx(min(1, 2_000 / texts), rel=1e-3)


def test_languages_without_labels(docs):
    for unlabelled in (docs.drop("lang"), docs.withColumn("lang", F.lit(None).cast("string")), docs.limit(0)):
        got = language_id.languages_learned_within(unlabelled).collect()
        assert len(got) == unlabelled.count() and {(r.lang_pred, r.score) for r in got} <= {("und", 0.0)}


def test_records_are_known_by_their_nested_fields(spark):
    # Made-up records: the second has the fields of one layout under the name of another.
    records = ['{"messages": [{"role": "user", "content": "a"}]}', '{"messages": [{"from": "user", "value": "a"}]}', '{"messages": []}']
    got = chat.canonical_records(spark.createDataFrame([(r,) for r in records], "record string")).collect()
    assert [(r.layout, len(r.turns)) for r in got] == [("messages", 1), (None, 0), ("messages", 0)]


def test_long_white_space_is_encoded_apart():
    import os
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_lengths.VOCABULARY), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    encoding = tiktoken.Encoding("test", pat_str=token_lengths.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in ("a" + " " * 12_000 + "b c", "x\n" + "\n \t" * 5_000 + "\n.", " " * 15_000, "\u3000" * 11_000 + "1"):
        assert token_lengths.token_count(encoding, text) == len(encoding.encode_ordinary(text))
    assert token_lengths.token_count(encoding, " " * 1_000_000 + "x") > 1


def test_passages_without_spaces_are_found(spark):
    # Made-up items of one or two clauses.
    items = [(0, "春眠不覚暁処処聞啼鳥、夜来風雨声"), (1, "กขคงจฉชซฌญฎฏ")]
    docs = spark.createDataFrame([(i, f"前の文{t}後の文", None, None, None, None) for i, t in items], DOCS)
    got = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.similarity) for r in got) == [(0, 0, 3, 1.0), (1, 1, 3, 1.0)]
