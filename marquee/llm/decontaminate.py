"""Benchmark decontamination by SimHash fingerprints of item-sized windows.

A document window as long as a benchmark item is fingerprinted when it shares a
shingle with that item at the same place; a window that shares none cannot be
similar.  Fingerprints have 256 bits in 16 blocks.  Items are indexed under every
value within two bits of each of their blocks, so all fingerprints that differ in
at most 47 bits meet (at a similarity of 0.8 a pair misses with probability 2e-6).
Pairs that meet are verified by the exact similarity of their shingles, weighted
by how often each occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import materialize

WIDTH = 5
BLOCKS, BLOCK_BITS, BLOCK_ERRORS = 16, 16, 2
BROADCAST_SHINGLES = 1_000_000
# Letters of scripts without spaces: Thai, Lao, Myanmar, Khmer, Japanese syllables and Chinese characters.
UNSPACED = r"\u0E01-\u0EDF\u1000-\u109F\u1780-\u17DF\u3005-\u3007\u3041-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def _words(text: str) -> F.Column:
    """Lower-case runs of letters and digits; in scripts without spaces every letter is a run of its own."""
    lower = F.lower(text)
    apart = F.when(lower.rlike(f"[{UNSPACED}]"), F.regexp_replace(lower, f"([{UNSPACED}])", " $1 ")).otherwise(lower)
    return F.array_remove(F.split(apart, r"[^\p{L}\p{N}]+"), "")


def _shingle(words: str, at: str) -> str:
    return f"xxhash64({', '.join(f'{words}[{at} + {i}]' for i in range(WIDTH))})"


def _fingerprint(rows: DataFrame) -> DataFrame:
    """Adds ``shingles`` (hashes, as often as they occur) and ``blocks`` of column ``words``."""
    rows = rows.withColumn("shingles", F.expr(f"transform(sequence(0, size(words) - {WIDTH}), i -> {_shingle('words', 'i')})"))
    rows = rows.withColumn("hashes", F.expr("transform(sequence(0, 3), s -> transform(shingles, x -> xxhash64(x, s)))"))
    bit = (f"aggregate(hashes[k div 4], 0, (n, h) -> n + CAST(shiftright(h, b + {BLOCK_BITS} * (k % 4)) & 1 AS INT)) * 2 "
           "> size(shingles)")
    return rows.withColumn("blocks", F.expr(
        f"transform(sequence(0, {BLOCKS - 1}), k -> aggregate(sequence(0, {BLOCK_BITS - 1}), 0, "
        f"(v, b) -> v * 2 + IF({bit}, 1, 0)))")).drop("hashes")


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Passages of documents that repeat a benchmark item.

    Inputs: doc_id and text; item_id and text.  Output, one row per document and
    item found: doc_id, item_id, start_word and n_words (the most similar
    passage, counted in runs of letters and digits), similarity (weighted Jaccard of
    five-word shingles, at least ``percent``/100).

    Each letter of a script without spaces, such as Chinese or Thai, counts as a word.
    Null texts and items without words match nothing.  Items of fewer than five words are found where their
    words stand in the same order.  Repeated items are found under each of their ids.
    """
    items = benchmark.select("item_id", _words("text").alias("words"))
    short = materialize(items.where(F.size("words").between(1, WIDTH - 1)))
    items = materialize(_fingerprint(items.where(F.size("words") >= WIDTH)))
    seeds = items.select("item_id", F.size("words").alias("n"), "words", F.posexplode("shingles").alias("q", "shingle")).select(
        "shingle", "q", "n", F.xxhash64(F.get("words", F.col("q") - 1)).alias("before")).distinct()
    seeds = materialize(seeds)
    if seeds.count() <= BROADCAST_SHINGLES:
        seeds = F.broadcast(seeds)

    # Only places and hashes meet the items; words are fetched again for the few texts that have a hit.
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("content"))
    places = texts.select("content", _words("text").alias("words")).where(F.size("words") >= WIDTH).select(
        "content", "words", F.explode(F.expr(f"sequence(0, size(words) - {WIDTH})")).alias("p")).select(
        "content", "p", F.expr(_shingle("words", "p")).alias("shingle"), F.expr("xxhash64(get(words, p - 1))").alias("last"))
    # A run of shared shingles yields one window: only the run's first place counts.
    hits = places.join(seeds, "shingle").where("p = 0 OR q = 0 OR last != before").select(
        "content", F.expr("greatest(p - q, 0)").alias("start"), F.expr("n + least(p - q, 0)").alias("n"))
    windows = texts.join(materialize(hits.distinct()), "content").select("doc_id", "start", F.slice(
        _words("text"), F.col("start") + 1, F.col("n")).alias("words")).where(F.size("words") >= WIDTH)
    windows = materialize(windows.withColumn("content", F.xxhash64("words")))

    # Passages that many documents share are fingerprinted and verified once.
    contents = materialize(_fingerprint(windows.groupBy("content").agg(F.first("words").alias("words"))).drop("words"))
    near = F.expr(f"transform(filter(sequence(0, {(1 << BLOCK_BITS) - 1}), m -> bit_count(m) <= {BLOCK_ERRORS}), m -> m ^ value)")
    index = items.select("item_id", F.posexplode("blocks").alias("block", "value")).select(
        "item_id", "block", F.explode(near).alias("value"))
    pairs = contents.select("content", F.posexplode("blocks").alias("block", "value")).join(index, ["block", "value"])
    pairs = pairs.select("content", "item_id").distinct()
    pairs = pairs.join(contents.select("content", F.col("shingles").alias("a")), "content").join(
        items.select("item_id", F.col("shingles").alias("b")), "item_id").where(F.arrays_overlap("a", "b"))
    common = F.expr("aggregate(array_intersect(a, b), 0, (n, x) -> n + least(size(filter(a, y -> y = x)), size(filter(b, y -> y = x))))")
    pairs = pairs.withColumn("common", common).withColumn("either", F.size("a") + F.size("b") - F.col("common"))
    alike = materialize(pairs.where(100 * F.col("common") >= percent * F.col("either")).select(
        "content", "item_id", (F.col("common") / F.col("either")).alias("similarity")))

    found = windows.select("doc_id", "start", "content", F.size("words").alias("n_words")).join(alike, "content").select(
        "doc_id", "item_id", "start", "n_words", "similarity")
    if not short.isEmpty():
        found = found.unionByName(_short_leaks(documents, short))
    best = F.max_by(F.struct("start", "n_words"), F.struct("similarity", -F.col("start"), "n_words"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("at"), F.max("similarity").alias("similarity")).select(
        "doc_id", "item_id", F.col("at.start").alias("start_word"), F.col("at.n_words").alias("n_words"), "similarity")


def _short_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents have the very words of items that are too short for shingles."""
    sizes = sorted(r.n for r in items.select(F.size("words").alias("n")).distinct().collect())  # at most WIDTH - 1
    runs = " , ".join(f"transform(sequence(1, size(words) - {n - 1}), p -> struct(p - 1 AS start, slice(words, p, {n}) AS words))"
                      if n == 1 else f"IF(size(words) < {n}, array(), transform(sequence(1, size(words) - {n - 1}), "
                      f"p -> struct(p - 1 AS start, slice(words, p, {n}) AS words)))" for n in sizes)
    places = documents.select("doc_id", _words("text").alias("words")).where("size(words) > 0").select(
        "doc_id", F.explode(F.expr(f"concat({runs})")).alias("at")).select("doc_id", "at.*")
    return places.join(items, "words").select("doc_id", "item_id", "start", F.size("words").alias("n_words"), F.lit(1.0).alias("similarity"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, in which ``find_leaks`` finds no benchmark item.  Rows without doc_id stay."""
    leaks = materialize(find_leaks(documents, benchmark, percent).select("doc_id").distinct())
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
