"""Language identification by character language models.

One interpolated Kneser-Ney model of four characters per language is learned
from a bounded sample of labelled documents.  The n-grams of all languages share
sorted hash arrays whose rows hold one log probability per language, so a text
is read once, however many languages there are.  The language of lowest
cross-entropy per character wins.  Held-back sample texts calibrate the
confidence and the entropy above which a text resembles no learned language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import mix
from marquee.session import materialize

ORDER = 4
SAMPLE_PER_LANGUAGE = 2000
HIGHEST = (1 << 63) - 1
_CHARS = 1 << 19
_table: list[np.ndarray] = []


def _symbols() -> np.ndarray:
    """Symbol of each code point: lower-case letters as themselves (16 bits), anything else 1, NUL 0."""
    if not _table:
        t = np.ones(0x110000, np.uint64)
        for c in range(2, 0x32400):
            ch = chr(c)
            if unicodedata.category(ch)[0] == "L":
                t[c] = max(2, ord(ch.lower()[0]) & 0xFFFF)
        t[0] = 0
        _table.append(t)
    return _table[0]


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Four-character keys (16 bits a character, the last in the low bits) and where each text's begin.

    Runs of other characters than letters count as one separator; nothing reaches over a text's start.
    """
    gap = "\0" * (ORDER - 1)
    joined = gap + gap.join(texts)
    codes = _symbols()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + len(gap)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    keep = codes != 1
    keep[1:] |= codes[:-1] > 1
    codes, bounds = codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
    key = codes.copy()
    for back in range(1, ORDER):
        key[back:] |= codes[:-back] << np.uint64(16 * back)
    real = codes > 0
    return key[real], np.concatenate([[0], np.cumsum(real)])[bounds]


def _text_runs(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The column's texts (null: empty) in runs of about half a million characters."""
    run, size, first = [], 0, 0
    for i, t in enumerate(column):
        run.append((t.as_py() or "").replace("\0", " "))
        size += len(run[-1])
        if size >= _CHARS:
            yield first, run
            run, size, first = [], 0, i + 1
    if run:
        yield first, run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in _text_runs(batch.column(1)):
            langs = np.array(batch.column(0).slice(first, len(texts)).to_pylist(), dtype=object)
            for lang in set(langs):
                keys, n = np.unique(_grams([t for t, l in zip(texts, langs) if l == lang])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                                  pa.array(n)], ["lang", "gram", "n"])


class _Table:
    """Rows of per-language values found by key, in a sorted array of hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys)
        order = np.argsort(hashes)
        self.hashes = np.concatenate([hashes[order], [np.uint64(0xFFFFFFFFFFFFFFFF)]])
        self.values = values[order].astype(np.float32)
        self.shift = np.uint64(64 - max(4, int(len(keys)).bit_length() + 1))
        self.starts = np.searchsorted(hashes[order], np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        wanted = mix(keys)
        at = self.starts[wanted >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        found = (self.hashes[at] == wanted) & (at < len(self.values))
        return np.where(found, at, -1)


class CharacterModels:
    """Kneser-Ney models of all languages, built from their four-character counts."""

    def __init__(self, langs: list[str], grams: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.langs = langs
        self.probabilities: list[_Table] = []  # by order, from one character up
        self.backoffs: list[_Table] = []
        counts = [grams[lang] for lang in langs]
        levels = [counts]
        for n in range(ORDER - 1, 0, -1):  # lower orders count the different characters seen before an n-gram
            mask = np.uint64((1 << (16 * n)) - 1)
            levels.insert(0, [np.unique(keys & mask, return_counts=True) for keys, _ in levels[0]])
        size = len(np.unique(np.concatenate([keys for keys, _ in levels[0]]))) + 1
        self.floor = np.full(len(langs), -np.log(size), np.float32)
        for n, level in enumerate(levels, 1):
            keys = np.unique(np.concatenate([k for k, _ in level]))
            contexts = np.unique(keys >> np.uint64(16))
            own, rest = np.zeros((len(keys), len(langs))), np.ones((len(contexts), len(langs)))
            of = np.searchsorted(contexts, keys >> np.uint64(16))
            for l, (k, c) in enumerate(level):
                at = np.searchsorted(keys, k)
                ones, twos = (c == 1).sum(), (c == 2).sum()
                discount = ones / (ones + 2 * twos) if ones and twos else 0.5
                total = np.bincount(of[at], c, len(contexts))
                kinds = np.bincount(of[at], minlength=len(contexts))
                seen = total > 0
                rest[seen, l] = discount * kinds[seen] / total[seen]
                own[at, l] = (c - discount) / total[of[at]]
            lower = np.exp(self._log(keys & np.uint64((1 << (16 * (n - 1))) - 1), n - 1))
            self.probabilities.append(_Table(keys, np.log(own + rest[of] * lower)))
            self.backoffs.append(_Table(contexts, np.log(rest)))

    def _log(self, keys: np.ndarray, n: int) -> np.ndarray:
        """Log probability of each key's last character after the n - 1 before it, per language."""
        if n == 0:
            return np.broadcast_to(self.floor, (len(keys), len(self.langs)))
        at = self.probabilities[n - 1].rows(keys)
        out = self.probabilities[n - 1].values[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            context = self.backoffs[n - 1].rows(keys[new] >> np.uint64(16))
            weight = np.where((context >= 0)[:, None], self.backoffs[n - 1].values[context], 0)
            out[new] = weight + self._log(keys[new] & np.uint64((1 << (16 * (n - 1))) - 1), n - 1)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text and language, and the characters counted."""
        keys, bounds = _grams(texts)
        n = np.diff(bounds)
        total = np.zeros((len(texts), len(self.langs)))
        step = max(1, (1 << 21) // len(self.langs))
        owner = np.repeat(np.arange(len(texts)), n)
        for a in range(0, len(keys), step):
            part = owner[a : a + step]
            heads = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            total[part[heads]] += np.add.reduceat(self._log(keys[a : a + step], ORDER), heads, axis=0, dtype=np.float64)
        return -total / np.maximum(n, 1)[:, None], n


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _measure(models: CharacterModels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _text_runs(batch.column(1)):
                h, n = models.entropies(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)), pa.array(n, pa.int64()), pa.array(list(h))],
                    ["lang", "n", "h"])
    return run


def _posterior(h: np.ndarray, n: np.ndarray, sharpness: float) -> np.ndarray:
    logits = -(h - h.min(axis=1, keepdims=True)) * sharpness * np.sqrt(n)[:, None]
    e = np.exp(logits)
    return e / e.sum(axis=1, keepdims=True)


class LanguageModel:
    """Character models with a fitted confidence and a rejection limit per language."""

    def __init__(self, models: CharacterModels, checks: list):
        self.models, self.sharpness = models, 1.0
        self.limits = np.full(len(models.langs), np.inf)
        checks = [r for r in checks if r.n > 0]
        if checks:
            h, n = np.array([r.h for r in checks]), np.array([r.n for r in checks])
            truth = np.array([models.langs.index(r.lang) for r in checks])
            fit = lambda s: np.log(np.maximum(_posterior(h, n, s)[np.arange(len(h)), truth], 1e-9)).sum()
            self.sharpness = max((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=fit)
            for l in set(truth):
                own = h[truth == l, l]
                self.limits[l] = own.mean() + 4 * own.std() + 0.1

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        h, n = self.models.entropies(texts)
        best = h.argmin(axis=1)
        score = _posterior(h, n, self.sharpness).max(axis=1)
        lettered = np.fromiter(map(_has_letter, texts), bool, len(texts))
        lang = [self.models.langs[b] if ok else "und" for b, ok in zip(best, lettered)]
        known = lettered & (h[np.arange(len(h)), best] <= self.limits[best])
        return lang, np.where(lettered, score, 0.0), known


def highest_hash(sample: int, texts: int) -> int:
    """The 63-bit hash up to which about ``sample`` of so many texts lie."""
    return HIGHEST if sample >= texts else HIGHEST * sample // texts


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from (text, lang) rows: about ``sample`` different texts of each language, or all it has, spread by a hash.

    Copies of a text count once, so that a text with very many of them can neither swell
    the sample nor crowd others out of it.  Rows without text or lang teach nothing.  A fifth of the sample is held back for
    calibration.  Raises ValueError when no labelled text is left.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    different = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r.lang: r.n for r in different.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        raise ValueError("no labelled text to learn from")
    spread = F.xxhash64("text").bitwiseAND(F.lit(HIGHEST))
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, highest_hash(sample, n))])
    chosen = materialize(rows.where(spread <= limit[F.col("lang")]).distinct().withColumn("part", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5))))
    teach = chosen.where("part > 0")
    if len({r.lang for r in teach.select("lang").distinct().collect()}) < len(sizes):
        teach = chosen
    counted = teach.select("lang", "text").mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    grams = {lang: (g["gram"].to_numpy().view(np.uint64), g["n"].to_numpy()) for lang, g in counted.groupby("lang")}
    grams = {lang: (k[o], n[o]) for lang, (k, n) in grams.items() for o in [np.argsort(k)]}
    models = CharacterModels(sorted(grams), grams)
    checks = chosen.where("part = 0").where(F.col("lang").isin(models.langs)).select("lang", "text").mapInArrow(
        _measure(models), "lang string, n bigint, h array<double>").collect()
    return LanguageModel(models, checks)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Output: doc_id, lang_pred (``und`` without letters), score (0 to 1),
    recognised (false: no letters, or unlike every learned language).
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _text_runs(batch.column(1)):
                lang, score, known = shared.value.predict(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(lang, pa.string()),
                                                  pa.array(score), pa.array(known)],
                                                 ["doc_id", "lang_pred", "score", "recognised"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, recognised boolean")


def held_out(parts: int, part: int = 2) -> Column:
    """True for documents set aside for evaluation, by a checksum of their id (a null id is never held out)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the documents table, learned from three quarters of it."""
    return languages_learned_within(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def languages_learned_within(documents: DataFrame) -> DataFrame:
    """Predict every document's language from those of the documents that are not held out.

    Where none of these has both text and ``lang``, there is no language to choose: all are ``und``, with score 0.
    """
    columns = ["doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "recognised"]
    labelled = documents.where(~held_out(4)) if "lang" in documents.columns else documents.limit(0).withColumn("lang", F.lit(""))
    if labelled.where("text IS NOT NULL AND lang IS NOT NULL").isEmpty():
        return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(False).alias("recognised")).select(*columns)
    return identify_languages(documents, fit_language_model(labelled)).select(*columns)
