"""Token counts: an exact histogram of encoded lengths, with suffix sums.

One pass encodes every text and counts documents per length.  Suffix sums over
the histogram then answer, for every context limit, how many documents exceed
it, how many tokens remain after truncation, and which share of documents fits.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize

# The split pattern that the byte-level vocabularies were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
BAND = 1024
# White space as the split pattern knows it.  Runs too long for the pattern's matcher are encoded apart.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_encoders: dict[int, object] = {}


def token_count(encoding, text: str) -> int:
    """Tokens of a text.  As in the pattern, a run of white space leaves its last character to the word behind it."""
    count, at = 0, 0
    for run in SPACES.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        count += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def _lengths(vocabulary: bytes, split: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        key = hash((vocabulary, split))
        if key not in _encoders:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
            _encoders[key] = tiktoken.Encoding("lengths", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        encoding = _encoders[key]
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([token_count(encoding, t.as_py()) if t.is_valid else 0 for t in batch.column(1)], pa.int64())],
                ["doc_id", "length"])
    return run


def encoded_lengths(documents: DataFrame, vocabulary_path: str, split: str = SPLIT) -> DataFrame:
    """(doc_id, length) per document: tokens of the whole text; null and empty texts have 0.

    The rank file is read through Spark, once, and travels with the tasks (about a megabyte).
    """
    spark = documents.sparkSession
    vocabulary = bytes(spark.read.format("binaryFile").load(vocabulary_path).select("content").first()[0])
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _lengths(vocabulary, split), "doc_id bigint, length bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, in no particular order.

    length, documents and tokens of exactly that length; longer_documents and
    longer_tokens (strict suffix sums); truncated_tokens: all tokens left when
    every document is cut to ``length``; fitting_share: share of documents no
    longer than ``length``.  No documents give no rows.

    Sums run within bands of lengths and over the bands' totals, so no task holds
    the whole histogram.
    """
    # Written once: it is read twice below, and texts must not be encoded again for that.
    counts = materialize(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")).select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
        F.expr(f"length div {BAND}").alias("band")))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "band", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d"), F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t"),
        F.sum("d").over(Window.partitionBy()).alias("all_d"), F.sum("t").over(Window.partitionBy()).alias("all_t"))
    within = Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    out = counts.join(bands, "band").select(
        "length", "documents", "tokens",
        (F.col("d") + F.coalesce(F.sum("documents").over(within), F.lit(0))).alias("longer_documents"),
        (F.col("t") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("longer_tokens"), "all_d", "all_t")
    return out.select(
        "length", "documents", "tokens", "longer_documents", "longer_tokens",
        (F.col("all_t") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")).alias("truncated_tokens"),
        (1 - F.col("longer_documents") / F.col("all_d")).alias("fitting_share"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Answers for any context limits, whether or not a document has that very length.

    context_limit, total_tokens, truncated_tokens, cut_documents (those longer than the limit).
    """
    columns = []
    for limit in limits:
        over = F.col("length") > limit
        columns.append(F.struct(
            F.lit(limit).cast("bigint").alias("context_limit"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("total_tokens"),
            F.coalesce(F.sum(F.when(over, limit * F.col("documents")).otherwise(F.col("tokens"))), F.lit(0)).alias("truncated_tokens"),
            F.coalesce(F.sum(F.when(over, F.col("documents"))), F.lit(0)).alias("cut_documents")))
    return histogram.agg(F.array(*columns).alias("answers")).select(F.inline("answers"))


def length_at_quantile(histogram: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of all documents do not exceed; None without documents."""
    return histogram.where(F.col("fitting_share") >= share - 1e-12).agg(F.min("length")).first()[0]


def token_length_histogram(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Length histogram of the documents table; the rank file defaults to the one in folder $TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return length_histogram(encoded_lengths(spark.read.parquet(f"{tables_dir}/documents.parquet"), path))
