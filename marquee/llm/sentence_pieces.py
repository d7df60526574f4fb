"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text starts as one symbol per character.  An agenda holds every adjacent pair of
symbols whose union is in the vocabulary, the best score first and the leftmost of
equals.  The best pair is merged, its new neighbours join the agenda, and so on until
no pair is left.  Symbols outside the vocabulary become their UTF-8 bytes.

No merge joins two characters that no vocabulary piece has side by side, so texts are cut
there, and short segments, mostly words, are merged once per worker and then looked up.
Every text's ids are compared with those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
REMEMBERED, LONGEST = 1 << 20, 32  # segments kept per worker, and the characters that one may have
_coders: dict[int, "Coder"] = {}


class Coder:
    """Encodes texts like the library's model of the same bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        if any(lib.is_unused(i) for i in plain):
            raise ValueError("vocabularies with unused pieces are not supported")
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.order = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.neighbours = {a + b for piece in self.ids for a, b in zip(piece, piece[1:])}
        self.bytes = {int(lib.id_to_piece(i)[3:-1], 16): i for i in ids if lib.is_byte(i)}
        self.unknown = lib.unk_id()
        inside = {c for piece in self.ids if len(piece) > 1 for c in piece[1:]}
        alone = "".join(c for c in "\n\r\t" if c not in inside and not any(p[0] == c for p in self.ids if len(p) > 1))
        words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        lone = f"[{alone}]|" if alone else ""
        self.segments = re.compile(f"{lone}{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" if words_apart else "(?s:.+)").findall
        self.known: dict[str, tuple[int, ...]] = {}

    def split(self, segment: str) -> tuple[int, ...]:
        """Ids of a segment, from those of its parts between neighbours that no piece has side by side."""
        cuts = [at for at, pair in enumerate(map(str.__add__, segment, segment[1:]), 1) if pair not in self.neighbours]
        if not cuts:
            return self.merge(segment)
        out: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(segment)]):
            part = segment[start:end]
            ids = self.known.get(part)
            if ids is None:
                ids = self.merge(part)
                self.remember(part, ids)
            out += ids
        return tuple(out)

    def merge(self, segment: str) -> tuple[int, ...]:
        """Ids of one segment, by the agenda."""
        order, symbols, end = self.order, list(segment), len(segment)
        agenda = [(order[pair], at, pair) for at, pair in enumerate(map(str.__add__, segment, segment[1:])) if pair in order]
        if agenda:
            before, after = list(range(-1, end - 1)), list(range(1, end + 1))
            heapify(agenda)
        while agenda:
            _, left, union = heappop(agenda)
            right = after[left]
            # Either symbol may have merged with another one since the pair was proposed.
            if right == end or not symbols[left] or symbols[left] + symbols[right] != union:
                continue
            symbols[left], symbols[right] = union, ""
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                pair = union + symbols[right]
                if pair in order:
                    heappush(agenda, (order[pair], left, pair))
            first = before[left]
            if first >= 0:
                pair = symbols[first] + union
                if pair in order:
                    heappush(agenda, (order[pair], first, pair))
        found = tuple(map(self.ids.get, filter(None, symbols)))
        if None not in found:
            return found
        out: list[int] = []
        for symbol, known in zip(filter(None, symbols), found):
            out += [known] if known is not None else [self.bytes[b] for b in symbol.encode()] if self.bytes else [self.unknown]
        return tuple(out)

    def remember(self, segment: str, ids: tuple[int, ...]) -> None:
        if len(segment) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[segment] = ids

    def look_up(self, segment: str) -> tuple[int, ...]:
        ids = self.split(segment)
        self.remember(segment, ids)
        return ids

    def encode(self, text: str) -> list[int]:
        segments = self.segments(self.library.normalize(text))
        found = list(map(self.known.get, segments))
        if None in found:
            found = [ids or self.look_up(segment) for ids, segment in zip(found, segments)]
        return list(chain.from_iterable(found))


def _encode(model: bytes, batch_tokens: int = 1 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(model)
        if key not in _coders:
            _coders[key] = Coder(model)
        coder = _coders[key]
        for batch in batches:
            start, held, decoded, agrees = 0, [], [], []

            def made(end: int) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(held, pa.list_(pa.int32())),
                    pa.array(decoded, pa.string()), pa.array(agrees, pa.bool_())], ["doc_id", "ids", "decoded", "agrees"])

            tokens = 0
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                ids = coder.encode(text)
                held.append(ids)
                decoded.append(coder.library.decode(ids) if ids else "")
                agrees.append(ids == coder.library.encode(text))
                tokens += len(ids)
                if tokens >= batch_tokens:
                    yield made(row + 1)
                    start, held, decoded, agrees, tokens = row + 1, [], [], [], 0
            if held:
                yield made(batch.num_rows)
    return run


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every whole text, without begin or end ids, and the text that they decode to.

    Input columns: doc_id (integer), text; others are ignored.  Output, one row per
    input row: doc_id, ids, decoded, agrees (whether the library gives the same ids).
    Null and empty texts have no ids and decode to the empty text.

    The model is read through Spark, once, and travels with the tasks (about half a megabyte).
    """
    model = bytes(documents.sparkSession.read.format("binaryFile").load(model_path).select("content").first()[0])
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _encode(model), "doc_id bigint, ids array<int>, decoded string, agrees boolean")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of the documents table; the model defaults to the one in folder $TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    encoded = encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
