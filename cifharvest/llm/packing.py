"""Pack tokenised documents into fixed sequences by concatenating and cutting."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.llm.common import blocks, raw_texts, staged

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 500_000


class WordEncoder:
    """Token ids of whole texts, remembering the ids of the first words seen.

    The vocabulary ignores case and never joins text across white space, so a
    text's ids are those of its space-separated words in order.  Unknown words
    of a block are encoded together, set apart by a symbol that is one token.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {b"": b""}
        self.bar = self._plain(["|"])[0]
        self.marks = {ord(m): np.array(self._plain([m])[0], dtype="<u4").tobytes() for m in ".,"}

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of new words; a full stop or comma after a letter is a token of its own."""
        stem = {w: w[:-1] for w in words if w[-1:] in b".," and w[-2:-1].isalpha()}
        known, new = self.known, {s for w in words if (s := stem.get(w, w)) not in self.known}
        found = {}
        barred = [w for w in new if b"|" in w]
        for word, ids in zip(barred, self._plain([w.decode() for w in barred])):
            found[word] = np.array(ids, dtype="<u4").tobytes()
        plain = [w for w in new if b"|" not in w]
        for i in range(0, len(plain), 20_000):
            some = plain[i:i + 20_000]
            ids = np.array(self._plain([b" | ".join(some).decode()])[0], dtype="<u4")
            ends = [*(np.flatnonzero(ids == self.bar[0]) * 4).tolist(), len(ids) * 4]
            data = ids.tobytes()
            found.update(zip(some, (data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends))))
        for word, start in stem.items():
            found[word] = (found.get(start) or known[start]) + self.marks[word[-1]]
        return found

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        words = [t.lower().replace(b"\n", b" ").split(b" ") for t in texts]
        look = self.known.get
        ids = [list(map(look, w)) for w in words]
        new = {w for ws, found in zip(words, ids) if None in found for w, i in zip(ws, found) if i is None}
        if new:
            fresh = self._encode(list(new))
            if len(self.known) < CACHED_WORDS:
                self.known.update(fresh)
            ids = [[fresh[w] if i is None else i for w, i in zip(ws, found)] if None in found else found
                   for ws, found in zip(words, ids)]
        return list(map(b"".join, ids))


@cache
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return WordEncoder(definition)


def tokenised(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text: str = "text",
              end_id: int = END_ID) -> DataFrame:
    """Each row's ids (little-endian unsigned 32-bit) with its place among its partition's tokens."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())  # one vocabulary file
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = word_encoder(definition.value), 0
        for block in blocks(batches, text):
            ids = [i + end for i in encode(raw_texts(block, text))]
            sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [block.column(id_col), block.column("part"), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                [id_col, "part", "before", "doc_tokens", "ids"])

    rows = docs.select(id_col, text).withColumn("part", F.spark_partition_id())
    id_type = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, part int, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text: str = "text",
         length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the concatenated ids of all documents into sequences of ``length`` tokens.

    The first pass tokenises every text once and writes the ids with running
    sums inside each partition.  The partitions' totals, one row each, give
    every partition its global offset; the second pass cuts at the multiples
    of ``length``.  Only the last sequence can be short.

    Returns a row per piece: ``id_col``, ``start`` (ids of its document before
    it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Null and
    empty texts are the end id alone; repeated rows and null ids are packed
    like others; an empty table gives no pieces.  Other columns are not read.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens = staged(tokenised(docs, tokenizer_file, id_col, text), "token-ids")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")), "offsets")
    placed = tokens.join(offsets, "part").select(id_col, (F.col("first") + F.col("before")).alias("at"), "doc_tokens", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "ids"):
            at = block.column("at").to_numpy()
            size = block.column("doc_tokens").to_numpy()
            pieces = (at + size - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(at)), pieces)
            sequence = at[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length, at[row])
            end = np.minimum((sequence + 1) * length, (at + size)[row])
            ids = block.column("ids").to_pylist()
            cuts = [ids[r][4 * a:4 * b] for r, a, b in zip(row, start - at[row], end - at[row])]
            yield pa.RecordBatch.from_arrays(
                [block.column(id_col).take(pa.array(row)), pa.array(start - at[row]), pa.array(end - start),
                 pa.array(cuts, pa.binary()), pa.array(size[row]), pa.array(sequence), pa.array(start - sequence * length)],
                [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return placed.mapInArrow(cut, f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")
