"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.llm.common import blocks, free_names, raw_texts, staged, text_key
from cifharvest.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles; 0 without words.

    ``bytes`` lower-cases and splits on ASCII characters only.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=">u8")
    bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        some = hashes[part:part + (1 << 16)]
        bits += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint ``fp`` (its 64 bits as a signed long) in place of the text."""
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            prints = np.array([fingerprint(t, size) for t in raw_texts(block, text)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), pa.array(prints.view(np.int64))],
                                             [*kept, "fp"])

    return docs.mapInArrow(run, docs.select(kept).withColumn("fp", F.lit(0).cast("long")).schema)


def _links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect whatever lies within ``max_bits`` of each other, one per fingerprint at most."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                reached.extend(found)


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct ``fp`` within ``max_bits`` (1 to 3) of each other.

    Fingerprints are cut into two segments of 32 bits.  With three differing
    bits or fewer, one segment differs in at most one bit, so the two share one
    of that segment's 32 variants in which one bit is left out.  All variants
    are indexed, equal ones meet in one task in sorted order, and every edge is
    verified on all 64 bits.  A group of equal variants yields a spanning
    forest, not its pairs; a task holds 8 bytes for each member.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("two segments find one to three differing bits")
    index = prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("k")).select(
        F.expr("""shiftleft(cast(k as bigint), 32)
                  | (shiftrightunsigned(fp, 32 * (k div 32)) & 4294967295L & ~shiftleft(1L, k % 32))""").alias("key"), "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = np.empty(0, np.int64), np.empty(0, np.uint64)

        def edges(keys: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
            ends = np.r_[starts[1:], len(keys)]
            found = [e for i in np.flatnonzero(ends - starts > 1) for e in _links(fps[starts[i]:ends[i]], max_bits)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])

        for batch in batches:
            keys = np.r_[held_key, batch.column("key").to_numpy()]
            fps = np.r_[held, batch.column("fp").to_numpy().view(np.uint64)]
            if not len(keys):
                continue
            whole = np.searchsorted(keys, keys[-1])  # the last group may go on in the next batch
            yield from edges(keys[:whole], fps[:whole])
            held_key, held = keys[whole:], fps[whole:]
        yield from edges(held_key, held)

    return index.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``id_col``, ``text_key``, ``fp``, ``component`` and ``component_id``.

    Documents belong together when a chain of fingerprints links them, each at
    most ``max_bits`` from the next; ``component_id`` is the smallest id in the
    group, ``component`` names the group itself.  Texts that are null, empty or blank have fingerprint 0 and are
    linked like any other.  Repeated rows stay repeated; rows with a null id
    get their group's smallest id, null if none has one.  An empty table gives
    an empty result.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col), F.col(text), text_key(text).alias("text_key"))
    prints = staged(with_fingerprints(rows, text, size), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    members = connected_components(similar_fingerprints(distinct, max_bits))
    grouped = distinct.join(members.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").select("fp", "component", "component_id"), "fp").select(
        id_col, "text_key", "fp", "component", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs``, all columns, for each near-duplicate group: that with the smallest id.

    Of repeated rows with that id one stays.  A row without an id stands for
    its group only if no member has an id.
    """
    groups = simhash_groups(docs, id_col, text)
    key, first, copy = free_names(docs, "key", "first", "copy")
    chosen = groups.groupBy("component").agg(
        F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col("text_key").alias("key"))).alias(first))
    keyed = docs.withColumn(key, text_key(text))
    same = keyed[id_col].eqNullSafe(F.col(f"{first}.id")) & (keyed[key] == F.col(f"{first}.key"))
    copies = Window.partitionBy(id_col, key).orderBy(key)
    return keyed.join(chosen, same, "left_semi").withColumn(copy, F.row_number().over(copies)).filter(F.col(copy) == 1).select(docs.columns)
