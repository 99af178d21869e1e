"""Remove word passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.llm.common import blocks, raw_texts, staged, text_key

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
HASH_BYTES = 6
#: An anchor with more pieces than this, and more than this share of all, is split.
FREQUENT_PIECES, FREQUENT_SHARE = 20_000, 1e-6
BASE = 0x9E3779B97F4A7C15
PIECE = "doc {id}, text_key long, anchor long, start int, repeated int, windows binary"
FOUND = "doc {id}, text_key long, start int, repeated int"


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse modulo 2**64 to the powers 0 to n - 1."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _sequences(words: np.ndarray, size: int, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, the same wherever they stand."""
    sums = np.r_[np.uint64(0), np.cumsum(words * up[:len(words)])]
    out = (sums[size:] - sums[:-size]) * down[:len(words) - size + 1]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _leftmost_lowest(values: np.ndarray, span: int) -> np.ndarray:
    """For each window of ``span`` values the index of its lowest, leftmost if tied."""
    at, low, covered = np.arange(len(values)), values, 1
    while covered < span:
        step = min(covered, span - covered)
        left = low[:-step] <= low[step:]
        at = np.where(left, at[:-step], at[step:])
        low = np.minimum(low[:-step], low[step:])
        covered += step
    return at


def pieces(texts: list[bytes], window: int) -> tuple[np.ndarray, ...] | None:
    """Cut all windows of some texts into pieces that share one anchor.

    A window's anchor is the lowest hash among its short word sequences, so
    equal windows have equal anchors wherever they occur.  Returns for each
    piece its text's number, anchor, first window, and the bounds of its
    windows in the last array, the window hashes.
    """
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words])
    total = int(sizes.sum())
    if total < window or sizes.max() < window:
        return None
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for ws in words for w in ws), np.uint64, total)
    up, down = _powers(total)
    anchors = _sequences(hashes, min(ANCHOR_WORDS, window), up, down)
    anchor_at = _leftmost_lowest(anchors, window - min(ANCHOR_WORDS, window) + 1)
    ends = np.cumsum(sizes)
    text_of = np.repeat(np.arange(len(sizes)), sizes)[:total - window + 1]
    inside = np.arange(total - window + 1) + window <= ends[text_of]
    first = np.flatnonzero(inside)
    anchor_at, text_of = anchor_at[inside], text_of[inside]
    starts = np.flatnonzero(np.r_[True, (anchor_at[1:] != anchor_at[:-1]) | (text_of[1:] != text_of[:-1])])
    which = text_of[starts]
    return (which, anchors[anchor_at[starts]].view(np.int64), first[starts] - (ends - sizes)[which],
            np.r_[starts, len(first)], _sequences(hashes, window, up, down)[inside])


def _repeated(anchor: np.ndarray, bounds: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A bit mask for each piece of the windows that occur again among pieces of the same anchor."""
    sizes = np.diff(bounds)
    piece = np.repeat(np.arange(len(sizes)), sizes)
    keys = windows ^ (anchor.view(np.uint64) * np.uint64(BASE))[piece]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order] = np.r_[same, False] | np.r_[False, same]
    bits = np.where(again, 1 << (np.arange(len(keys)) - bounds[:-1][piece]), 0)
    return np.bincount(piece, bits, len(sizes)).astype(np.int64)


def _copies(bounds: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces equal an earlier one, and which equal any other.

    Windows of one piece overlap, so the first, the last and their number tell
    all its words.
    """
    keys = windows[bounds[:-1]] * np.uint64(BASE) ^ windows[bounds[1:] - 1] + np.diff(bounds).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = np.r_[False, same]
    shared[order] = np.r_[False, same] | np.r_[same, False]
    return later, shared


def frequent_anchors(docs: DataFrame, text: str, window: int) -> np.ndarray:
    """Anchors with more pieces than one task should compare, sorted.

    ``FREQUENT_SHARE`` bounds their number to a million, whatever the input.
    Anchors met once among a million pieces cannot reach that share, so they
    are left out before the shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(seen: list[np.ndarray]) -> pa.RecordBatch:
            anchors, times = np.unique(np.concatenate(seen), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_arrays([pa.array([None, *anchors[often].tolist()], pa.int64()),
                                               pa.array(np.r_[times.sum(), times[often]])], ["anchor", "n"])

        seen, held = [], 0
        for block in blocks(batches, text):
            if found := pieces(raw_texts(block, text), window):
                seen.append(found[1])
                held += len(found[1])
                if held * FREQUENT_SHARE >= 1:
                    yield summed(seen)
                    seen, held = [], 0
        if seen:
            yield summed(seen)

    counts = docs.select(text).mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counts = staged(counts.filter((F.col("n") > FREQUENT_PIECES) | F.col("anchor").isNull()), "frequent-anchors")
    total = counts.filter("anchor is null").agg(F.sum("n")).first()[0] or 0
    often = counts.filter(F.col("anchor").isNotNull() & (F.col("n") > total * FREQUENT_SHARE)).select("anchor")
    return np.sort(often.toArrow().column("anchor").to_numpy())


def _split_frequent(found: tuple[np.ndarray, ...], frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the pieces of frequent anchors into single windows, each its own anchor."""
    which, anchor, start, bounds, windows = found
    often = np.isin(anchor, frequent)
    if not often.any():
        return found
    times = np.where(often, np.diff(bounds), 1)
    row = np.repeat(np.arange(len(which)), times)
    step = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    first = bounds[:-1][row] + step
    own = np.where(often[row], windows[first].view(np.int64), anchor[row])
    return which[row], own, start[row] + step, np.r_[first, bounds[-1]], windows


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     window: int = WINDOW_WORDS) -> DataFrame:
    """Where windows of ``window`` words start that also start elsewhere in ``docs``.

    One row per piece with a repeated window: ``doc`` (the id), ``text_key``,
    ``start`` and the bit mask ``repeated`` over the windows from there on.
    Every window is hashed and compared with all others of its anchor, which
    one shuffle brings together.  Of equal pieces in a block of texts only one
    goes there; the others are known to repeat and are dealt out evenly, so a
    passage repeated without end does not fill one task.  Pieces around a short
    phrase that very many texts share are cut into windows, which meet by their
    own hashes.  ``docs`` must give its rows in the same order when a task runs
    again, as written tables do.
    """
    most = 31 + min(ANCHOR_WORDS, window) - 1
    if window > most:
        raise ValueError(f"windows have at most {most} words")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_anchors(docs, text, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            if found := pieces(raw_texts(block, text), window):
                which, anchor, start, bounds, hashes = _split_frequent(found, frequent.value)
                later, shared = _copies(bounds, hashes)
                sizes = np.diff(bounds)
                known = np.where(shared, (1 << sizes) - 1, 0)
                keys = block.column("text_key").to_numpy()[which]
                anchor = np.where(later, keys ^ start * np.int64(BASE >> 1), anchor)
                hashes = hashes[np.repeat(~later, sizes)]
                bounds = np.r_[0, np.cumsum(np.where(later, 0, sizes))]
                data = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:])
                packed = pa.Array.from_buffers(pa.binary(), len(which), [
                    None, pa.py_buffer((bounds * HASH_BYTES).astype(np.int32)), pa.py_buffer(data)])
                rows = pa.array(which)
                yield pa.RecordBatch.from_arrays(
                    [block.column(id_col).take(rows), pa.array(keys), pa.array(anchor), pa.array(start.astype(np.int32)),
                     pa.array(known.astype(np.int32)), packed], ["doc", "text_key", "anchor", "start", "repeated", "windows"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            if not rows.num_rows:
                return
            anchor = rows.column("anchor").to_numpy()
            texts = rows.column("windows").to_pylist()
            bounds = np.r_[0, np.cumsum([len(t) // HASH_BYTES for t in texts])]
            hashes = np.zeros((bounds[-1], 8), np.uint8)
            hashes[:, :HASH_BYTES] = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, HASH_BYTES)
            masks = rows.column("repeated").to_numpy() | _repeated(anchor, bounds, hashes.view(np.uint64).ravel())
            hit = pa.array(masks != 0)
            out = rows.select(["doc", "text_key", "start"]).append_column("repeated", pa.array(masks.astype(np.int32)))
            yield from out.filter(hit).combine_chunks().to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("anchor").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
            if whole or (held and held[-1].column("anchor")[-1].as_py() != keys[0]):
                yield from judged(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield from judged(pa.Table.from_batches(held))

    id_type = docs.schema[id_col].dataType.simpleString()
    cuts = docs.select(id_col, text, text_key(text).alias("text_key")).mapInArrow(cut, PIECE.format(id=id_type))
    return cuts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, FOUND.format(id=id_type))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word covered by a window of words that also starts elsewhere.

    Windows are judged on the input, so all copies of a passage go, the first
    included.  Words are separated by ASCII white space.  Returns ``id_col``,
    ``text`` (the kept words joined by one space), ``n_words`` and
    ``n_removed`` for each row.  Null, empty and shorter texts lose nothing; a
    repeated row counts as another occurrence, also without an id; an empty
    table gives an empty result.  Other columns are not read.
    """
    found = (repeated_windows(docs, id_col, text, window).groupBy("doc", "text_key")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("repeated").alias("masks")))
    rows = docs.select(id_col, text, text_key(text).alias("_key"))
    rows = rows.join(found, rows[id_col].eqNullSafe(F.col("doc")) & (F.col("_key") == F.col("text_key")), "left").select(
        id_col, text, "starts", "masks")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = np.arange(31)
        for block in blocks(batches, text):
            kept, sizes, removed = [], [], []
            for raw, starts, masks in zip(raw_texts(block, text), block.column("starts"), block.column("masks")):
                words = raw.split()
                gone = 0
                if starts.is_valid:
                    at = starts.values.to_numpy().astype(np.int64)[:, None] + offsets
                    at = at[(masks.values.to_numpy()[:, None] >> offsets) & 1 == 1]
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + window, -1)
                    stays = np.cumsum(depth[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    kept.append(b" ".join([w for w, s in zip(words, stays.tolist()) if s]))
                else:
                    kept.append(b" ".join(words))
                sizes.append(len(words))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [block.column(id_col), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64())], [id_col, text, "n_words", "n_removed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(keep, f"`{id_col}` {id_type}, `{text}` string, n_words long, n_removed long")
