"""Align the tokens of two tokenizers over the same texts."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.llm.common import blocks, staged

BYTE_RANKS, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
SENTENCE_WORDS, BLOCK_BYTES = 500, 1 << 20
#: A space before more white space or the end; tokens can reach over it.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


class TokenPair:
    """Both vocabularies, with the bytes that each token stands for."""

    def __init__(self, ranks: bytes, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        lines = map(bytes.split, ranks.splitlines())
        known = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.words_apart = not any("▁" in p.lstrip("▁") for p in pieces)
        self.bytes_a = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            self.bytes_a[rank] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        # A group is written as its a-ids, "|" and its b-ids; ";" parts the groups of a word, a line feed the words.
        numbers_a, numbers_b = (list(map(str, range(len(t)))) for t in (self.bytes_a, self.bytes_b))
        self.written = [mark + n for mark, numbers in (
            (",", numbers_a), (";", numbers_a), ("\n", numbers_a), (",", numbers_b), ("|", numbers_b)) for n in numbers]

    def words(self, text: str) -> list[str]:
        """Parts of ``text`` between spaces that both tokenizers encode alike alone and together; else all of it."""
        return text.split(" ") if self.words_apart and not LOOSE_SPACE.search(f" {text}") else [text]

    def encode(self, words: list[str]) -> Iterator[tuple[list[int], list[int], np.ndarray, np.ndarray]]:
        """Places, sizes in bytes and ids of ``words``, each after a space, a sentence at a time.

        Words of which a tokenizer loses a byte are left out.
        """
        alone = [i for i, word in enumerate(words) if " " in word]
        others = [i for i, word in enumerate(words) if " " not in word] if alone else list(range(len(words)))
        sentences = [[i] for i in alone] + [others[i:i + SENTENCE_WORDS] for i in range(0, len(others), SENTENCE_WORDS)]
        while sentences:
            texts, again = [" ".join(map(words.__getitem__, s)) for s in sentences], []
            for sentence, text, b in zip(sentences, texts, self.b.encode(texts, num_threads=1)):
                a, whole = self.a.encode_to_numpy(f" {text}", disallowed_special=()), f" {text}".encode()
                if b"".join(map(self.bytes_b.__getitem__, b)) == whole == b"".join(map(self.bytes_a.__getitem__, a.tolist())):
                    sizes = [len(w) + 1 for w in whole[1:].split(b" ")] if len(sentence) > 1 else [len(whole)]
                    yield sentence, sizes, a.astype(np.int64), np.array(b, np.int64)
                elif len(sentence) > 1:
                    again += [[i] for i in sentence]
            sentences = again


@cache
def token_pair(ranks: bytes, model: bytes) -> TokenPair:
    """One pair for each Python worker, kept between tasks."""
    return TokenPair(ranks, model)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 to 2**32 - 1 in few bytes: all their low bytes first, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 4 * size, codec="zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def coalesce(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group overlapping intervals of two gapless rows of tokens, and list the overlaps.

    All tokens are sorted by their start.  A group breaks where a start reaches
    the largest end so far.  Returns the group of each token in ``a`` and in
    ``b``, and the token numbers of every overlapping pair.
    """
    start, end = np.r_[start_a, start_b], np.r_[end_a, end_b]
    order = np.lexsort((start,))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(start), np.int64)
    group[order] = np.cumsum(np.r_[False, start[order][1:] >= reach[:-1]])
    first, last = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a, "left")
    times = last - first
    a = np.repeat(np.arange(len(start_a)), times)
    b = np.arange(len(a)) + np.repeat(first - np.cumsum(times) + times, times)
    return group[:len(start_a)], group[len(start_a):], a, b


def _aligned_words(words: list[str], times: np.ndarray, pair: TokenPair) -> dict[str, np.ndarray | list]:
    """Counts and written groups of each word; its links as places in a list of id pairs."""
    order, sizes, ids_a, ids_b = zip(*pair.encode(words)) if words else ((), (), (), ())
    order, ends = (np.fromiter(chain.from_iterable(x), np.int64) for x in (order, sizes))
    ends = np.cumsum(ends)
    a, b = (np.concatenate([np.empty(0, np.int64), *ids]) for ids in (ids_a, ids_b))
    end_a, end_b = np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b])
    word_a, word_b = (np.searchsorted(ends, end) for end in (end_a, end_b))
    group_a, group_b, link_a, link_b = coalesce(end_a - pair.sizes_a[a], end_a, end_b - pair.sizes_b[b], end_b)
    links, pairs = pd.factorize(a[link_a] << 32 | b[link_b])

    opens_a, opens_b, starts = (np.diff(g, prepend=-1) > 0 for g in (group_a, group_b, word_a))
    code = np.r_[a + (opens_a + starts.astype(int)) * len(pair.bytes_a), 3 * len(pair.bytes_a) + b + opens_b * len(pair.bytes_b)]
    code = code[np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")].tolist()
    counted = [np.bincount(w, minlength=len(order)) for w in (word_a, word_b, word_a[opens_a], word_a[link_a])]
    groups = [""] * len(words)
    for at, written in zip(order.tolist(), "".join(map(pair.written.__getitem__, code))[1:].split("\n")):
        groups[at] = written
    counts = np.zeros((len(COUNTS), len(words)), np.int64)
    counts[:, order] = counted
    word = order[word_a[link_a]]
    sort = np.argsort(word, kind="stable")
    word, links = word[sort], links[sort]
    return {"counts": counts, "groups": groups, "word": word, "links": links, "pairs": pairs,
            "times": np.bincount(links, times[word], len(pairs)).astype(np.int64)}


def _aligned(texts: list[str | None], pair: TokenPair, keep: Callable[[str], str]) -> dict[str, np.ndarray | list]:
    """What :func:`align_tokens` writes for a block of texts."""
    known: dict[str, int] = {}
    words = [[known.setdefault(w, len(known)) for w in pair.words(t)] if t else [] for t in texts]
    used = np.fromiter(chain.from_iterable(words), np.int64)
    text_of = np.repeat(np.arange(len(texts)), list(map(len, words)))
    # A text is whole or not at all: its words must all have tokens.
    sound = _aligned_words(list(known), np.bincount(used, minlength=len(known)), pair)
    lost = np.unique(text_of[sound["counts"][0][used] == 0])
    if len(lost):
        stays = ~np.isin(text_of, lost)
        used, text_of = used[stays], text_of[stays]
        times = np.bincount(used, minlength=len(known))
        sound["times"] = np.bincount(sound["links"], times[sound["word"]], len(sound["pairs"])).astype(np.int64)
        for i in lost.tolist():
            words[i] = []
    out = {name: np.bincount(text_of, sound["counts"][i][used], len(texts)).astype(np.int64) for i, name in enumerate(COUNTS)}
    groups = sound["groups"]
    return out | {"groups": [keep(";".join(map(groups.__getitem__, w))) if w else "" for w in words],
                  "words": [packed(x) for x in (np.bincount(text_of, minlength=len(texts)), used, sound["counts"][3], sound["links"])],
                  "pairs": sound["pairs"], "times": sound["times"]}


def align_tokens(docs: DataFrame, ranks_file: str | None = None, model_file: str | None = None, id_col: str = "doc_id",
                 text: str = "text", keep: Callable[[str], str] = str) -> DataFrame:
    """Where a byte-level and a piece tokenizer (``a`` and ``b``) cut each text alike, and how usual its links are.

    Tokens are intervals of bytes.  Overlapping ones form groups, which end
    where both tokenizers end a token; two tokens that overlap are a link.  The
    count of an id pair is the number of its links in all texts.

    Returns a row per document: ``id_col``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their b-id,
    ties included), ``count_sum`` (over its links) and ``groups``, written like
    ``a1,a2|b1;a3|b2,b3``.  Groups take more room than the text, so ``keep``
    can replace them, by a digest for example.

    Texts that are null, empty or not given back byte for byte by both
    tokenizers have no tokens: zeros and an empty ``groups``.  Repeated rows
    and null ids are treated like others; an empty table gives an empty
    result.  Other columns are not read.

    Texts are aligned in blocks, each different word once.  A block keeps the
    links of its words as places in its own list of id pairs, and only these
    lists meet the counts of all texts.
    """
    context, folder = docs.sparkSession.sparkContext, os.environ.get("TOKENIZER_DIR", "")
    files = context.broadcast((Path(ranks_file or os.path.join(folder, BYTE_RANKS)).read_bytes(),  # two vocabulary files
                               Path(model_file or os.path.join(folder, PIECE_MODEL)).read_bytes()))
    id_type = docs.schema[id_col].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*files.value)
        for block in blocks(batches, "text", BLOCK_BYTES):
            found = _aligned(block.column("text").to_pylist(), pair, keep)
            columns = {"ids": block.column("id"), **{name: pa.array(values) for name, values in found.items()}}
            types = [block.column("id").type, *[pa.int32()] * 4, pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c.cast(t))
                                              for c, t in zip(columns.values(), types)], list(columns))

    numbers = ", ".join(f"{name} array<int>" for name in COUNTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        align, f"ids array<{id_type}>, {numbers}, groups array<string>, words array<binary>, pairs array<long>, times array<long>")
    aligned = staged(texts.withColumn("block", F.monotonically_increasing_id()), "aligned-texts")
    listed = aligned.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "seen")).select(
        "block", "place", F.col("seen.pairs").alias("pair"), F.col("seen.times").alias("times"))
    totals = listed.groupBy("pair").agg(F.sum("times").alias("n"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # as many rows as the other vocabulary at most
    totals = totals.withColumn("best", F.col("n") == F.max("n").over(same_b))
    judged = listed.select("block", "place", "pair").join(totals, "pair").select(F.col("block").alias("of"), "place", "n", "best")

    def count(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("place").to_numpy()
        n, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        n[place], best[place] = pairs.column("n").to_numpy(), pairs.column("best").to_numpy()
        flat = {name: texts.column(name).combine_chunks().flatten() for name in texts.column_names if name != "block"}
        per_text, words, per_word, links = map(unpacked, flat["words"].to_pylist())
        of_text = []
        for values in (best, n):
            sums = np.r_[0, np.cumsum(values[links])]  # of the words, whose links follow each other
            ends = np.cumsum(per_word)
            sums = np.r_[0, np.cumsum((sums[ends] - sums[ends - per_word])[words])]  # of the texts
            ends = np.cumsum(per_text)
            of_text.append(sums[ends] - sums[ends - per_text])
        return pa.table([flat["ids"], *(flat[name].cast(pa.int64()) for name in COUNTS), *map(pa.array, of_text), flat["groups"]],
                        [id_col, *COUNTS, "n_best", "count_sum", "groups"])

    longs = ", ".join(f"{name} long" for name in (*COUNTS, "n_best", "count_sum"))
    blocks_of = aligned.drop("pairs", "times").groupBy("block")
    return blocks_of.cogroup(judged.groupBy("of")).applyInArrow(count, f"`{id_col}` {id_type}, {longs}, groups string")
