"""Byte-level BPE by replaying all merges over the distinct words of the corpus.

The words of all texts are counted first. The frequent ones, a table of bounded size, are encoded once
and sent to all workers. Texts are then split into words, and known words are looked up. Words are
encoded together: those of the table, or the rare ones that are new in a slice of texts, are
laid out one after the other, and an inverted index lists the positions of each possible merge, in rank
order. In each step every word takes its first merge of the index, all words at once; this touches
only the neighbours of the merged pairs, whose new pairs enter the index. A very long word has an
index of its own, from which it takes all positions of a merge in one step.

Splitting first cuts a text before each single blank that a visible character follows. The split
pattern always starts a word there, so the pieces can be split and encoded alone; few distinct
ones make up most of a corpus. Texts with other blanks are split by the pattern as a whole.
"""

from __future__ import annotations

import base64
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm.batches import id_and_text, slices, with_id
from starsight.operators.ordering import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers, and how many of them are the corpus's most frequent ones.
CACHE_ENTRIES, COMMON_PIECES = 700_000, 300_000
#: Words that share one inverted index, and the bytes above which a word has its own.
WORDS_AT_ONCE, LONG_WORD = 8_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The token of each rank from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_PIECE = re.compile(" ?[^ ]+")
_LOOSE_BLANK = re.compile(r" (?=\s|$)")


def cut_at_blanks(text: str) -> list[str]:
    """The pieces of a text that can be split into words alone: each but the first begins with a
    blank. A text where white space or nothing follows a blank is one piece."""
    if _LOOSE_BLANK.search(text):
        return [text]
    return _PIECE.findall(text)


class Encoder:
    """Encodes texts by a rank table; remembers the pieces it has seen, within a bound."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN,
                 common: dict[str, bytes] | None = None):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pattern = regex.compile(pattern)
        self.width = len(self.tokens) + 1
        #: left token * width + right token -> the token that they merge into
        self.merges = {
            ranks[token[:i]] * self.width + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.merged = np.array([self.merges[pair] for pair in self.pairs.tolist()], np.int64)
        self.of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        self.vocabulary = pa.array(self.tokens, pa.binary())
        #: Pieces and their ids: those that always stay, those of late, and those known before.
        self.common = common or {}
        self.known = dict(self.common)
        self.before: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [cut_at_blanks(text) for text in texts]
        if len(self.known) > (CACHE_ENTRIES + len(self.common)) // 2:
            self.before, self.known = self.known, dict(self.common)
        known, before = self.known, self.before
        new = set(filterfalse(known.__contains__, chain.from_iterable(cut)))
        again = new & before.keys()  # what is still in use stays, the rest goes next time
        known.update(zip(again, map(before.__getitem__, again), strict=True))
        new -= again
        self._learn(new)
        find = known.__getitem__
        out = [np.frombuffer(b"".join(map(find, pieces)), np.int32) for pieces in cut]
        for piece in new:
            if len(piece) > 64:
                known.pop(piece, None)
        return out

    def _learn(self, pieces: set[str]) -> None:
        known = self.known
        split = {piece: self.pattern.findall(piece) for piece in pieces}
        words = list({word for found in split.values() for word in found if word not in known})
        known.update(zip(words, self.replay([w.encode() for w in words]), strict=True))
        for piece, found in split.items():
            if len(found) != 1:
                known[piece] = b"".join([known[w] for w in found])

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers, merges applied in rank order over all."""
        ids = [self.ranks.get(word) for word in words]
        ids = [None if rank is None else rank.to_bytes(4, sys.byteorder) for rank in ids]
        rest = [i for i, found in enumerate(ids) if found is None]
        short = [i for i in rest if len(words[i]) <= LONG_WORD]
        for start in range(0, len(short), WORDS_AT_ONCE):
            some = short[start:start + WORDS_AT_ONCE]
            for i, found in zip(some, self._merge_all([words[i] for i in some]), strict=True):
                ids[i] = found
        for i in rest:
            if ids[i] is None:
                ids[i] = self._merge_long(words[i])
        return ids

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1. Negative tokens merge with nothing."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def _merge_all(self, words: list[bytes]) -> list[bytes]:
        sizes = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(sizes)
        symbol = self.of_byte[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        symbol[ends - 1] = -1  # no pair reaches across the end of a word
        word = np.repeat(np.arange(len(words)), sizes)
        before = np.arange(-1, len(symbol) - 1)
        after = np.minimum(before + 2, len(symbol) - 1)
        merge_at = self._merge_of(symbol, symbol[after])
        first = np.empty(len(words), np.int64)
        # The index: merges in the upper half of each number, their positions in the lower one.
        at = np.flatnonzero(merge_at >= 0)
        index = merge_at[at] << 32 | at
        while len(index):
            index.sort()
            at = index & 0xFFFFFFFF
            first[word[at[::-1]]] = at[::-1]  # the entry that comes first is written last
            now = at[first[word[at]] == at]
            gone, left = after[now], before[now]
            right = after[gone]
            symbol[now], symbol[gone], merge_at[gone] = merge_at[now], -2, -1
            after[now], before[right] = right, now
            touched = np.concatenate([now, left])
            new = merge_at[touched] = self._merge_of(symbol[touched], symbol[after[touched]])
            index = np.concatenate([index[merge_at[at] == index >> 32],
                                    (new << 32 | touched)[new >= 0]])
        kept = symbol >= 0
        stops = np.concatenate([[0], np.cumsum(kept)[ends - 1]]) * 4
        ids, stops = symbol[kept].astype(np.int32).tobytes(), stops.tolist()
        return [ids[a:b] for a, b in zip(stops, stops[1:], strict=False)]

    def _merge_long(self, word: bytes) -> bytes:
        get, width = self.merges.get, self.width
        symbol = [*self.of_byte[np.frombuffer(word, np.uint8)].tolist(), -1]
        merge_at = [*(get(a * width + b, -1) for a, b in pairwise(symbol)), -1]
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        index: dict[int, list[int]] = {}
        for at, merge in enumerate(merge_at):
            if merge >= 0:
                index.setdefault(merge, []).append(at)
        queue = list(index)
        heapify(queue)
        while queue:
            merge = heappop(queue)
            positions = index.pop(merge)
            positions.sort()
            for i, at in enumerate(positions):
                if merge_at[at] != merge:
                    continue
                gone, left = after[at], before[at]
                right = after[gone]
                symbol[at], symbol[gone], merge_at[gone] = merge, -2, -1
                after[at], before[right] = right, at
                new = merge_at[at] = get(merge * width + symbol[right], -1)
                if new >= 0:
                    if new in index:
                        index[new].append(at)
                    else:
                        index[new] = [at]
                        heappush(queue, new)
                near = merge_at[left] = get(symbol[left] * width + merge, -1)
                if near >= 0:
                    if near in index:
                        index[near].append(left)
                    else:
                        index[near] = [left]
                        heappush(queue, near)
                lower = 0 <= new < merge or 0 <= near < merge
                if lower and i + 1 < len(positions):  # the lower merge comes first
                    if merge not in index:
                        heappush(queue, merge)
                    index.setdefault(merge, []).extend(positions[i + 1:])
                    break
        left_over = np.array(symbol, np.int32)
        return left_over[left_over >= 0].tobytes()

    def decode(self, ids: list[np.ndarray]) -> pa.Array:
        """The bytes that each sequence of ids stands for."""
        ends = np.cumsum([0, *map(len, ids)])
        tokens = self.vocabulary.take(pa.array(np.concatenate(ids)))
        _, offsets, data = tokens.buffers()
        stops = np.frombuffer(offsets, np.int32)[ends]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(stops), data])


@lru_cache(maxsize=1)
def _encoder(ranks: Broadcast, pattern: str, common: Broadcast | None = None) -> Encoder:
    """One encoder per Python worker and table, which keeps the words of its earlier tasks."""
    return Encoder(ranks.value, pattern, common and common.value)


def common_pieces(texts: DataFrame, ranks: Broadcast, pattern: str) -> dict[str, bytes]:
    """The most frequent pieces of all texts with their ids, at most ``COMMON_PIECES``.

    Every task counts its pieces and reports those that repeat. A histogram of the totals tells how
    often a piece must occur to belong to the table, so that no task ever sorts all pieces.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                if len(pieces := cut_at_blanks(text)) > 1:  # else it may be a whole text
                    found.update(pieces)
            if len(found) > CACHE_ENTRIES:
                found = Counter({piece: n for piece, n in found.items() if n > 1 and len(piece) <= 64})
        often = [(piece, n) for piece, n in found.items() if n > 1 and len(piece) <= 64]
        pieces, times = zip(*often, strict=True) if often else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(times, pa.int64())],
                                         ["piece", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value, pattern)
        for batch in batches:
            ids = encoder.encode(batch.column("piece").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece"), pa.array([x.tobytes() for x in ids])], ["piece", "ids"])

    counts = materialize(texts.select("text").mapInArrow(count, "piece string, n bigint").groupBy(
        "piece").agg(F.sum("n").alias("n")))
    size = F.floor(F.log2("n") * 4)
    least, held = None, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > COMMON_PIECES:
            break
        least = row["size"]
    if least is None:
        return {}
    return {r.piece: bytes(r.ids) for r in counts.where(size >= least).select("piece").mapInArrow(
        encode, "piece string, ids binary").collect()}


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """One row per document: its id, its token ``ids``, and ``decoded``, the bytes that the ids
    decode to.

    A null or empty text has no ids. Repeated rows are kept, other columns are ignored, an empty
    table gives an empty result. Texts are read twice. The rank file is read once on Spark's driver and sent along: it
    holds one line per token, whatever the size of the corpus.
    """
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(read_ranks(ranks_path))
    texts = id_and_text(docs, id_col, text_col)
    common = context.broadcast(common_pieces(texts, ranks, pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern, common)
        for part in slices(batches):
            ids = encoder.encode(part.column("text").to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                 encoder.decode(ids)],
                [id_col, "ids", "decoded"])

    return texts.mapInArrow(
        encode, with_id(docs, id_col, "ids array<int>, decoded binary"))
