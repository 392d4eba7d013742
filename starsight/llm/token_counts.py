"""Token counts from a tokenizer compiled into a finite-state transducer.

The tokenizer is a BPE vocabulary whose words end in a marked symbol. Its transducer reads a word
symbol by symbol; each transition carries the number of tokens that become certain with it, so no
token is ever built. A state holds the places where the last certain token may end, each with the
symbols read since: a token that spans the end of what was read must begin at one of them. By the
pair rule of BPE, a token may follow another exactly if the two alone encode to themselves, so
one step decides which place the next token extends. Transitions are compiled when first used.

White space ends a word and puts the transducer back into its start state. A chunk of a text thus
acts as a short map: an open word at its head, a count, and an open word at its tail. Long texts
are counted by chunk, and the maps composed in a tree, which gives the same count as one pass.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starsight.llm.batches import id_and_text, slices, with_id

CHUNK = 1 << 18
KNOWN_WORDS = 400_000
KNOWN_STATES = 250_000

_ASCII_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
#: White space as Unicode defines it. ``str.split`` also splits at the four separators below.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def shown_bytes() -> dict[int, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and every other
    byte as the next character from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class Transducer:
    """Counts the tokens of words, given as strings of byte-level symbols."""

    def __init__(self, merges: list[tuple[str, str]], end: str):
        self.end = end
        self.ranks = {tuple(pair): i for i, pair in enumerate(merges)}
        self.tokens = {a + b for a, b in merges}
        bare = {t.removesuffix(end) for t in self.tokens}
        self.prefixes = {t[:i] for t in bare for i in range(1, len(t) + 1)}
        self.follows: dict[tuple[str | None, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.states: list[tuple] = [((("", None, 0)),)]
        self.number = {self.states[0]: 0}
        self.step: list[dict[str, tuple[int, int]]] = [{}]
        self.last: list[dict[str, int]] = [{}]

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.end):
            bare = token.removesuffix(self.end)
            return [*bare[:-1], bare[-1] + self.end]
        return list(token)

    def merge(self, symbols: list[str]) -> list[str]:
        """The tokens of a short sequence of symbols, merged one pair at a time."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def _may_follow(self, left: str | None, right: str) -> bool:
        key = left, right
        if (ok := self.follows.get(key)) is None:
            if len(self.follows) > KNOWN_STATES:
                self.follows.clear()
            both = ([left] if left else []) + [right]
            ok = self.follows[key] = self.merge([s for t in both for s in self._symbols(t)]) == both
        return ok

    def _extend(self, state: int, symbol: str) -> tuple[str, int]:
        """The token that ends with ``symbol``, and how many tokens stand up to its end."""
        for since, before, count in self.states[state]:
            token = since + symbol
            if (not since or token in self.tokens) and self._may_follow(before, token):
                return token, count + 1
        raise ValueError(f"no token ends with {symbol!r}")

    def _compile_step(self, state: int, symbol: str) -> tuple[int, int]:
        token, count = self._extend(state, symbol)
        places = [(since + symbol, before, n) for since, before, n in self.states[state]
                  if since + symbol in self.prefixes]
        places.append(("", token, count))
        certain = min(n for _, _, n in places)
        target = tuple((since, before, n - certain) for since, before, n in places)
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
            self.step.append({})
            self.last.append({})
        found = self.step[state][symbol] = self.number[target], certain
        return found

    def count(self, word: str) -> int:
        """The number of tokens of one word."""
        if len(self.states) > KNOWN_STATES:
            self._reset()
        step, state, total = self.step, 0, 0
        for symbol in word[:-1]:
            state, certain = step[state].get(symbol) or self._compile_step(state, symbol)
            total += certain
        final = self.last[state].get(word[-1])
        if final is None:
            final = self.last[state][word[-1]] = self._extend(state, word[-1] + self.end)[1]
        return total + final


class ChunkMap(NamedTuple):
    """What a chunk does to the count: ``tail`` is None where the chunk has no white space and
    is all ``head``."""
    head: str
    count: int
    tail: str | None


class TokenCounter(dict):
    """The number of tokens of each word seen, and of whole texts."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a ``tokenizers`` file with a byte-level BPE model that
        drops white space and marks word ends."""
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in model["merges"]]
        self.transducer = Transducer(merges, model["end_of_word_suffix"])
        self.library = Tokenizer.from_str(definition)
        self.shown = shown_bytes()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def __missing__(self, word: str) -> int:
        parts = self.special.split(word) if self.special else [word]
        n = sum(map(self._count_plain, parts[::2])) + len(parts) // 2
        if len(word) <= 64:
            self[word] = n
        return n

    def _count_plain(self, word: str) -> int:
        if word.isascii():
            pieces = [p.translate(self.shown) for p in _ASCII_PIECE.findall(word.lower())]
        else:
            word = self.library.normalizer.normalize_str(word)
            pieces = [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(word)]
        return sum(map(self.transducer.count, pieces))

    def _words(self, text: str) -> list[str]:
        if any(c in text for c in _SEPARATORS):
            return [w for w in _SPACE.split(text) if w]
        return text.split()

    def map_chunk(self, chunk: str) -> ChunkMap:
        """The map of a chunk, which may begin and end inside a word."""
        if not (first := _SPACE.search(chunk)):
            return ChunkMap(chunk, 0, None)
        end = len(chunk)
        while not _SPACE.match(chunk[end - 1]):
            end -= 1
        inner = sum(map(self.__getitem__, self._words(chunk[first.end():end])))
        return ChunkMap(chunk[:first.start()], inner, chunk[end:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row; composition is associative."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.count, left.tail + right.head)
        word = left.tail + right.head
        return ChunkMap(left.head, left.count + (self[word] if word else 0) + right.count,
                        right.tail)

    def count_text(self, text: str, chunk: int = CHUNK) -> int:
        """The number of tokens of a whole text."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        if len(text) <= chunk:
            return sum(map(self.__getitem__, self._words(text)))
        maps = [self.map_chunk(text[i:i + chunk]) for i in range(0, len(text), chunk)]
        while len(maps) > 1:
            pairs = zip(maps[::2], maps[1::2], strict=False)
            maps = [self.compose(a, b) for a, b in pairs] + maps[len(maps) & ~1:]
        return maps[0].count + sum(self[w] for w in (maps[0].head, maps[0].tail) if w)


@lru_cache(maxsize=1)
def _counter(definition: Broadcast) -> TokenCounter:
    """One counter per Python worker and tokenizer, which keeps the words of its earlier tasks."""
    return TokenCounter(definition.value)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    A null or empty text has no bytes and no tokens. Repeated rows are kept, other columns are
    ignored, an empty table gives an empty result. The tokenizer's file is read once and sent to
    the tasks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for part in slices(batches):
            texts = part.column("text")
            counts = [counter.count_text(t) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(counts, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        count, with_id(docs, id_col, "n_bytes bigint, n_tokens bigint"))
