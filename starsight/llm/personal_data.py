"""Personal data in texts: anchors found by Aho-Corasick, expanded by local parsers.

One automaton pass over a text finds the places where personal data can be: at-signs, digits,
plus signs, URL schemes and words that announce an identifier ("account", "token", ...). A small
deterministic parser then walks outwards from each anchor to the boundaries of the item and
validates it. Texts without anchors cost one pass of the automaton and nothing else.

Kinds, in the order in which spans are returned:

* ``email``, ``ip`` (four parts of at most 255), ``card`` (13 to 19 digits that pass the Luhn
  check), ``phone`` (international, 9 to 15 digits);
* ``login``: a web address with a user name or password before its host;
* ``account``: the value that follows an identifier word, in any case and with or without quotes,
  and ``:``, ``=`` or ``#``. It has 6 characters at least and is what stands in quotes, an IBAN or
  a number printed in groups, or else all up to a blank, the next field or closing punctuation.
  An IBAN with right check digits needs no sign before it.

Spans are code point offsets, end exclusive, and never overlap within a kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm.batches import id_and_text, slices, with_id

KINDS = ("email", "ip", "card", "phone", "login", "account")
#: In lower case; a blank stands for any way of joining two words.
IDENTIFIER_WORDS = ("account", "api key", "customer id", "iban", "passport", "password", "secret",
                    "ssn", "token", "user id", "user name")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/@:]+(?::[^\s/@]*)?)@[A-Za-z0-9.-]+[^\s\"'<>]*")
_SIGN = re.compile(r"(?:\\?[\"'`])?\s{0,3}(=>|:=|==|[:=#])?\s{0,3}")
_QUOTED = re.compile(r"(\\?[\"'`])((?:(?!\1)(?:\\.|[^\\\n])){6,})\1(?!\w)")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ \xa0-]?[A-Za-z0-9]){11,30}")
_GROUPED = re.compile(
    r"(?:[A-Z]{2}[0-9]{2}(?:[ \xa0-][A-Z0-9]{4}){2,7}(?:[ \xa0-][A-Z0-9]{1,3})?"
    r"|[0-9]{2,5}(?:[ \xa0-][0-9]{2,5})+)(?![A-Za-z0-9])")
#: Characters of scripts that part words by blanks, up to a closing quote, a tag or the next field.
_PLAIN = re.compile(
    r"(?![=:]|[A-Za-z]+://)(?:(?![\"'`][,;:)\]}>]|</?[A-Za-z]|[,;&][\"']?[\w.-]{1,40}[\"']?[=:])"
    r"[!-~\xa1-\u06ff])+")
_CLOSING = ".,;:)]}>\"'`\\"


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for c in "0123456789":
        automaton.add_word(c, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    automaton.add_word("://", ("scheme", 3))
    for word in IDENTIFIER_WORDS:
        for form in {word.replace(" ", joint) for joint in (" ", "_", "-", "")}:
            automaton.add_word(form, ("identifier", len(form)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans of one text, by kind in the order of ``KINDS``, then by start."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)
    # This dotted capital is the only letter whose lower case has another length.
    for last, (anchor, size) in automaton.iter(text.replace("\u0130", "i").lower()):
        at = last - size + 1
        if anchor == "digit":
            if at >= done["ip"]:
                _dotted_numbers(text, at, found["ip"], done)
            if at >= done["card"]:
                _card(text, at, found["card"], done)
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                found["email"].append((start, m.end()))
                done["email"] = m.end()
        elif anchor == "plus":
            if m := _PHONE.match(text, at):
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    found["phone"].append(m.span())
        elif anchor == "scheme":
            if at >= done["login"] and (m := _LOGIN.match(text, at)):
                start = at
                while start > done["login"] and text[start - 1].isalpha():
                    start -= 1
                found["login"].append((start, m.end()))
                done["login"] = m.end()
        elif at >= done["account"] and not (at and (text[at - 1].isalnum())):
            if span := _value(text, last + 1):
                found["account"].append(span)
                done["account"] = span[1]
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _dotted_numbers(text: str, at: int, found: list, done: dict) -> None:
    """Numbers joined by single dots, taken four at a time from the left."""
    m = _DOTTED.match(text, at)
    done["ip"] = m.end()
    parts = m[0].split(".")
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        size = sum(map(len, four)) + 3
        values = [p.lstrip("0") or "0" for p in four]
        if all(len(v) <= 3 and int(v) <= 255 for v in values):
            found.append((at, at + size))
        at += size + 1


def _card(text: str, at: int, found: list, done: dict) -> None:
    m = _SPACED_DIGITS.match(text, at)
    if m is None:
        done["card"] = at + 1
        return
    done["card"] = m.end()
    digits = m[0].replace(" ", "").replace("-", "")
    if 13 <= len(digits) <= 19 and luhn(digits):
        found.append(m.span())


def _value(text: str, at: int) -> tuple[int, int] | None:
    """The value after an identifier word that ends at ``at``."""
    sign = _SIGN.match(text, at)
    start = sign.end()
    if sign[1] and (m := _QUOTED.match(text, start)):
        return m.span(2)
    if text[start:start + 1] in ("'", '"', "`"):
        start += 1
    if end := _iban_end(text, start):
        return start, end
    if not sign[1]:
        return None
    plain, grouped = _PLAIN.match(text, start), _GROUPED.match(text, start)
    end = max(start + len(plain[0].rstrip(_CLOSING)) if plain else start,
              grouped.end() if grouped else start)
    return (start, end) if end - start >= 6 else None


def _iban_end(text: str, start: int) -> int | None:
    """The end of the longest IBAN from ``start`` whose check digits are right."""
    m = _IBAN.match(text, start)
    for end in range(m.end(), start + 14, -1) if m else ():
        if text[end - 1].isalnum() and not text[end:end + 1].isalnum():
            number = re.sub("[^A-Za-z0-9]", "", text[start:end])
            if len(number) >= 15 and int("".join(
                    str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
                return end
    return None


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end).

    A null or empty text has no spans. Other columns are ignored; repeated rows are kept. An
    empty table gives an empty result.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for part in slices(batches):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in
                      find_spans(text, automaton)] for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(spans, pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                [id_col, "spans"])

    schema = with_id(docs, id_col, "spans array<struct<kind:string,start:bigint,end:bigint>>")
    return id_and_text(docs, id_col, text_col).mapInArrow(scan, schema)


def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans by one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` masked; nulls stay null."""
    @F.pandas_udf("string")
    def masked(texts):
        automaton = build_automaton()
        return texts.map(lambda t: t if t is None else mask_spans(t, find_spans(t, automaton)))

    return docs.withColumn(text_col, masked(docs[text_col]))
