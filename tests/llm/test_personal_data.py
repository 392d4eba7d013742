"""Spans equal those of plain regular expressions over the whole text."""

import random
import re

import pytest

from starsight.llm import personal_data as pd_


def by_patterns(text):
    """The four basic kinds, leftmost and non-overlapping; matches that fail a check are dropped."""
    def digits(s):
        return re.sub(r"\D", "", s)

    def card(s):
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits(s)[::-1]))
        return 13 <= len(digits(s)) <= 19 and total % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", card),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, ok) in rules.items()
            for m in re.finditer(pattern, text) if ok(m[0])]


def test_equals_patterns_on_random_texts():
    random.seed(5)
    automaton = pd_.build_automaton()
    parts = ["a", ".", "@", "b.c", "+", "1", "255", "256", "-", " ", "(", ")", "é",
             "4532015112830366", "4000 0000 0000 0002", "x@y.de", "10.0.0.1", "+49 151 12345678"]
    for _ in range(20_000):
        text = "".join(random.choice(parts) for _ in range(random.randrange(14)))
        found = [s for s in pd_.find_spans(text, automaton) if s[0] in pd_.KINDS[:4]]
        assert found == by_patterns(text), text


def test_added_kinds_and_masking():
    # Made-up credentials and addresses.
    text = 'token = "deadbeef42" at ftp://me:pw@host.example/x, mail a@b.org. No account here.'
    spans = pd_.find_spans(text, pd_.build_automaton())
    assert {text[a:b] for k, a, b in spans if k == "account"} == {"deadbeef42"}
    assert [text[a:b] for k, a, b in spans if k == "login"] == ["ftp://me:pw@host.example/x,"]
    assert pd_.mask_spans(text, spans) == (
        'token = "[ACCOUNT]" at [LOGIN] mail [EMAIL]. No account here.')


# Made-up credentials and account numbers.
@pytest.mark.parametrize("text, value", [
    ('{"token": "04dbebab91ab", "n": 1}', "04dbebab91ab"),
    ('{"password": "p@ss, \\"w0rd\\"!", "n": 1}', 'p@ss, \\"w0rd\\"!'),
    (r'"{\"secret\": \"ab$12345\", \"n\": 1}"', "ab$12345"),
    ("{'api_key' : 'k-12345678'}", "k-12345678"),
    ("IBAN: DE89 3704 0044 0532 0130 00 and more", "DE89 3704 0044 0532 0130 00"),
    ("IBAN AT61 1904 3002 3457 3201 and more", "AT61 1904 3002 3457 3201"),
    ("iban = gb82 west 1234 5698 7654 32.", "gb82 west 1234 5698 7654 32"),
    ("IBAN: DE00 3704 0044 0532 0130 00, more", "DE00 3704 0044 0532 0130 00"),
    ("Account: 1234 5678 9012 is closed", "1234 5678 9012"),
    ("User ID: ab12345, seen", "ab12345"), ("Customer ID: 00123456.", "00123456"),
    ("apiKey=Zx81Zx81&page=2", "Zx81Zx81"), ("\u0130\u0130 API-Key: Zx81Zx81", "Zx81Zx81"),
    ("password: $ecr&t,99! (old)", "$ecr&t,99!"), ("(PassWord: h.u/n+t)", "h.u/n+t"),
    ("<p>token: deadbeef42</p>", "deadbeef42"), ('token = "deadbeef42', "deadbeef42"),
    ("Account: https://host.example/x", None), ("token::kind_of_token", None),
    ("the account holder was there", None), ("accounts: all of them", None),
    ("token:\u8fd9\u662f\u4e00\u4e2a\u5f88\u957f\u7684", None),
])
def test_spellings_of_account_values(text, value):
    found = [text[a:b] for k, a, b in pd_.find_spans(text, pd_.build_automaton())
             if k == "account"]
    assert found == ([] if value is None else [value])


def test_odd_rows(odd_docs, no_docs):
    rows = pd_.find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r.spans for r in rows)
    assert pd_.find_personal_data(no_docs).count() == 0
    masked = pd_.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns
    assert masked.exceptAll(odd_docs).count() == 0
