"""Personal data in text: patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IPv4 addresses, payment card and phone numbers.
A person's number or address often returns in a form that no pattern accepts:
without its plus sign, with other separators, or only the part before the @.
The field labels such tokens.  It sees every number and every address-like word
(with a digit or sign in it, or equal to the name in an address of the same text) of every document.
Neighbouring tokens share a chain potential; tokens with the same characters,
however far apart, share a skip potential; loopy belief propagation makes the
labels of one document agree.  What the patterns found is given.

A token that no pattern accepts is taken as a lookalike unless something speaks for it: a
link to a find, or words before it that mostly stand before finds of that kind.
It never gets a kind that its characters rule out, such as a card number with a wrong
check digit.  Where nothing speaks for any token of a text, all labels are none
without inference.

The unary and skip potentials are log odds counted on a bounded sample of texts
that the patterns have labelled.

Odd input: a NULL text counts as empty and holds nothing; equal texts get equal
spans; positions count code points, ends exclusive.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, str, int]

_LOCAL_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(
    r"(?<!\w)\+?[0-9](?:[\x20().-]{0,2}[0-9])+(?!\w)"
    r"|(?<![\w.%+-])(?=[0-9._%+-]*[A-Za-z])[A-Za-z]*[0-9._%+-][A-Za-z0-9._%+-]*[A-Za-z0-9](?!\w)"
)
_WORD = re.compile(r"[^\W\d_]+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LETTER = re.compile("[A-Za-z]")
_LOOKALIKE = np.array([25, 0.5, 0.5, 0.5, 0.5])
ORDINARY_TEXTS = 10
Node = tuple[int, int, str | None, set[str]]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All pattern finds as (start, kind, end), leftmost first within a kind."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, "email", domain.end()))
            done = domain.end()
        else:
            done = max(done, start)
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), "card", m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), "phone", m.end()))
    return spans


def _keys(token: str, kind: str | None = None) -> set[str]:
    """What makes two tokens similar: the same digits, the same last nine digits, or the same name before an @."""
    digits = _NOT_DIGIT.sub("", token)
    if kind == "email":
        return {token.partition("@")[0].lower()}
    if kind == "ip" or token.count(".") == 3 and not token.strip("0123456789."):
        return {token}
    if len(digits) >= 9 and not _LETTER.search(token):
        return {digits, digits[-9:]}
    return {token.strip(".-_%").lower()}


def _shape(token: str) -> str:
    digits = len(_NOT_DIGIT.sub("", token))
    signs = "".join(sign for sign in "@." if sign in token.strip(".")) + ("+" if token[:1] == "+" else "")
    return f"{'w' if _LETTER.search(token) else '#'}{min(digits, 20)}{signs}"


def _possible(token: str) -> list[bool]:
    """Whether the characters of a token allow each of ``KINDS``."""
    digits = _NOT_DIGIT.sub("", token)
    number = not _LETTER.search(token)
    parts = token.split(".")
    ip = number and len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    card = number and 12 <= len(digits) <= 19 and _luhn(digits)
    return [_LOCAL_CHARS.issuperset(token), ip, card, number and 9 <= len(digits) <= 15]


def _words_before(text: str, start: int) -> list[str]:
    return _WORD.findall(text[max(0, start - 60) : start].lower())[-2:]


def _open_tokens(text: str, base: list[Span], ordinary: frozenset[str] = frozenset()) -> list[Node]:
    """Numbers and address-like words outside the finds, in text order."""
    found = {(m.start(), m.end()) for m in _TOKEN.finditer(text)}
    names = {text[start:end].partition("@")[0].lower() for start, kind, end in base if kind == "email"}
    names = {name for name in names if name.isalpha() and len(name) > 2 and name not in ordinary}
    if names:  # one or two letters are no name
        found |= {(m.start(), m.end()) for m in _WORD.finditer(text) if m[0].lower() in names}
    taken, i, reach, nodes = sorted((start, end) for start, _, end in base), 0, 0, []
    for start, end in sorted(found):
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if start >= reach:
            nodes.append((start, end, None, _keys(text[start:end])))
    return nodes


class SkipChainField:
    """Labels open tokens by loopy belief propagation; label 0 is none, then ``KINDS``."""

    def __init__(
        self,
        shapes: dict[str, np.ndarray],
        before: dict[str, np.ndarray],
        ordinary: frozenset[str],
        same: float,
        near: float = 0.1,
        rounds: int = 8,
    ):
        self.shapes, self.before, self.ordinary = shapes, before, ordinary
        self.same, self.near, self.rounds = same, near, rounds
        self.unseen = np.log(_LOOKALIKE / _LOOKALIKE.sum())

    def _unary(self, text: str, start: int, end: int) -> np.ndarray:
        """Log odds of each label from a token's shape and the words before it."""
        odds = self.shapes.get(_shape(text[start:end]), self.unseen).copy()
        for word in _words_before(text, start):
            if word in self.before:
                odds += self.before[word]
        odds[1:][~np.array(_possible(text[start:end]))] = -50.0
        return odds

    def find(self, text: str, base: list[Span]) -> list[Span]:
        """What the field adds to the pattern finds of a text."""
        tokens = _open_tokens(text, base, self.ordinary)
        given = [(start, end, kind, _keys(text[start:end], kind)) for start, kind, end in base]
        known = set().union(*(node[3] for node in given))
        odds = {start: self._unary(text, start, end) for start, end, _, _ in tokens}
        # messages from tokens that lean to none lean there too, and a neighbour adds ``near`` at most
        if not any(node[3] & known or odds[node[0]][1:].max() + 2 * self.near >= odds[node[0]][0] for node in tokens):
            return []
        return self._label(sorted(given + tokens, key=lambda n: (n[0], n[2] or "")), odds)

    def _label(self, nodes: list[Node], odds: dict[int, np.ndarray]) -> list[Span]:
        if len(nodes) == 1:
            best = int(odds[nodes[0][0]].argmax())
            return [(nodes[0][0], KINDS[best - 1], nodes[0][1])] if best else []
        size = len(KINDS) + 1
        unary = np.zeros((len(nodes), size))
        last: dict[str, int] = {}
        edges: dict[tuple[int, int], float] = defaultdict(float)
        for i, (start, _, kind, keys) in enumerate(nodes):
            if kind:
                unary[i] = -50.0
                unary[i, KINDS.index(kind) + 1] = 0.0
            else:
                unary[i] = odds[start]
            if i:
                edges[i - 1, i] += self.near
            for key in keys:
                if key in last:
                    edges[last[key], i] = self.same
                last[key] = i
        ends = np.array(list(edges))
        both = np.concatenate([ends, ends[:, ::-1]])
        weight = np.exp(np.tile(list(edges.values()), 2))[:, None]
        back = np.roll(np.arange(len(both)), len(ends))
        messages = np.zeros((len(both), size))
        for _ in range(self.rounds):
            belief = unary.copy()
            np.add.at(belief, both[:, 1], messages)
            out = belief[both[:, 0]] - messages[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            out = np.log(out.sum(axis=1, keepdims=True) + (weight - 1) * out)
            messages = 0.5 * messages + 0.5 * (out - out.max(axis=1, keepdims=True))
        belief = unary.copy()
        np.add.at(belief, both[:, 1], messages)
        best = belief.argmax(axis=1)
        return [(n[0], KINDS[b - 1], n[1]) for n, b in zip(nodes, best, strict=True) if b and n[2] is None]


def train(docs: DataFrame, text_col: str = "text", rows: int = 2000, seed: int = 23) -> SkipChainField:
    """Counts the potentials on at most ``rows`` texts that hold a digit, chosen by hash.

    A token's unary potential is the log odds of each label among tokens of its
    shape, limited because patterns never label some forms, plus the log odds that the words before it
    stand before a find and not before another token.  The skip potential is the log
    odds that two tokens with a common key carry the same label.  Words of ``ORDINARY_TEXTS``
    texts are ordinary ones, also where an address has them as its name.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9]"))
    sample = texts.orderBy(F.xxhash64("text", F.lit(seed)), "text").limit(rows).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            seen: dict[tuple[str, str, int], int] = defaultdict(int)
            for text in pdf["text"]:
                base = pattern_spans(text)
                by_key: dict[str, str] = {}
                for start, kind, end in base:
                    for key in _keys(text[start:end], kind):
                        if key in by_key:
                            seen["same", "", int(by_key[key] == kind)] += 1
                        by_key[key] = kind
                labelled = [(start, end, KINDS.index(kind) + 1) for start, kind, end in base]
                for start, end, label in labelled + [(start, end, 0) for start, end, _, _ in _open_tokens(text, base)]:
                    seen["shape", _shape(text[start:end]), label] += 1
                    for word in _words_before(text, start):
                        seen["before", word, label] += 1
                for word in set(_WORD.findall(text.lower())):
                    seen["texts", word, 0] += 1
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["what", "value", "label", "n"])

    counts = sample.mapInPandas(count, "what string, value string, label int, n long")
    counts = counts.groupBy("what", "value", "label").agg(F.sum("n").alias("n")).where(f"what != 'texts' or n >= {ORDINARY_TEXTS}")
    tables: dict[str, dict[str, np.ndarray]] = defaultdict(lambda: defaultdict(lambda: np.zeros(len(KINDS) + 1)))
    for r in counts.collect():
        tables[r["what"]][r["value"]][r["label"]] += r["n"]
    same = tables["same"][""]
    shapes = {}
    for shape, n in tables["shape"].items():
        odds = np.log((n + _LOOKALIKE) / (n + _LOOKALIKE).sum())
        shapes[shape] = np.maximum(odds, np.log(_LOOKALIKE / _LOOKALIKE.sum()).min())
    before = {word: np.maximum(np.log((n + 1) / (n[0] + 1)), 0) for word, n in tables["before"].items() if n[1:].max() > n[0]}
    return SkipChainField(shapes, before, frozenset(tables["texts"]), float(np.log((same[1] + 50) / (same[0] + 0.5))))


def _listed(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def find_personal_data(text: str | Column, field: SkipChainField) -> Column:
    """A struct column: ``base`` (pattern finds) and ``spans`` (with those of the field), each as kind:start:end lists."""

    @F.pandas_udf("struct<base: string, spans: string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            base = pattern_spans(text) if text else []
            more = field.find(text, base) if text else []
            listed = _listed(base)
            found.append((listed, _listed(base + more) if more else listed))
        return pd.DataFrame(found, columns=["base", "spans"])

    return find(text)
