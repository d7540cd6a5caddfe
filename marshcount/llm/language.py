"""Language identification by cross-parsing entropy.

For every language a factor automaton of labelled text recognises each string
that occurs in it.  A text is parsed against each automaton into the fewest
phrases that occur there: follow the automaton as long as it knows the way,
then start a new phrase.  The language needing the fewest phrases per letter
wins.  Texts are parsed side by side, one character of each per step, so the
work is done on arrays.

Odd input: a NULL text, or one without any letter, is ``und`` with score 0; rows
without language or letters are not learned from; without any language to learn
every text is ``und``.  Equal texts get equal answers, and ties go to the
language first in alphabetical order.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SEGMENT = 512
_LETTERS = 48
_OTHER = _LETTERS - 1


@dataclass(frozen=True)
class LanguageModel:
    """One automaton per language over a shared alphabet; ``steps[l][s + c]`` follows letter c from state s, 0 is the start or no way."""

    languages: list[str]
    codes: np.ndarray
    steps: list[np.ndarray]


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).lower().encode("utf-32-le", "replace"), np.uint32)


def _letters_only(text: str, codes: np.ndarray) -> np.ndarray:
    """Alphabet codes of a text: letters, with a single 0 for whatever lies between words."""
    points = _code_points([text])
    found = codes[points]
    return found[(found > 0) | np.concatenate([[False], found[:-1] > 0])] if len(found) else found


def _alphabet(texts: list[str]) -> np.ndarray:
    """Code of every code point: frequent letters of the sample one each, other letters one together, the rest 0."""
    points, counts = np.unique(_code_points(texts), return_counts=True)
    letters = [(n, p) for p, n in zip(points.tolist(), counts.tolist(), strict=True) if chr(p).isalpha()]
    codes = np.array([chr(p).isalpha() for p in range(sys.maxunicode + 1)], np.uint8) * np.uint8(_OTHER)
    for code, (_, p) in enumerate(sorted(letters, reverse=True)[: _LETTERS - 2], start=1):
        codes[p] = code
    return codes


def factor_automaton(text: np.ndarray, width: int = _LETTERS) -> np.ndarray:
    """Transitions of a suffix automaton, which accepts every substring of ``text``.

    A state is the position of its row in the flat table, so following letter
    ``c`` from state ``s`` reads entry ``s + c``.
    """
    nexts: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        state = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in nexts[p]:
            nexts[p][c] = state
            p = link[p]
        if p >= 0:
            q = nexts[p][c]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                copy = len(nexts)
                nexts.append(dict(nexts[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and nexts[p].get(c) == q:
                    nexts[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    table = np.zeros((len(nexts), width), np.int32)
    for state, row in enumerate(nexts):
        table[state, list(row)] = list(row.values())
    return table.ravel() * np.int32(width)


def train(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = 64, characters: int = 24_000, seed: int = 3
) -> LanguageModel:
    """Learns from at most ``texts`` documents of each language, chosen by hash.

    Of these, the shortest are taken, whole, as long as they have ``characters`` letters together; one always is.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    draw = F.xxhash64("text", F.lit(seed))
    slots = rows.groupBy("lang", F.pmod(draw, F.lit(texts)).alias("slot")).agg(F.min_by("text", F.struct(draw, "text")).alias("text"))
    sample = slots.orderBy("lang", "slot").toPandas()
    codes = _alphabet(sample["text"].tolist())
    languages, steps = [], []
    for name, group in sample.groupby("lang", sort=True):
        letters = sorted((x for x in (_letters_only(t, codes) for t in group["text"]) if (x > 0).any()), key=len)
        fitting = np.searchsorted(np.cumsum([len(x) for x in letters]), characters, "right")
        joined = np.concatenate([*letters[: max(1, fitting)], np.zeros(0, np.uint8)])
        if (joined > 0).any():
            languages.append(str(name))
            steps.append(factor_automaton(joined))
    return LanguageModel(languages, codes, steps)


def phrase_counts(segments: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Phrases that each segment needs.  ``segments`` has a row per position; segments are sorted longest first."""
    state = np.zeros(segments.shape[1], np.int32)
    phrases = np.ones(segments.shape[1], np.int32)
    alive = np.searchsorted(-lengths, -np.arange(1, len(segments) + 1), "right")
    for row, n in zip(segments, alive.tolist(), strict=True):
        step = steps.take(state[:n] + row[:n])
        stuck = np.flatnonzero(step == 0)
        phrases[stuck] += 1
        step[stuck] = steps[row[stuck]]
        state[:n] = step
    return phrases


def _block_scores(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases per letter of every text and language, and the number of letters."""
    letters = [_letters_only(t, model.codes) for t in texts]
    sizes = np.array([len(x) for x in letters])
    pieces = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), pieces)
    lengths = np.full(len(owner), SEGMENT)
    ends = np.cumsum(pieces) - 1
    some = pieces > 0
    lengths[ends[some]] = sizes[some] - (pieces[some] - 1) * SEGMENT
    order = np.argsort(-lengths, kind="stable")
    grid = np.zeros((len(owner), SEGMENT), np.uint8)
    grid[np.arange(SEGMENT) < lengths[:, None]] = np.concatenate([*letters, np.zeros(0, np.uint8)])
    columns = np.ascontiguousarray(grid[order].T)
    counts = np.empty((len(model.languages), len(texts)))
    for k, steps in enumerate(model.steps):
        counts[k] = np.bincount(owner[order], phrase_counts(columns, lengths[order], steps), len(texts))
    return counts / np.maximum(sizes, 1), np.array([(x > 0).sum() for x in letters])


def identify_language(text: str | Column, model: LanguageModel) -> Column:
    """A struct column with ``lang_pred`` and ``score`` (0 to 1: how far the runner-up is behind)."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(column), 1000):
            texts = [t or "" for t in column.slice(at, 1000).to_pylist()]
            if not model.languages:
                names += [UNDETERMINED] * len(texts)
                scores += [0.0] * len(texts)
                continue
            cost, letters = _block_scores(texts, model)
            best = np.argmin(cost, axis=0)
            each = np.arange(len(texts))
            lowest = cost[best, each]
            cost[best, each] = np.inf
            second = cost.min(axis=0) if len(cost) > 1 else np.inf
            sure = np.where(letters > 0, 1 - lowest / np.maximum(second, 1e-12), 0.0)
            names += [model.languages[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)]
            scores += np.clip(sure, 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return identify(text)


def held_out_accuracy(predicted: pd.DataFrame) -> float:
    """Share of held-out rows with a known language that were named right (columns ``held_out, lang, lang_pred``)."""
    rows = predicted[predicted["held_out"] & predicted["lang"].notna()]
    return float((rows["lang"] == rows["lang_pred"]).mean())
