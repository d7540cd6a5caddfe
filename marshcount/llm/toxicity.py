"""Toxicity scores from logistic regression trained with FTRL-proximal.

A document's features are the distinct hashes of its words, adjacent word
pairs and pairs with one or two words between them.  FTRL-proximal gives each
feature its own learning rate, and its L1 term leaves most weights at exactly
zero, so the model is a short sorted list that every task can hold.

Odd input: NULL and empty texts have no features and get the score of the
bias alone; labels that are NULL or not 0 or 1 are not learned from; without any
usable label every score is 0.  Equal texts always get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.llm.wordhash import WORD_BYTES, byte_blocks, byte_class, mix, word_hashes

_IS_WORD = byte_class(WORD_BYTES)
_GAPS = {1: 0xC2B2AE3D27D4EB4F, 2: 0x165667B19E3779F9, 3: 0x27D4EB2F165667C5}


@dataclass(frozen=True)
class FtrlConfig:
    """Training settings.

    ``rows_per_class`` bounds the labelled sample the model is fitted on; the
    same number of toxic and clean documents is used, so a score is the
    chance of being toxic when both kinds are equally common.
    """

    rows_per_class: int = 4000
    epochs: int = 10
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    min_documents: int = 5
    seed: int = 17


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of a block and the row each belongs to, repeats included."""
    words, first = word_hashes(data, offsets, _IS_WORD)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes, owners = [words], [rows]
    for gap, salt in _GAPS.items():
        same = rows[gap:] == rows[:-gap] if len(rows) > gap else np.zeros(0, bool)
        pairs = words[: len(same)] * np.uint64(salt) + words[len(words) - len(same) :]
        hashes.append(mix(pairs[same]))
        owners.append(rows[: len(same)][same])
    return np.concatenate(hashes), np.concatenate(owners)


def _document_features(texts: pa.Array) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for _, data, offsets in byte_blocks(texts):
        hashes, rows = _features(data, offsets)
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(1, len(offsets) - 1))
        out += [np.unique(x) for x in np.split(hashes[order], cuts)]
    return out


def ftrl_weights(texts: pa.Array, labels: np.ndarray, cfg: FtrlConfig = FtrlConfig()) -> pd.DataFrame:
    """Non-zero weights (``feature``, ``weight``) of a model fitted on a bounded sample; feature 0 is the bias."""
    documents = _document_features(texts)
    vocabulary, counts = np.unique(np.concatenate([*documents, np.zeros(0, np.uint64)]), return_counts=True)
    vocabulary = vocabulary[counts >= cfg.min_documents]
    known = []
    for x in documents:
        at = np.searchsorted(vocabulary, x)
        at = at[at < len(vocabulary)] if len(vocabulary) else at[:0]
        known.append(at[vocabulary[at] == x[: len(at)]])
    z, n, bias, bias_n = np.zeros(len(vocabulary)), np.zeros(len(vocabulary)), 0.0, 0.0
    rng = np.random.default_rng(cfg.seed)

    def weights(zi, ni):
        rate = (cfg.beta + np.sqrt(ni)) / cfg.alpha + cfg.l2
        return np.where(np.abs(zi) > cfg.l1, (np.sign(zi) * cfg.l1 - zi) / rate, 0.0)

    for _ in range(cfg.epochs):
        for k in rng.permutation(len(known)):
            i = known[k]
            zi, ni = z[i], n[i]
            w = weights(zi, ni)
            p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35)))
            g = p - labels[k]
            z[i] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / cfg.alpha * w
            n[i] = ni + g * g
            bias_n += g * g
            bias -= cfg.alpha * g / (cfg.beta + np.sqrt(bias_n))
    w = weights(z, n)
    kept = w != 0
    return pd.DataFrame(
        {"feature": np.concatenate([[0], vocabulary[kept].view(np.int64)]), "weight": np.concatenate([[bias], w[kept]])}
    )


def train(labelled: DataFrame, text: str = "text", label: str = "label", cfg: FtrlConfig = FtrlConfig()) -> pd.DataFrame:
    """Fits the model on at most ``rows_per_class`` documents of each label, chosen by a hash of the text."""
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.withColumn("draw", F.xxhash64("text", F.lit(cfg.seed)))
    sample = None
    for value in (0, 1):
        part = rows.where(F.col("label") == value).orderBy("draw", "text").limit(cfg.rows_per_class)
        sample = part if sample is None else sample.unionByName(part)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["draw", "text", "label"])
        if pdf["label"].nunique() < 2:
            return pd.DataFrame({"feature": [0], "weight": [-35.0 if not pdf["label"].any() else 35.0]})
        return ftrl_weights(pa.array(pdf["text"], pa.large_string()), pdf["label"].to_numpy(float), cfg)

    return sample.groupBy(F.lit("all").alias("sample")).applyInPandas(fit, "feature long, weight double").toPandas()


def toxicity_score(text: str | Column, weights: pd.DataFrame) -> Column:
    """A column with the model's score (0 to 1) of each whole text."""
    if weights.empty:
        return F.lit(0.0)
    bias = float(weights.loc[weights["feature"] == 0, "weight"].sum())
    kept = weights[weights["feature"] != 0]
    keys = kept["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, values = keys[order], kept["weight"].to_numpy(float)[order]
    maybe = np.zeros(1 << 20, bool)
    maybe[(keys >> np.uint64(44)).astype(np.int64)] = True

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), bias)
        for first, data, offsets in byte_blocks(texts):
            hashes, rows = _features(data, offsets)
            hit = maybe[(hashes >> np.uint64(44)).astype(np.int64)]
            hashes, rows = hashes[hit], rows[hit]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[at] == hashes if len(keys) else np.zeros(0, bool)
            seen = np.unique(np.stack([rows[hit], at[hit]]), axis=1)
            out[first : first + len(offsets) - 1] += np.bincount(seen[0], values[seen[1]], len(offsets) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return score(text)
