"""Language-model scores of documents by stupid backoff, from counts over the whole corpus.

A word's score is its relative frequency after the words before it, in all other
documents: from trigrams where those exist, else from bigrams, else from single words,
times ``BACKOFF`` for every step back.  A document's own words are taken out of
the counts, so a text is never its own evidence.

The n-gram counts are tables partitioned by hash.  Texts are read in blocks of some
megabytes; a block sends each distinct n-gram once to the partition that counts it and
gets the total back, so a frequent n-gram costs one entry per block, not one per use.
Orders are counted one after another, and nothing about the corpus passes through the driver but
its number of words.

Odd input: NULL and empty texts, and texts without words, have no words and the score
NULL; equal texts get equal scores; an empty table gives an empty result.  Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.llm.staging import rows_per_batch, staged
from marshcount.llm.wordhash import WORD_BYTES, byte_blocks, byte_class, mix, word_hashes

ORDER = 3
BACKOFF = 0.4
BLOCK_TEXT = 2 << 20
BLOCKS_PER_BATCH = 4
PARTITION_GRAMS = 1_500_000
_IS_WORD = byte_class(WORD_BYTES)


def text_blocks(docs: DataFrame, size: int = BLOCK_TEXT) -> DataFrame:
    """Documents in blocks of about ``size`` bytes, one row each, with a number of its own."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column(1), size):
                n = len(offsets) - 1
                ids = batch.column(0).slice(first, n)
                texts = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))
                words = sum(len(word_hashes(d, o, _IS_WORD)[0]) for _, d, o in byte_blocks(texts))
                whole = pa.array([0, n], pa.int32())
                columns = [
                    pa.array([words], pa.int64()),
                    pa.ListArray.from_arrays(whole, pa.concat_arrays([ids])),
                    pa.ListArray.from_arrays(whole, texts.cast(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["words", "doc_ids", "texts"])

    blocks = docs.mapInArrow(gather, "words long, doc_ids array<long>, texts array<string>")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _grams(texts: pa.Array, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order up to ``order``: the n-gram hash ending at each word (0: none) and each word's document."""
    hashes, rows = [], []
    for first, data, offsets in byte_blocks(texts):
        words, starts = word_hashes(data, offsets, _IS_WORD)
        hashes.append(words)
        rows.append(np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(starts)))
    words, row = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate([*rows, np.zeros(0, np.int64)])
    out = [(mix(words) | np.uint64(1), row)]
    for n in range(1, order):
        longer = np.zeros(len(words), np.uint64)
        if len(words) > n:
            joined = mix(out[-1][0][n - 1 : -1] * np.uint64(3) + words[n:]) | np.uint64(1)
            longer[n:] = np.where(row[n:] == row[:-n], joined, np.uint64(0))
        out.append((longer, row))
    return out


def _packed(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes first, then all second bytes and so on: small or sorted ones compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(parts: Iterable[bytes], dtype: type) -> np.ndarray:
    """The values of several packed parts in a row."""
    planes = [np.frombuffer(part, np.uint8).reshape(8, -1).T for part in parts]
    return np.concatenate([*planes, np.zeros((0, 8), np.uint8)]).view(dtype).ravel()


def _send(order: int, partitions: int):
    """Distinct n-grams of each block with their uses, one row per counting partition."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                grams, _ = _grams(batch.column(1)[i].values, order)[-1]
                keys, uses = np.unique(grams[grams > 0], return_counts=True)
                # sorted hashes fall into partitions as ranges
                part = ((keys >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(partitions + 1).astype(np.uint64))
                full = np.flatnonzero(np.diff(cuts))
                columns = [
                    pa.array(np.full(len(full), batch.column(0)[i].as_py())),
                    pa.array(full.astype(np.int32)),
                    pa.array([_packed(keys[cuts[p] : cuts[p + 1]]) for p in full], pa.binary()),
                    pa.array([_packed(uses[cuts[p] : cuts[p + 1]]) for p in full], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "part", "grams", "uses"])

    return scan


def _total(pdf: pd.DataFrame) -> pd.DataFrame:
    """Adds up one partition's counts and answers every block in the order it asked."""
    grams = _unpacked(pdf["grams"], np.uint64)
    uses = _unpacked(pdf["uses"], np.int64)
    keys, at = np.unique(grams, return_inverse=True)
    totals = np.bincount(at, uses, len(keys)).astype(np.int64)[at]
    ends = np.cumsum(pdf["grams"].map(len).to_numpy() // 8)
    answers = [_packed(x) for x in np.split(totals, ends[:-1])]
    return pd.DataFrame({"block": pdf["block"], "part": pdf["part"], "totals": answers})


def _own_counts(grams: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams, each word's place among them, and how often its document uses that n-gram."""
    keys, at = np.unique(grams, return_inverse=True)
    _, pair, own = np.unique(row * np.int64(len(keys) + 1) + at, return_inverse=True, return_counts=True)
    return keys, at, own[pair]


def _score(order: int, corpus_words: int):
    """Scores the documents of one block from the totals that answer it."""

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = (block[name].combine_chunks().flatten() for name in ("doc_ids", "texts"))
        orders, parts = np.zeros(0, np.int32), []
        if answers.num_rows:
            answers = answers.sort_by([("n", "ascending"), ("part", "ascending")])
            orders, parts = answers["n"].to_numpy(), answers["totals"]
        counts = []
        for n, (grams, row) in enumerate(_grams(texts, order), start=1):
            keys, at, own = _own_counts(grams, row)
            totals = _unpacked((parts[int(i)].as_py() for i in np.flatnonzero(orders == n)), np.int64)
            totals = np.concatenate([np.zeros(len(keys) - len(totals), np.int64), totals])  # hash 0: no such n-gram
            counts.append(np.where(grams > 0, totals[at] - own, 0))
        size = np.bincount(row, minlength=len(ids))
        others = np.maximum(corpus_words - size[row], 1)
        score = np.log(np.maximum(counts[0], BACKOFF) / others) + (order - 1) * np.log(BACKOFF)
        for n in range(1, order):
            before = np.concatenate([[0], counts[n - 1][:-1]])
            seen = (counts[n] > 0) & (before > 0)
            ratio = np.log(np.maximum(counts[n], 1) / np.maximum(before, 1)) + (order - 1 - n) * np.log(BACKOFF)
            score = np.where(seen, ratio, score)
        total = np.bincount(row, score, len(ids)).astype(float)
        mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
        names = ["doc_id", "n_words", "log_score", "mean_log_score"]
        return pa.table([ids, pa.array(size), pa.array(total), mean], names=names)

    return score


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Per document ``doc_id, n_words, log_score`` (the sum over its words) and ``mean_log_score``."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = staged(text_blocks(docs), "text_blocks")
    words = blocks.agg(F.sum("words")).first()[0] or 0
    partitions = max(1, -(-words // PARTITION_GRAMS))
    with rows_per_batch(docs.sparkSession, BLOCKS_PER_BATCH):
        answers = None
        for n in range(1, order + 1):
            sent = blocks.select("block", "texts").mapInArrow(
                _send(n, partitions), "block long, part int, grams binary, uses binary"
            )
            totals = sent.groupBy("part").applyInPandas(_total, "block long, part int, totals binary")
            totals = staged(totals, f"gram_totals_{n}").withColumn("n", F.lit(n))
            answers = totals if answers is None else answers.unionByName(totals)
        schema = "doc_id long, n_words long, log_score double, mean_log_score double"
        texts = blocks.select("block", "doc_ids", "texts").groupBy("block")
        return staged(texts.cogroup(answers.groupBy("block")).applyInArrow(_score(order, words), schema), "text_scores")
