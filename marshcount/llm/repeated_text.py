"""Removal of text that repeats, byte for byte, anywhere earlier in the corpus.

A suffix array would rank all positions by their text; here only strings of
``LENGTH`` bytes matter, and most positions are settled long before that.  Ranks
are compared at growing lengths, and what is unique drops out each time:

1. The ``LENGTH``-byte strings that share their smallest ``ANCHOR``-byte window are one
   unit (about one per 35 bytes).  Equal strings have equal windows, so a
   unit whose window occurs nowhere else holds nothing repeated.
2. The whole text of a unit, up to twice ``LENGTH`` bytes, is compared.  All
   but the first of equal units are repeats.
3. Only where a window occurs in different units, at the edges of repeated
   passages, are single positions compared at the full length.

A rank is the 64-bit hash of the string, which every task computes alike, so ranks
need not be exchanged to be extended.

Odd input: NULL and texts under ``LENGTH`` bytes lose nothing.  "Earlier" means a
smaller document id, or the same document and an earlier start, so of equal texts the
one with the smallest id stays.  Strings never cross documents, and are
judged on the input, not on what is left.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.llm.staging import discard, staged
from marshcount.llm.wordhash import WindowHash, byte_blocks

LENGTH = 100
ANCHOR = 32
_PLACE = np.uint64((1 << 24) - 1)


def smallest_windows(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each position the place of the leftmost smallest hash among it and the ``span - 1`` after it."""
    found = []
    for at in range(0, max(1, len(hashes) - span + 1), 1 << 23):
        part = hashes[at : at + (1 << 23) + span - 1]
        keys = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        covered = 1
        while covered < span:
            step = min(covered, span - covered)
            keys = np.minimum(keys[: max(0, len(keys) - step)], keys[step:])
            covered += step
        found.append((keys & _PLACE).astype(np.int64) + at)
    return np.concatenate(found)


def _repeats_within(docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the same (document, key) pair occurs at a smaller index."""
    order = np.lexsort((keys, docs))
    again = np.zeros(len(keys), bool)
    again[order[1:]] = (docs[order[1:]] == docs[order[:-1]]) & (keys[order[1:]] == keys[order[:-1]])
    return again


def _units(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int):
    """Row, start, count, window hash and whole hash of every unit of a block."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    window = WindowHash(data)
    hashes = window.fixed(anchor)
    place = smallest_windows(hashes, length - anchor + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[: len(place)] == row[length - 1 :]
    change = np.ones(len(place) + 1, bool)
    change[1:-1] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1]) | (row[1 : len(place)] != row[: len(place) - 1])
    cuts = np.flatnonzero(change)
    start, end = cuts[:-1], cuts[1:]
    start, end = start[whole[start]], end[whole[start]]
    return row[start], start - offsets[row[start]], end - start, hashes[place[start]], window(start, end + length - 1)


def text_units(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Units of all texts; ``again`` marks those whose whole text occurs earlier in their own document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in byte_blocks(batch.column(1)):
                row, start, n, window, whole = _units(data, offsets, length, anchor)
                columns = [
                    pa.array(ids[first + row]),
                    pa.array(start.astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.array(window.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                    pa.array(_repeats_within(row, whole)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n", "anchor", "unit", "again"])

    return docs.mapInArrow(scan, "doc_id long, start int, n int, anchor long, unit long, again boolean")


def _runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and counts of each row of an array<struct<start, n>> column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten()
    starts, counts = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    at = 0
    for size in column.value_lengths().fill_null(0).to_pylist():
        yield starts[at : at + size], counts[at : at + size]
        at += size


def _with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Texts beside the runs of positions found in them; a document's runs are bounded by its length."""
    lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return docs.join(lists, "doc_id", how).select("doc_id", "text", "runs")


def _expanded(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the runs, ascending."""
    before = np.cumsum(counts) - counts
    return np.sort(np.repeat(starts - before, counts) + np.arange(counts.sum()))


def _single_positions(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for doc_id, text, (starts, counts) in zip(
                batch.column(0).to_pylist(), batch.column(1), _runs(batch.column(2)), strict=True
            ):
                at = _expanded(starts, counts)
                ranks = WindowHash(np.frombuffer(text.as_py().encode(), np.uint8))(at, at + length)
                again = _repeats_within(np.zeros(len(at), np.int8), ranks)
                for column, values in zip(out, (np.full(len(at), doc_id), at, ranks.view(np.int64), again), strict=True):
                    column.append(values)
            types = (np.int64, np.int32, np.int64, bool)
            columns = [pa.array(np.concatenate([*c, np.zeros(0, t)]).astype(t)) for c, t in zip(out, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "rank", "again"])

    return scan


def _without_runs(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, (starts, counts) in zip(
                batch.column(0).to_pylist(), batch.column(1), _runs(batch.column(2)), strict=True
            ):
                data = (text.as_py() or "").encode()
                if not len(starts):
                    rows.append((doc_id, len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                    continue
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + counts + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            types = [pa.int64()] * 4 + [pa.string()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return scan


def repeated_runs(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Starts of all ``length``-byte strings that occur earlier, as runs ``doc_id, start, n``.

    ``docs`` has the columns ``doc_id`` and ``text``.
    """
    units = staged(text_units(docs, length, anchor), "text_units")
    common = units.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor")
    common = staged(common, "shared_anchors")
    shared = staged(units.join(common, "anchor", "left_semi"), "shared_units")
    discard(units)

    first = shared.groupBy("unit").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("uses")).where("uses > 1")
    mixed = shared.groupBy("anchor").agg(F.min("unit").alias("low"), F.max("unit").alias("high")).where("low != high")
    judged = shared.join(first.select("unit", "first_doc"), "unit", "left").join(
        mixed.select("anchor", F.lit(True).alias("mixed")), "anchor", "left"
    )
    repeats = F.col("again") | F.coalesce(F.col("first_doc") < F.col("doc_id"), F.lit(False))
    judged = staged(
        judged.where(repeats | F.col("mixed")).select("doc_id", "start", "n", repeats.alias("repeats")), "judged_units"
    )
    discard(shared)

    open_texts = _with_runs(docs, judged.where(~F.col("repeats")), "inner")
    single = staged(
        open_texts.mapInArrow(_single_positions(length), "doc_id long, start int, rank long, again boolean"), "single_positions"
    )
    first = single.groupBy("rank").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("uses")).where("uses > 1")
    first = staged(first.select("rank", "first_doc"), "repeated_ranks")
    later = single.join(first, "rank").where(F.col("again") | (F.col("first_doc") < F.col("doc_id")))
    return judged.where("repeats").select("doc_id", "start", "n").unionByName(
        later.select("doc_id", "start", F.lit(1).alias("n"))
    )


def remove_repeated_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, anchor: int = ANCHOR
) -> DataFrame:
    """Per document what is left: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    A text without an id has no place in the order of documents: it stays whole, and no other text is judged by it.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = staged(repeated_runs(docs.where("doc_id is not null"), length, anchor), "repeated_runs")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _with_runs(docs, runs, "left").mapInArrow(_without_runs(length), schema)
