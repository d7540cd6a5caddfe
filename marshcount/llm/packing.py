"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised whole, closed with an end token and, only where longer
than a sequence, cut.  The pieces are dealt evenly to groups; each group is
packed best fit first and then improved by local search: a piece moves, or is
exchanged for one or two smaller ones, from an emptier sequence to a fuller one.
Every step raises the sum of squared fills, so emptier sequences drain until
they vanish.  A last round packs together what the groups left underfull.

Odd input: NULL and empty texts are documents of the end token alone; equal
texts are packed each for itself; an empty table gives an empty result.  Other
columns are ignored, whatever their names.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.llm.staging import staged

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
GROUP_PIECES = 40_000
CACHE_WORDS = 1_000_000
_WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:;=-@\[-`{-~]*)")


class WordTokenizer:
    """Token ids of whole texts, tokenising each distinct word once.

    The vocabulary's tokenizer drops white space and never joins characters
    across it, so a text's ids are those of its space-separated parts in a
    row.  The first ``CACHE_WORDS`` parts met are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {"": b""}
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, i in self._tokenizer.get_vocab().items():
            self._ends[i] = token.endswith("</w>")

    def _encode(self, parts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def _learn_words(self, words: list[str]) -> None:
        """Words of letters only: one pass over all of them, cut after each word-end token."""
        ids = self._encode([" ".join(words)])[0]
        cuts = (4 * np.flatnonzero(self._ends[np.frombuffer(ids, np.uint32)]) + 4).tolist()
        if len(cuts) == len(words):
            self._known.update(zip(words, [ids[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)], strict=True))
        else:
            self._known.update(zip(words, self._encode(words), strict=True))

    def _learn(self, parts: set[str]) -> None:
        # the lower case of İ ends in a combining dot, which the vocabulary joins with the signs after it
        simple = {part: m.groups() for part in parts if "İ" not in part and (m := _WORD_AND_MARKS.fullmatch(part))}
        known = self._known
        words = [w for w in {w for w, _ in simple.values()} if w not in known]
        for i in range(0, len(words), 5000):
            self._learn_words(words[i : i + 5000])
        rest = {marks for _, marks in simple.values()} | {part for part in parts if part not in simple}
        rest = [part for part in rest if part not in known]
        known.update(zip(rest, self._encode(rest), strict=True))
        for part, (word, marks) in simple.items():
            known[part] = known[word] + known[marks]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        # "<|" may spell a special token, which the vocabulary matches before anything else
        parts = [None if "<|" in t else (t.lower() if t.isascii() else t).split(" ") for t in texts]
        known = self._known
        found = [[None] if row is None else list(map(known.get, row)) for row in parts]
        lacking = [i for i, ids in enumerate(found) if parts[i] is not None and None in ids]
        missing = {part for i in lacking for part, ids in zip(parts[i], found[i], strict=True) if ids is None}
        full = len(known) > CACHE_WORDS
        if missing:
            self._learn(missing)
        for i in lacking:
            found[i] = [known[part] if ids is None else ids for part, ids in zip(parts[i], found[i], strict=True)]
        out = [
            self._encode([text])[0] if row is None else b"".join(ids)
            for text, row, ids in zip(texts, parts, found, strict=True)
        ]
        if full:
            for part in missing:
                del known[part]
        return out


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens: ``doc_id, piece, start, length, ids_crc32``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path)
        end = np.uint32(END_TOKEN).tobytes()
        for batch in batches:
            rows = []
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                texts = [text or "" for text in some.column(1).to_pylist()]
                for doc_id, ids in zip(some.column(0).to_pylist(), encode(texts), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The bin of each item: largest first, each into the fullest bin that still has room."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some bin has r tokens of room
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = size, opened
            opened += 1
        bins[item] = b
        if room > need:
            by_room[room - need].append(b)
            rooms |= 1 << (room - need)
    return bins


def drain_underfull(lengths: np.ndarray, bins: np.ndarray, size: int, patience: int = 4) -> np.ndarray:
    """Local search: moves and exchanges items between underfull bins until bins empty.

    The emptiest bin gives an item to a fuller one, alone or against one or two smaller
    items, whichever fills the receiver most.  It stops at the fewest bins that
    could hold all, or after ``patience`` bins in a row that can give nothing more.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // size)
    stuck: list[int] = []
    while np.count_nonzero(fill) > fewest and len(stuck) < patience:
        open_bins = np.flatnonzero((fill > 0) & (fill < size))
        open_bins = open_bins[~np.isin(open_bins, stuck)]
        if len(open_bins) < 2:
            break
        source = open_bins[np.argmin(fill[open_bins])]
        gave = False
        is_open = np.zeros(len(fill), bool)
        is_open[open_bins] = True
        is_open[source] = False
        others = np.flatnonzero(is_open[bins])
        others = others[np.argsort(bins[others], kind="stable")]
        for item in sorted(np.flatnonzero(bins == source).tolist(), key=lambda i: -lengths[i]):
            need = int(lengths[item])
            room = size - fill
            fits = is_open & (room >= need)
            if fits.any():
                target = int(np.flatnonzero(fits)[np.argmin(room[fits])])
                back: list[int] = []
            else:
                gain = need - lengths[others]
                pair_first = others[:-1][bins[others[:-1]] == bins[others[1:]]]
                pair_second = others[1:][bins[others[:-1]] == bins[others[1:]]]
                pair_gain = need - lengths[pair_first] - lengths[pair_second]
                # an exchange raises the sum of squares when the receiver ends up fuller than both were
                one = np.where((gain > 0) & (gain <= room[bins[others]]), gain, 0)
                two = np.where((pair_gain > 0) & (pair_gain <= room[bins[pair_first]]), pair_gain, 0)
                best_one, best_two = one.max(initial=0), two.max(initial=0)
                if not best_one and not best_two:
                    continue
                if best_one >= best_two:
                    back = [int(others[np.argmax(one)])]
                else:
                    k = int(np.argmax(two))
                    back = [int(pair_first[k]), int(pair_second[k])]
                target = int(bins[back[0]])
            moved = need - int(lengths[back].sum())
            bins[item] = target
            bins[back] = source
            fill[target] += moved
            fill[source] -= moved
            gave = True
            break
        if gave:
            stuck = [] if fill[source] == 0 else stuck
        else:
            stuck.append(int(source))
    return bins


def _pack_groups(pieces: DataFrame, groups: int, level: int, size: int) -> DataFrame:
    """Packs every group for itself; ``sequence_id`` holds level, group and bin."""

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = pdf["length"].to_numpy(np.int64)
        bins = drain_underfull(lengths, best_fit(lengths, size), size)
        order = np.argsort(bins, kind="stable")
        pdf, bins, lengths = pdf.iloc[order], bins[order], lengths[order]
        before = np.cumsum(lengths) - lengths
        first = np.concatenate([[True], bins[1:] != bins[:-1]])
        pdf["offset"] = before - np.maximum.accumulate(np.where(first, before, 0))
        pdf["sequence_id"] = (level << 60) + (int(key[0]) << 28) + bins
        pdf["fill"] = np.bincount(bins, lengths)[bins].astype(np.int64)
        return pdf[_PACKED]

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(groups)))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long"
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)


_PACKED = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "fill"]


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Places pieces in sequences: adds ``sequence_id``, ``offset`` and the sequence's ``fill``."""
    pieces = staged(pieces, "token_pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    packed = _pack_groups(pieces, groups, 0, size)
    if groups == 1:
        return packed
    packed = staged(packed, "packed_pieces")
    full = F.col("fill") >= size - size // 64
    left = packed.where(~full).drop("sequence_id", "offset", "fill")
    again = _pack_groups(left, max(1, -(-left.count() // group_pieces)), 1, size)
    return packed.where(full).unionByName(again)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return pack_pieces(token_pieces(docs, tokenizer_path, id_col, text_col, size), size)
