"""Training sequences that each hold every source in its target proportion.

Sources are queues of tokens.  Each sequence gives every queue its quantum, the target share of a
sequence, plus the deficit left over from the sequences before, in turn (deficit round-robin).  Since
documents may be cut anywhere, deficits are fractions of a token, and what a queue has been given by any
sequence follows from that sequence's number alone.  So every document works out its own cuts, wherever
it is stored: no sequence waits for the one before, no document moves, and a source that
holds most of the corpus needs no special care.

A source below 1/64 of the corpus shares a queue with all others of that kind, so there are at most 65
queues and no piece is a mere crumb.  When targets differ from what the corpus holds, some queue runs dry
first; the others then share its quantum in proportion.  What remains at the end is less than one sequence and
is cut into sequences of power-of-two lengths, which need no padding.

Odd input: NULL and empty texts are documents of the end token alone; a NULL source is a source; repeated rows are
packed each for itself; an empty table gives an empty result.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marshcount.llm.byte_tokens import ByteTokenizer
from marshcount.llm.staging import staged
from marshcount.sources.taxonomy import broadcast_if_small

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
QUEUES = 64
_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def _times_over(x: np.ndarray, part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``floor(x * part / whole)``, exact although the product may not fit 64 bits.

    The quotient is estimated in floating point; the error of the estimate is small, so it survives
    arithmetic modulo 2**64 and can be divided away.
    """
    guess = (x * (part / whole)).astype(np.int64)
    return guess + (x * part - guess * whole) // whole


@dataclass(frozen=True)
class Schedule:
    """How many tokens each queue has been given after any number of tokens overall.

    Time is the number of tokens placed.  It falls into phases; in each, queues are served in
    constant proportions until one is empty.  In the last phase they are served one after another.
    """

    size: int
    starts: np.ndarray  # of the phases
    lengths: np.ndarray
    before: np.ndarray  # phase x queue: tokens that this queue and those ahead of it got before the phase
    within: np.ndarray  # the same for the whole phase
    ends: np.ndarray  # of the short sequences after the last full one

    @staticmethod
    def of(totals: list[int], shares: list[int | float], size: int) -> Schedule:
        """Serves ``totals`` tokens in proportion to ``shares``.

        A queue's quantum is at least three tokens a sequence, so that rounding never takes a token back.
        """
        if len(totals) * 6 > size:
            raise ValueError(f"{len(totals)} queues are too many for sequences of {size} tokens")
        left, weight = list(totals), [max(Fraction(s), Fraction(sum(map(Fraction, shares)) * 3, size)) for s in shares]
        phases, at = [], 0
        while any(left):
            open_queues = [q for q, n in enumerate(left) if n]
            rounds = min(left[q] / weight[q] for q in open_queues)
            given = [int(weight[q] * rounds) if n else 0 for q, n in enumerate(left)]
            phases.append((at, sum(given), np.cumsum([a - b for a, b in zip(totals, left)]), np.cumsum(given)))
            at += sum(given)
            left = [n - g for n, g in zip(left, given)]
        full = at - at % size
        ends, end = [], full
        for bit in reversed(range(size.bit_length())):
            if (at - full) >> bit & 1:
                end += 1 << bit
                ends.append(end)
        columns = [np.array(c, np.int64).reshape(len(phases), *np.shape(c)[1:]) for c in zip(*phases)] or [np.zeros((0, 1), np.int64)] * 4
        plan = Schedule(size, *columns, np.zeros(0, np.int64))
        if at == full:
            return plan
        served = plan.given(np.full(len(totals), full), np.arange(len(totals)))
        last = (full, at - full, served, np.cumsum(totals) - served)
        kept = plan.starts < full
        return Schedule(size, *[np.append(c[kept], np.array([v], np.int64), 0) for c, v in zip(columns, last)], np.array(ends, np.int64))

    def given(self, time: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` and those ahead of it have been given by ``time``; none for queue -1."""
        phase = np.maximum(np.searchsorted(self.starts, time, "right") - 1, 0)
        x, part = time - self.starts[phase], self.within[phase, queue]
        in_turn = (phase == len(self.starts) - 1) & (len(self.ends) > 0)
        got = np.where(in_turn, np.minimum(x, part), _times_over(x, part, self.lengths[phase]))
        return np.where(queue < 0, 0, self.before[phase, queue] + got)

    def taken(self, sequence: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Tokens of ``queue`` alone in all sequences before ``sequence``."""
        time = self.begin(sequence)
        return self.given(time, queue) - self.given(time, queue - 1)

    @property
    def sequences(self) -> int:
        total = int(self.starts[-1] + self.lengths[-1])
        return total // self.size + len(self.ends)

    def begin(self, sequence: np.ndarray) -> np.ndarray:
        """The time at which a sequence starts."""
        full = self.sequences - len(self.ends)
        short = np.append(full * self.size, self.ends)
        return np.where(sequence <= full, sequence * self.size, short[np.clip(sequence - full, 0, len(self.ends))])

    def sequence_of(self, token: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """The sequence that holds the given token of a queue, by bisection."""
        low, high = np.zeros_like(token), np.full_like(token, self.sequences)
        while (high - low > 1).any():
            middle = (low + high) // 2
            later = self.taken(middle, queue) <= token
            low, high = np.where(later, middle, low), np.where(later, high, middle)
        return low

    def cuts(self, first: np.ndarray, length: np.ndarray, queue: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of documents that lie at ``first`` in their queues: document, start, length, sequence and offset there."""
        low, high = self.sequence_of(first, queue), self.sequence_of(first + length - 1, queue)
        count = high - low + 1
        doc = np.repeat(np.arange(len(first)), count)
        sequence = low[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        q = queue[doc]
        opens = self.taken(sequence, q)
        start = np.maximum(first[doc], opens)
        size = np.minimum(first[doc] + length[doc], self.taken(sequence + 1, q)) - start
        ahead = self.given(self.begin(sequence + 1), q - 1) - self.given(self.begin(sequence), q - 1)
        some = size > 0
        return tuple(x[some] for x in (doc, start - first[doc], size, sequence, ahead + start - opens))


def source_queues(docs: DataFrame, source_col: str, text_col: str, queues: int = QUEUES) -> list[str | None]:
    """The sources with at least ``1 / queues`` of all text, which get a queue of their own."""
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(F.octet_length(text_col) + 1).alias("bytes"))
    total = F.broadcast(sizes.agg(F.sum("bytes").alias("all"))).withColumn("one", F.lit(1))
    large = sizes.withColumn("one", F.lit(1)).join(total, "one").where(F.col("bytes") * queues >= F.col("all"))
    return [r.source for r in large.orderBy(F.desc("bytes"), "source").collect()]


def token_queues(docs: DataFrame, tokenizer_path: str, named: list[str | None], id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Documents as token ids, with their queue and their place among the tokens of it that the same task read."""
    queue_of = {source: q for q, source in enumerate(named)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        end = np.array(END_TOKEN, tokenizer.dtype).tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (len(named) + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                ids = [x + end for x in tokenizer([t or "" for t in some.column(1).to_pylist()])]
                queue = [queue_of.get(s, len(named)) for s in some.column(2).to_pylist()]
                at = []
                for q, x in zip(queue, ids, strict=True):
                    at.append(seen[q])
                    seen[q] += len(x) // len(end)
                columns = [some.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(queue, pa.int32()), pa.array(at, pa.int64())]
                width = pa.array([len(end)] * len(ids), pa.int32())
                yield pa.RecordBatch.from_arrays([*columns, width, pa.array(ids, pa.binary())], ["doc_id", "part", "queue", "at", "width", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).cast("string").alias("source"))
    return rows.mapInArrow(encode, "doc_id long, part int, queue int, at long, width int, ids binary")


_tokenizers: dict[str, ByteTokenizer] = {}


def _tokenizer(path: str) -> ByteTokenizer:
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _tokenizers[path] = ByteTokenizer(path)
    return _tokenizers[path]


def _pieces(rows: DataFrame, plan: Schedule) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                some = batch.slice(begin, 2000)
                doc_id, width, ids = some.column(0), some.column(3).to_numpy(), some.column(4).to_pylist()
                length = np.array([len(x) for x in ids], np.int64) // width
                doc, start, size, sequence, offset = plan.cuts(some.column(2).to_numpy(), length, some.column(1).to_numpy())
                sums, last, wide = [], -1, b""
                for d, a, b in zip(doc.tolist(), (4 * start).tolist(), (4 * (start + size)).tolist(), strict=True):
                    if d != last:
                        last, wide = d, np.frombuffer(ids[d], f"<u{width[d]}").astype("<u4").tobytes()
                    sums.append(zlib.crc32(wide[a:b]))
                found = [start, size, np.array(sums, np.int64), length[doc], sequence, offset]
                yield pa.RecordBatch.from_arrays([doc_id.take(pa.array(doc)), *map(pa.array, found)], schema=_PIECES)

    schema = ", ".join(f"{f.name} long" for f in _PIECES)
    return rows.select("doc_id", "queue", "first", "width", "ids").mapInArrow(cut, schema)


def pack_to_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    targets: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``size`` tokens.

    ``targets`` gives named sources their share of each sequence; all others share the rest.  Without targets, sequences mirror the corpus.  ``size`` is a power of two.
    """
    named = list(targets) if targets else source_queues(docs, source_col, text_col)
    rows = staged(token_queues(docs, tokenizer_path, named, id_col, text_col, source_col), "token_queues")
    by_task = rows.groupBy("queue", "part").agg(F.sum(F.length("ids") / F.col("width")).cast("long").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("queued"))
    found = {r.queue: r.tokens for r in by_task.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    totals = [found.get(q, 0) for q in range(len(named) + 1)]
    shares = [*targets.values(), max(1 - sum(targets.values()), 0)] if targets else totals
    placed = rows.join(broadcast_if_small(offsets), ["queue", "part"]).withColumn("first", F.col("queued") + F.col("at"))
    return _pieces(placed, Schedule.of(totals, shares, size))
