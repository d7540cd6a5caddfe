"""Words that differ by one letter, and the spelling each probably stands for.

Two words one edit apart have nearly the same letters: their vectors of letter counts lie at squared distance 1 if
a letter is missing and 2 if one is replaced.  Squared distances of whole blocks of words come from one matrix product
(the Gram matrix), so candidates are found by BLAS and only they are compared letter by letter.

A block holds the words that have equally many letters of each of a few classes.  One edit changes these
counts by at most one up and one down, so a block meets only itself and its neighbours, by an equi-join.  The number of
classes grows with the vocabulary, and a large block is split, so neither blocks nor the pairs of words compared per word get out of hand.

Odd input: NULL and empty texts hold no words; a NULL id counts as empty text; repeated rows count each time; an empty table gives
an empty result.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.llm.staging import staged

MIN_LETTERS = 7
MIN_USES = 2
FORM_RATIO = 10
DROP_ONE_IN = 31
BLOCK_WORDS = 1500
TASK_WORDS = 300_000
#: Letters of frequent use first; dealt in turn, they give classes of similar weight.
LETTERS = "etaoinshrdlucmfwypvbgkqjxz" + "".join(map(chr, range(0xC0, 0x100)))


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", drop_one_in: int = DROP_ONE_IN) -> DataFrame:
    """``word, n``: runs of Latin letters with A to Z lower-cased, of at least ``MIN_LETTERS``, and their uses.

    To imitate typing errors, a run loses one letter in one of ``drop_one_in`` pairs of document and run, chosen by hash.
    Each task adds up what it reads before anything is shuffled.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                # only ASCII letters change case in bytes
                found = Counter(run.findall((text.as_py() or "").encode().lower().decode()))
                start = zlib.crc32(f"{doc_id.as_py()}:".encode())
                for word, n in found.items():
                    digest = zlib.crc32(word.encode(), start)
                    if digest % drop_one_in == 0:
                        at = digest % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < MIN_LETTERS:
                            continue
                    total[word] += n
                if len(total) > TASK_WORDS:
                    yield flush()
        yield flush()

    rows = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _class_counts(word: Column, classes: int) -> Column:
    """How many letters of each class a word has."""
    return F.array(*[F.length(word) - F.length(F.translate(word, LETTERS[i::classes], "")) for i in range(classes)])


def _neighbours(key: Column, classes: int) -> Column:
    """Each unordered pair of neighbouring blocks once: the block itself, one letter more, and the larger by one letter replaced."""

    def moved(up: int, down: int | None = None) -> Column:
        step = [F.lit((i == up) - (i == down)) for i in range(classes)]
        return F.zip_with(key, F.array(*step), lambda a, b: a + b)

    more = [moved(i) for i in range(classes)]
    # raising an earlier class and lowering a later one gives the larger key of the two
    replaced = [moved(i, j) for i in range(classes) for j in range(i + 1, classes)]
    return F.array(key, *more, *replaced)


def word_blocks(words: DataFrame, classes: int) -> DataFrame:
    """``key, part, length, letters``: the words of a block one after another, in parts of about ``BLOCK_WORDS``."""
    keyed = words.select("word", F.length("word").alias("length"), _class_counts(F.col("word"), classes).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts"))
    parted = keyed.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    return parted.groupBy("key", "part", "length").agg(F.array_join(F.collect_list("word"), "").alias("letters"))


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """Each word's vector of letter counts, from its code points."""
    place = np.where(letters < 0x80, letters - ord("a"), letters - 0xC0 + 26)
    cells = (np.arange(len(letters)) * 90)[:, None] + place
    return np.bincount(cells.ravel(), minlength=90 * len(letters)).reshape(-1, 90).astype(np.float32)


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_missing(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether what both share at the front and at the back makes up the whole shorter word."""
    front = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= short.shape[1]


class _Block:
    def __init__(self, letters: str, length: int):
        self.letters = np.frombuffer(letters.encode("latin-1"), np.uint8).reshape(-1, length).astype(np.int64)
        self.counts = _letter_counts(self.letters)
        self.squares = (self.counts**2).sum(axis=1)
        self.words = np.array([letters[i : i + length] for i in range(0, len(letters), length)], object)


def near_pairs_of(one: _Block, other: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Places of words one edit apart; ``other`` has words of the same length or one letter longer."""
    distance = one.squares[:, None] + other.squares - 2 * (one.counts @ other.counts.T)
    longer = other.letters.shape[1] > one.letters.shape[1]
    i, j = np.nonzero(distance == (1 if longer else 2))
    near = np.zeros(len(i), bool)
    for at in range(0, len(i), 100_000):
        some = slice(at, at + 100_000)
        near[some] = (_one_missing if longer else _one_replaced)(one.letters[i[some]], other.letters[j[some]])
    return i[near], j[near]


def near_words(words: DataFrame, classes: int) -> DataFrame:
    """``word, near``: every two distinct words one inserted, deleted or replaced letter apart, both ways round."""
    blocks = staged(word_blocks(words, classes), "word_blocks")
    home = blocks.select("key", "part", "length", "letters", F.explode(_neighbours(F.col("key"), classes)).alias("other_key"))
    other = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    same = F.col("key") == F.col("other_key")
    met = home.join(other, "other_key").where(~same | (F.col("part") <= F.col("other_part")))
    met = met.select("length", "letters", "other_length", "other_letters", (same & (F.col("part") == F.col("other_part"))).alias("itself"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            for length, letters, other_length, other_letters, itself in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if letters != last:
                    last, one = letters, _Block(letters, length)
                two = one if itself else _Block(other_letters, other_length)
                i, j = near_pairs_of(one, two)
                if not itself:  # a block that meets itself gives every pair both ways
                    i, j = np.append(i, j + len(one.words)), np.append(j + len(one.words), i)
                names = one.words if itself else np.append(one.words, two.words)
                yield pa.RecordBatch.from_arrays([pa.array(names[i], pa.string()), pa.array(names[j], pa.string())], ["word", "near"])

    return met.mapInArrow(compare, "word string, near string")


def spelling_forms(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_uses: int = MIN_USES, ratio: int = FORM_RATIO
) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word used at least ``min_uses`` times.

    ``form`` is the most used word one edit away (ties: the first in code-point order) if it is used at least ``ratio`` times as
    often; ``root`` is where following forms ends.  Uses grow tenfold with each form, so chains are short.
    """
    words = staged(word_counts(docs, id_col, text_col).where(F.col("n") >= min_uses), "spelling_words")
    classes = max(2, len(str(words.count())) - 1)
    uses = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words, classes).join(uses, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    form_n = -F.col("best.rank")
    is_form = form_n >= ratio * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, form_n).alias("form_n"),
    )
    formed = staged(formed, "spelling_forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the distance followed
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = staged(roots.join(onward, "root", "left"), "spelling_roots")
        roots = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next is not null").isEmpty():
            return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
