"""Set-similarity join of documents on word shingles, by partition signatures.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75.  Such sets differ in few shingles for their size.  Sets
are put into overlapping bands of similar size; in a band the shingle domain is
divided at random into partitions, and every partition's share of a set is one
signature.  The number of partitions follows the band: with the most differences
that linked sets can have, about ``SHARED_SIGNATURES`` partitions are still expected
untouched.  Linked sets thus share a good number of signatures, but for a chance
below one in 10^9, so every set can leave out the few that most other sets have:
passages that many texts share lead to no comparison.

Signatures are counted in ``SLICES`` passes over parts of their domain, so that the shuffle
of one pass is all that lies on disk at a time.

Sets that share signatures are compared exactly.  A signature's sets are not all
paired: each is compared with the most central of them, which finds most groups; then
sets in different groups that still share a signature are paired.  Where more than
``COMMON`` sets share one (large families of edited copies), no pairs are listed: the
family is compared in blocks, and only links that join two groups leave a task.

Odd input: NULL and empty texts, and texts without words, have an empty set and link
with nothing; a text of fewer than five words is one shingle; texts with equal
sets are always in one group.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from math import ceil, exp, floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.llm.components import connected_components
from marshcount.llm.staging import discard, staged
from marshcount.llm.wordhash import byte_blocks, byte_class, mix, word_hashes

WORDS = 5
PERCENT = 75
SHARED_SIGNATURES = 40
SLICES = 4
COMMON = 24
SMALL = 128
BLOCK_SHINGLES = 500_000
_IS_WORD = byte_class(b" \t\n\x0b\x0c\r", negate=True)
_BAND = 2.0


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = WORDS) -> list[np.ndarray]:
    """The distinct shingle hashes of every row of a block, ascending."""
    words, first = word_hashes(data, offsets, _IS_WORD)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - width + 1)
    joined = np.zeros(n, np.uint64)
    for i in range(width):
        joined = mix(joined + words[i : i + n])
    inside = row[:n] == row[len(row) - n :]
    joined, row = joined[inside], row[:n][inside]
    order = np.lexsort((joined, row))
    joined, row = joined[order], row[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (joined[1:] != joined[:-1]) | (row[1:] != row[:-1])
    joined, row = joined[fresh], row[fresh]
    sets = np.split(joined, np.searchsorted(row, np.arange(1, len(counts))))
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        short = counts[i : i + 1].astype(np.uint64)
        for at in range(first[i], first[i + 1]):
            short = mix(short + words[at : at + 1])
        sets[i] = short
    return sets


@cache
def band_plan(band: int, percent: int = PERCENT) -> tuple[int, int, int]:
    """A band's largest set, its number of partitions, and how many signatures linked sets share at least.

    The partitions that the differences of two linked sets leave untouched, but their common shingles
    reach, are counted like bins without balls.  The count's mean is ``SHARED_SIGNATURES``,
    and 6.5 standard deviations below it the chance is under one in 10^9.
    """
    largest = ceil(_BAND ** (band + 1) * 100 / percent)
    differ = 2 * largest * (100 - percent) / (100 + percent)

    def untouched(balls: float, n: int) -> tuple[float, float]:
        empty = exp(-balls / n)
        return n * empty, n * empty * (1 - (1 + balls / n) * empty)

    low, high = 1, largest
    while low < high:
        n = (low + high) // 2
        (kept, _), (empty, _) = untouched(differ, n), untouched(largest + differ / 2, n)
        low, high = (low, n) if kept - empty >= SHARED_SIGNATURES else (n + 1, high)
    (kept, spread), (empty, more) = untouched(differ, low), untouched(largest + differ / 2, low)
    return largest, low, max(1, floor(kept - empty - 6.5 * sqrt(spread + more)))


def set_signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Signatures of one set: per band it belongs to, one for each partition it has shingles in.

    The lowest bit marks bands of small sets, where every shingle is a signature; the next
    one tells the two bands of a set apart.
    """
    if not len(shingles):
        return shingles
    found = []
    band = int(np.floor(np.log(len(shingles)) / np.log(_BAND) + 1e-9))
    for b in (band - 1, band):
        if b < 0:
            continue
        largest, partitions, _ = band_plan(b, percent)
        if len(shingles) > largest:
            continue
        salted = mix(shingles + np.uint64(b + 1))
        part = salted if largest < SMALL else salted % np.uint64(partitions)
        order = np.argsort(part, kind="stable")
        part, salted = part[order], salted[order]
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        kind = 2 * (b % 2) + (largest < SMALL)
        found.append(mix(np.add.reduceat(salted, starts) + part[starts]) & ~np.uint64(3) | np.uint64(kind))
    return np.concatenate(found)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64))


def _scan(with_sets: bool, percent: int):
    """Per row: id, set size, one hash for the whole set, and the set itself or its signatures, once for all equal sets of a task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets)
                sizes = np.array([len(s) for s in sets], np.int64)
                keys = mix(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64) + sizes.astype(np.uint64))
                if not with_sets:
                    for i, key in enumerate(keys.tolist()):
                        sets[i] = sets[i][:0] if key in signed else set_signatures(sets[i], percent)
                        signed.add(key)
                lists = _lists(sets)
                columns = [batch.column(0).slice(first, len(sets)), pa.array(sizes), pa.array(keys.view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "hashes"])

    return scan


_SCANNED = "doc_id long, n_shingles long, set_key long, hashes array<long>"


def _shared_uses(uses: DataFrame) -> DataFrame:
    """The uses of signatures that different sets have, with their number."""
    shared = uses.groupBy("signature").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count("*").alias("uses"))
    return uses.join(shared.where("low != high").select("signature", "uses"), "signature")


def _of_kind(uses: str, kind: int) -> Column:
    """The signatures of one kind of band, rarest first."""
    return F.sort_array(F.filter(uses, lambda s: s["signature"].bitwiseAND(F.lit(3)) == kind))


def _rare_signatures(uses: DataFrame, percent: int) -> DataFrame:
    """Per set the signatures that links need: ``signature, uses, set_key``.

    Linked sets share several signatures of a band: in bands of small sets, where every shingle
    is one, ``percent`` of them, in others what :func:`band_plan` tells.  So they also share one of
    those left when each set drops all but one of that many of its most used ones.  Passages
    that many texts share therefore lead to no comparison.
    """
    sets = uses.groupBy("set_key", "n_shingles").agg(F.collect_set(F.struct("uses", "signature")).alias("all"))
    band = F.floor(F.log2("n_shingles") + 1e-9).cast("int")
    shared = F.lit([band_plan(b, percent)[2] for b in range(40)])
    kept = []
    for kind in range(4):
        rarest = _of_kind("all", kind)
        own = F.when(band % 2 == kind // 2, band).otherwise(F.greatest(F.lit(0), band - 1))
        least = F.ceil(F.col("n_shingles") * percent / 100).cast("int") if kind % 2 else F.element_at(shared, own + 1)
        kept.append(F.slice(rarest, F.lit(1), F.greatest(F.lit(0), F.size(rarest) - least + 1)))
    return sets.select("set_key", F.explode(F.concat(*kept)).alias("s")).select("s.signature", "s.uses", "set_key")


def _central_pairs(uses: DataFrame) -> DataFrame:
    """Pairs each set of a signature with the one of them whose signatures are used most.

    In a family of texts that were edited from one original, that is the original or the
    least edited text, which is the one that all others are most similar to.
    """
    sets = uses.groupBy("set_key").agg(F.sum("uses").alias("weight"))
    weighed = uses.join(sets.withColumn("weight", F.col("weight") * 1024 + F.pmod("set_key", F.lit(1024))), "set_key")
    centre = weighed.groupBy("signature").agg(F.max_by("set_key", "weight").alias("b"))
    return uses.join(centre, "signature").select(F.col("set_key").alias("a"), "b").where("a != b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, by exact comparison."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sizes = sets.select("set_key", "n")
    pairs = pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    both = pairs.join(sets.select(F.col("set_key").alias("a"), F.col("hashes").alias("s_a")), "a").join(
        sets.select(F.col("set_key").alias("b"), F.col("hashes").alias("s_b")), "b"
    )
    common = F.size(F.array_intersect("s_a", "s_b"))
    return both.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _across_groups(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """Signature uses with their group and the signature's first set, where its sets are in several groups."""
    named = uses.join(groups, F.col("set_key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_key"))
    named = named.select("signature", "set_key", "group")
    several = named.groupBy("signature").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("uses"), F.min("set_key").alias("first")
    )
    return named.join(several.where("low != high").select("signature", "uses", "first"), "signature")


def _joining_links(percent: int):
    """Links between groups among the sets of two blocks; each found link joins its groups for the rest of the task."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("n")
        keys, n, label = (table[c].to_numpy() for c in ("set_key", "n", "group"))
        label, ends = label.copy(), np.concatenate([[0], np.cumsum(n)])
        distinct, ids = np.unique(table["hashes"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        last = np.searchsorted(n, n * 100 // percent, "right")
        mine = np.zeros(len(distinct), np.uint8)
        a, b = [], []
        for i in range(len(keys)):
            others = slice(i + 1, last[i])
            if others.start >= others.stop or (label[others] == label[i]).all():
                continue
            mine[ids[ends[i] : ends[i + 1]]] = 1
            inside = mine[ids[ends[i + 1] : ends[last[i]]]]
            common = np.add.reduceat(inside, ends[others] - ends[i + 1], dtype=np.int64)
            mine[ids[ends[i] : ends[i + 1]]] = 0
            for j in i + 1 + np.flatnonzero(100 * common >= percent * (n[i] + n[others] - common)):
                if label[j] != label[i]:
                    a.append(keys[i])
                    b.append(keys[j])
                    label[label == label[j]] = label[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _family_links(families: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join groups within families of sets (``node, component``), comparing all of a family's sets in blocks."""
    named = families.toDF("set_key", "family").join(groups.toDF("set_key", "group"), "set_key", "left")
    named = named.withColumn("group", F.coalesce("group", "set_key")).join(sets.select("set_key", "n"), "set_key")
    sizes = named.groupBy("family").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.sum("n").alias("total"))
    blocks = sizes.where("low != high").select("family", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), "blocks")
    dealt = named.join(blocks, "family").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("family", "group", "set_key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return dealt.join(sets, "set_key").groupBy("family", "i", "j").applyInArrow(_joining_links(percent), "a long, b long")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after more links."""
    return groups if links.isEmpty() else connected_components(groups.toDF("a", "b").unionByName(links))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT
) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``: the smallest id reachable by links."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = staged(docs.mapInArrow(_scan(False, percent), _SCANNED), "signatures")
    scanned = staged(signed.select("doc_id", "n_shingles", "set_key"), "set_keys")
    uses = signed.select(F.explode("hashes").alias("signature"), "set_key", "n_shingles")
    slices = [staged(_shared_uses(uses.where(F.pmod(F.shiftright("signature", 2), F.lit(SLICES)) == i)), "common_signatures") for i in range(SLICES)]
    uses = staged(_rare_signatures(reduce(DataFrame.unionByName, slices), percent), "shared_signatures")
    for table in slices:
        discard(table)
    discard(signed)

    compared = uses.select("set_key").distinct()
    holders = scanned.select("set_key", "doc_id").join(compared, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    sets = docs.join(holders.select("doc_id"), "doc_id", "left_semi").mapInArrow(_scan(True, percent), _SCANNED)
    sets = staged(sets.select("set_key", F.col("n_shingles").alias("n"), "hashes"), "compared_sets")

    groups = connected_components(staged(_linked(_central_pairs(uses), sets, percent), "set_links"))
    rest = staged(_across_groups(uses.select("signature", "set_key"), groups), "open_signatures")
    few = rest.where(F.col("uses") <= COMMON).select("signature", "set_key", "group")
    left, right = few.toDF("signature", "a", "group_a"), few.toDF("signature", "b", "group_b")
    pairs = left.join(right, "signature").where("a < b and group_a != group_b").select("a", "b")
    groups = _joined(groups, staged(_linked(pairs, sets, percent), "set_links"))
    families = connected_components(rest.where(F.col("uses") > COMMON).select(F.col("set_key").alias("a"), F.col("first").alias("b")))
    groups = _joined(groups, staged(_family_links(families, groups, sets, percent), "family_links"))

    named = scanned.select("doc_id", "n_shingles", "set_key").join(groups, F.col("set_key") == F.col("node"), "left")
    named = staged(named.select("doc_id", "n_shingles", F.coalesce("component", "set_key").alias("group")), "grouped_documents")
    first = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
    first = staged(first.where("size > 1").select("group", "first_id"), "document_groups")
    own = F.when(F.col("n_shingles") > 0, F.col("first_id"))
    return named.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))
