"""Mixing sources to target weights by Poisson replication.

Every source has a repetition rate: its target share of the output over its
present share of the input, both measured in characters.  A document is
repeated as often as a Poisson variable with that mean says.  The variable is
the inverse of the distribution at a uniform number hashed from the document's
id and text and the seed, so a rerun, or a recomputed task, draws the same.

Odd input: documents without an id are told apart by their row numbers, so each has a draw of
its own; rows equal in id and text are repeated equally often.  NULL is a source like any other; NULL and empty texts count as one
character, so a source made of them still has a rate; a source without a
target weight is left out (rate 0).  An empty table gives an empty result.  A
column of the input named like one of the two added ones is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marshcount.plans.workspace import cut_lineage

DAMPING = 0.5


def repetition_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, source: str = "source", text: str = "text"
) -> DataFrame:
    """Per source its mean number of copies (``rate``) that brings it to its target weight.

    Without ``weights`` a source's target is its size to the power
    ``DAMPING``, which lifts small sources and holds large ones back.  The
    expected size of the output is that of the input.
    """
    size = F.greatest(F.length(F.coalesce(F.col(text), F.lit(""))), F.lit(1))
    sizes = docs.groupBy(F.col(source).alias("mix_source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(DAMPING))
    else:
        target = F.lit(0.0)
        for name, weight in weights.items():
            target = F.when(F.col("mix_source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(target)
    sizes = cut_lineage(sizes.withColumn("target", target))
    all_size, all_target = sizes.agg(F.sum("size"), F.sum("target")).first()
    scale = all_size / all_target if all_target else 0.0
    return sizes.select("mix_source", (F.col("target") * scale / F.col("size")).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Per source the cumulative Poisson probabilities of 0, 1, 2, ... copies, as a sorted array."""
    last = (F.col("rate") + 12 * F.sqrt("rate") + 40).cast("int")
    steps = rates.where("rate > 0").select("mix_source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    order = Window.partitionBy("mix_source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)).cast("double"))).over(order)
    steps = steps.withColumn("p", F.exp(-F.col("rate") + F.col("k") * F.log("rate") - log_factorial))
    steps = steps.withColumn("cumulative", F.sum("p").over(order))
    return steps.groupBy("mix_source").agg(F.sort_array(F.collect_list("cumulative")).alias("steps"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 11,
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """The documents repeated to the target weights, in a random order over the whole output.

    Adds ``copy`` (from 1) and ``shuffle_key``: rows are dealt to partitions
    by that key and sorted by it inside them.
    """
    columns = [c for c in docs.columns if c not in ("copy", "shuffle_key")]
    steps = poisson_steps(repetition_rates(docs, weights, source, text))
    own_id = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    rows = docs.select(
        F.struct(*columns).alias("row"), F.col(source).alias("own_source"), F.xxhash64(id_col, text, own_id).alias("id")
    )
    rows = rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) * F.lit(2.0**-53))
    drawn = rows.join(steps, F.col("own_source").eqNullSafe(F.col("mix_source")), "inner")
    copies = drawn.select("row", "id", F.size(F.filter("steps", lambda s: s <= F.col("draw"))).alias("copies"))
    repeated = copies.where("copies > 0").select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    keyed = repeated.withColumn("shuffle_key", F.xxhash64("id", "copy", F.lit(seed + 1)))
    return keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key").select("row.*", "copy", "shuffle_key")
