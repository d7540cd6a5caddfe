"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order.  It is posted in the
inverted file of each of them; a query looks into the files of its own nearest
pivots, ranks what it finds by the footrule distance between the two orders,
and reranks the best by exact inner product.  Pivot orders tell directions only, but a long
vector can have the larger product from farther off: vectors are posted under more
pivots the longer they are, and the footrule's gain over unrelated orders counts times the length.

Pivots are a bounded sample of the vectors; every vector is indexed.  Long
inverted files are split into blocks, so a dense region is spread over tasks.

Odd input: vectors that are NULL, zero, of another length than most (the shorter
of equally frequent lengths), or that hold NULL or non-finite components take no part.  Equal scores are ordered by id, so
copies of one vector are found smallest id first.  A query that finds fewer
than ``k`` rows this way is compared with all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marshcount.llm.staging import staged


@dataclass(frozen=True)
class PermutationIndexConfig:
    """Settings of the index.

    ``pivots`` bounds the sample that every task holds (256 at most).  A vector
    of median length is posted under its nearest ``posted`` pivots, and every query looks under as many; it compares the places of
    its nearest ``compared`` pivots and reranks the share ``shortlist`` of
    each inverted file.  The defaults find nine in ten true neighbours even
    among vectors without any clusters, the hardest case.
    """

    pivots: int = 128
    posted: int = 12
    compared: int = 48
    shortlist: float = 0.25
    block_rows: int = 20_000
    block_queries: int = 2_000
    seed: int = 5


def usable_vector(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pivot_order(pivots: np.ndarray):
    """A vector's pivots from nearest to farthest, one byte each."""

    @F.arrow_udf("binary")
    def order(vectors: pa.Array) -> pa.Array:
        flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        orders: list[bytes] = []
        for at in range(0, len(flat), 4096):
            near = _unit(flat[at : at + 4096].astype(float)) @ pivots.T
            orders += [row.tobytes() for row in np.argsort(-near, axis=1, kind="stable").astype(np.uint8)]
        return pa.array(orders, pa.binary())

    return order


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` smallest values; of equal ones, the first."""
    last = np.partition(values, n - 1)[n - 1]
    below = np.flatnonzero(values < last)
    return np.concatenate([below, np.flatnonzero(values == last)[: n - len(below)]])


def _length(vector: Column) -> Column:
    """Euclidean length of a vector that is not zero."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _search_block(k: int, pivots: int, compared: int, shortlist: float):
    """Searches one block of an inverted file for the queries that look into it."""

    own, there = np.arange(compared)[:, None], np.arange(pivots)
    unrelated = np.abs(there - own).mean(axis=1).sum()

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vec_id", kind="stable")
        queries, rows = pdf[pdf["is_query"]], pdf[~pdf["is_query"]]
        out = []
        if len(queries) and len(rows):
            ids = rows["vec_id"].to_numpy()
            vectors = np.stack(rows["vector"]).astype(float)
            order = np.frombuffer(b"".join(rows["pivots"]), np.uint8).reshape(len(rows), pivots)
            places = np.empty((pivots, len(rows)), np.int16)
            places[order, np.arange(len(rows))[:, None]] = np.arange(pivots, dtype=np.int16)
            keep = max(4 * k, int(np.ceil(shortlist * len(rows)))) + 1
            lengths = np.linalg.norm(vectors, axis=1)
            own_places = np.arange(compared, dtype=np.int16)[:, None]
            for query_id, vector, order in zip(queries["vec_id"], queries["vector"], queries["pivots"], strict=True):
                near = np.arange(len(rows))
                if keep < len(rows):
                    apart = places[np.frombuffer(order, np.uint8)[:compared]] - own_places
                    footrule = np.abs(apart, out=apart).sum(axis=0, dtype=np.int64)
                    near = _smallest((footrule - unrelated) * lengths, keep)
                near = near[ids[near] != query_id]
                scores = (vectors[near] * np.asarray(vector, float)).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cfg: PermutationIndexConfig = PermutationIndexConfig(),
) -> DataFrame:
    """The ``k`` rows of largest inner product found for each query: ``query_id, rank, vec_id, score``."""
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(usable_vector(F.col("vector")))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    found_schema = "query_id long, vec_id long, score double"
    if width is None:
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).where("false")
    rows = rows.where(F.size("vector") == width["width"])
    draw = F.xxhash64("vec_id", F.lit(cfg.seed))
    drawn = rows.orderBy(draw).limit(min(cfg.pivots, 256)).select("vector").collect()
    pivots = np.unique(_unit(np.array([r.vector for r in drawn], float)), axis=0)
    compared = min(cfg.compared, len(pivots))
    indexed = staged(rows.withColumn("pivots", _pivot_order(pivots)("vector")), "permutation_index")

    usual = indexed.agg(F.percentile_approx(_length(F.col("vector")), 0.5)).first()[0]
    looked = min(cfg.posted, len(pivots))
    posts = F.greatest(F.lit(1.0), F.least(F.lit(float(len(pivots))), F.round(looked * _length(F.col("vector")) / usual))).cast("int")
    ranks = F.sequence(F.lit(1), F.when(F.col("asks"), F.greatest(posts, F.lit(looked))).otherwise(posts))
    posted = indexed.withColumn("posts", posts).select("*", F.explode(ranks).alias("near")).select(
        "vec_id", "vector", "pivots",
        F.conv(F.hex(F.substring("pivots", F.col("near"), F.lit(1))), 16, 10).cast("int").alias("pivot"),
        (F.col("near") <= F.col("posts")).alias("held"),
        (F.col("asks") & (F.col("near") <= looked)).alias("asks"),
    )
    sizes = posted.groupBy("pivot").agg(F.count_if("held").alias("n"), F.count_if("asks").alias("q")).where("q > 0").collect()
    splits = {r.pivot: (max(1, -(-r.n // cfg.block_rows)), -(-r.q // cfg.block_queries)) for r in sizes}
    row_blocks = F.lit([splits.get(p, (1, 1))[0] for p in range(len(pivots))])
    query_blocks = F.lit([splits.get(p, (1, 1))[1] for p in range(len(pivots))])
    seen = F.lit([p in splits for p in range(len(pivots))])

    def blocks(frame: DataFrame, rows_in: Column, queries_in: Column) -> DataFrame:
        """Rows go to one row block against every query block, queries the other way round."""
        own = F.xxhash64("vec_id", F.lit(cfg.seed + 1))
        row = frame.where("held").select(
            "*", F.lit(False).alias("is_query"), F.pmod(own, rows_in).alias("rb"), F.explode(F.sequence(F.lit(0), queries_in - 1)).alias("qb")
        )
        query = frame.where("asks").select(
            "*", F.lit(True).alias("is_query"), F.explode(F.sequence(F.lit(0), rows_in - 1)).alias("rb"), F.pmod(own, queries_in).alias("qb")
        )
        return row.withColumn("rb", F.col("rb").cast("int")).unionByName(query.withColumn("qb", F.col("qb").cast("int")))

    at = F.col("pivot") + 1
    dealt = blocks(posted.where(F.element_at(seen, at)), F.element_at(row_blocks, at), F.element_at(query_blocks, at))
    found = dealt.groupBy("pivot", "rb", "qb").applyInPandas(_search_block(k, len(pivots), compared, cfg.shortlist), found_schema)
    found = staged(found.distinct(), "neighbours_found")

    total = indexed.count()
    counts = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= min(k, total - 1))
    short = indexed.where("asks").join(counts, F.col("vec_id") == F.col("query_id"), "left_anti").select("vec_id")
    short = short.withColumnRenamed("vec_id", "short_id").cache()
    lacking = short.count()
    if lacking:
        marked = indexed.join(short, F.col("vec_id") == F.col("short_id"), "left")
        marked = marked.withColumn("asks", F.col("short_id").isNotNull()).drop("short_id").withColumns({"pivot": F.lit(0), "held": F.lit(True)})
        everything = blocks(marked, F.lit(-(-total // cfg.block_rows)), F.lit(-(-lacking // cfg.block_queries)))
        more = everything.groupBy("pivot", "rb", "qb").applyInPandas(_search_block(k, len(pivots), compared, 1.0), found_schema)
        found = found.join(short, F.col("query_id") == F.col("short_id"), "left_anti").unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
