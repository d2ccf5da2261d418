"""Mixing sources to target weights by balanced sampling (the cube method).

A source whose target is 1.3 times its size takes every document once and a
further 0.3 of them again. Which ones is a balanced sample: documents start with
the inclusion probability 0.3, and the cube method moves these probabilities
along the null space of the balancing constraints (the number of documents and
the number of words stay as they are) until they reach 0 or 1. Every move of
three documents settles at least one.

The flight runs in blocks of a source's documents, in parallel; at most two
undecided documents leave each block and meet in the next level's blocks. What
is left of a source at the end, two documents at most, is the landing problem:
the outcome nearest the balanced number of words wins.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import read_table, stored

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK = 1024
EDGE = 1e-9


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    bare = F.expr(rf"btrim({text}, ' \t\n\u000b\u000c\r')")
    return F.when(bare != "", F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, size``.

    Sources are weighted in order of code points, null last. Together they get
    ``share`` of all sizes, none more than ``most`` times its own: the excess
    goes to the others by weight until none is above its limit, so every target
    is ``min(limit, level * weight)`` for one common level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn("_w", listed[(F.row_number().over(order) - 1) % len(weights)])
    by_level = Window.orderBy(F.col("source_size") / F.col("_w"), F.col("source").asc_nulls_last())
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    limit = F.lit(float(most)) * F.col("source_size")
    levels = weighted.select(
        "source", "source_size", "_w", limit.alias("_limit"),
        ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
         / F.sum("_w").over(onward)).alias("_level"), F.row_number().over(by_level).alias("_at"))
    fits = F.when(F.col("_level") * F.col("_w") <= F.col("_limit"), F.struct("_at", "_level"))
    common = levels.withColumn("_common", F.min(fits).over(Window.partitionBy())["_level"])
    target = F.least(F.col("_limit"), F.coalesce(F.col("_common") * F.col("_w"), F.col("_limit")))
    return common.select("source", "source_size", target.alias("target"))


def fly(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Moves chances to 0 or 1, all but two at most, keeping their sum and their size-weighted sum."""
    out = chances.astype(float).tolist()
    size = sizes.astype(float).tolist()
    draws = rng.random(len(out) + 8).tolist()
    live: list[int] = []
    for i in range(len(out)):
        live.append(i)
        while len(live) == 3:
            a, b, c = live
            u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if u == (0.0, 0.0, 0.0):
                u = (1.0, -1.0, 0.0)
            up = min((1 - out[k]) / s if s > 0 else -out[k] / s for k, s in zip(live, u) if s)
            down = min(out[k] / s if s > 0 else (out[k] - 1) / s for k, s in zip(live, u) if s)
            step = up if draws[i] * (up + down) < down else -down
            for k, s in zip(live, u):
                out[k] += step * s
                if out[k] < EDGE or out[k] > 1 - EDGE:
                    out[k] = float(round(out[k]))
            live = [k for k in live if 0 < out[k] < 1]
    return np.array(out)


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decides the last open chances by the outcome nearest the expected size, then the expected number."""
    out = chances.copy()
    left = np.flatnonzero((out > 0) & (out < 1))
    aim, number = float(out[left] @ sizes[left]), float(out[left].sum())
    out[left] = min(itertools.product((0.0, 1.0), repeat=len(left)),
                    key=lambda x: (abs(np.dot(x, sizes[left]) - aim), abs(sum(x) - number), x))
    return out


def balanced_sample(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Decides each unit of ``doc_id, source, size, chance``: the same columns with chance 0 or 1.

    Decisions depend only on the rows, not on their order or partitioning.
    """
    counts = units.groupBy("source").agg(F.ceil(F.count("*") / block).cast("long").alias("_blocks"))
    open_units = (units.join(counts, units["source"].eqNullSafe(counts["source"])).drop(counts["source"])
                  .withColumn("_block", F.expr("pmod(xxhash64(doc_id, size), _blocks)")))
    schema = "doc_id long, source string, size long, chance double, _blocks long, _block long"
    open_units = open_units.select("doc_id", "source", "size", "chance", "_blocks", "_block")

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"], kind="stable", ignore_index=True)
        last, at = int(rows["_blocks"].iloc[0]), int(rows["_block"].iloc[0])
        sizes = rows["size"].to_numpy(float)
        chances = fly(rows["chance"].to_numpy(), sizes, np.random.default_rng([last, at, len(rows)]))
        return rows.assign(chance=land(chances, sizes) if last == 1 else chances)

    decided: list[DataFrame] = []
    while True:
        level = stored(open_units.groupBy("source", "_block").applyInPandas(settle, schema), "mix-level")
        decided.append(level.where("chance in (0, 1)"))
        open_units = level.where("chance > 0 and chance < 1")
        if open_units.isEmpty():
            break
        fewer = F.ceil(F.col("_blocks") / (block // 2)).cast("long")
        open_units = open_units.withColumn("_blocks", fewer).withColumn("_block", F.expr("pmod(_block, _blocks)"))
    out = decided[0]
    for level in decided[1:]:
        out = out.unionByName(level)
    return out.select("doc_id", "source", "size", "chance")


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the number of words (null or empty text: 0), ``copies`` 0, 1 or 2
    and ``taken`` their product. Every input row gets a row, repeated rows too.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                               word_count().alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("_rate", ratio).withColumn("_whole", F.floor(F.col("_rate") + EDGE))
    rates = rates.withColumn("chance", F.greatest(F.lit(0.0), F.col("_rate") - F.col("_whole")))
    rates = rates.withColumn("chance", F.when(F.col("chance") > EDGE, F.col("chance")).otherwise(0.0))
    narrow = rates.select(F.col("source").alias("_source"), "chance")
    units = sizes.join(narrow, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    chosen = balanced_sample(units.where("chance > 0")).unionByName(units.where("chance = 0"))
    named = rates.select(F.col("source").alias("_source"), "source_size", "target", "_whole")
    copies = (F.col("_whole") + F.col("chance")).cast("int")
    return (chosen.join(named, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def mixed_documents_table(spark: SparkSession, root: str) -> DataFrame:
    return mixed_documents(read_table(spark, root, "documents"))
