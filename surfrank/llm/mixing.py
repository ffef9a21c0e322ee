"""Mixing documents to target token shares by iterative proportional fitting.

Tokens are summed for every combination of source, language and topic.  The
sums are scaled in turn until each of the three marginals has its target, and
the fitted weights become the probabilities with which documents are sampled.

Every value of a marginal has its own target.  Up to ``FEW_CELLS`` combinations
are fitted in memory; a larger table is fitted by Spark, in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.llm.columns import free_name
from surfrank.session import discard, new_run_dir, snapshot

FEW_CELLS = 200_000
FLATTEN = 0.5  # flattened targets: present shares to this power
#: Share of all tokens that a flattened corpus keeps.  Scarce sources stay whole
#: and the others fill up to it, so that no tiny source decides how much is kept.
KEPT = 0.8


def rake(
    cells: np.ndarray, targets: list[np.ndarray], at: np.ndarray | None = None, rounds: int = 500, tolerance: float = 1e-9
) -> np.ndarray:
    """``cells`` scaled along each axis until its sums are ``targets`` (shares).

    ``at`` has each cell's category on every axis; without it they are the
    cell's place in the array.  A target for a category without tokens cannot
    be met and is spread over the others in proportion.
    """
    at = np.indices(cells.shape) if at is None else at
    fitted = cells / max(cells.sum(), 1e-300)
    for _ in range(rounds):
        off = 0.0
        for place, target in zip(at, targets):
            sums = np.bincount(place.ravel(), fitted.ravel(), len(target)).astype(float)
            wanted = np.where(sums > 0, target, 0)
            wanted = wanted / max(wanted.sum(), 1e-300)
            factor = np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0)
            off = max(off, np.abs(wanted - sums).max(initial=0))
            fitted = fitted * factor[place]
        if off < tolerance:
            break
    return fitted


def sampling_rates(cells: np.ndarray, fitted: np.ndarray, budget: float | None = None) -> np.ndarray:
    """The rate for each cell, at most 1, that gives the fitted shares.

    Without a ``budget`` (a share of all tokens) as much is kept as the shares
    allow.  A larger budget keeps scarce cells whole and fills up with others.
    """
    need = np.divide(fitted, cells, out=np.zeros_like(fitted), where=cells > 0)
    if not need.max(initial=0):
        return need
    if budget is None:
        return need / need.max()
    low, high = 0.0, 1 / need[need > 0].min()
    for _ in range(200):
        middle = (low + high) / 2
        if (np.minimum(1, middle * need) * cells).sum() < budget * cells.sum():
            low = middle
        else:
            high = middle
    return np.minimum(1, high * need)


def topic_of(text: Column) -> Column:
    """A coarse topic for texts that carry none: licence, contact, table or prose."""
    low = F.lower(text)
    return (
        F.when(F.contains(low, F.lit("licens")) | F.contains(low, F.lit("copyright")), "licence")
        .when(F.contains(text, F.lit("@")), "contact")
        .when(F.contains(text, F.lit(" | ")), "table")
        .otherwise("prose")
    )


def mix(
    docs: DataFrame,
    keys: Mapping[str, Column],
    targets: Mapping[str, Mapping[str, float]] | None = None,
    flatten: Sequence[str] = (),
    budget: float | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with ``tokens``, ``rate`` and ``sampled``; all other columns stay.

    ``keys`` names the marginals and says how each is computed; ``targets`` has
    shares by name and value.  A marginal without targets keeps its present
    shares; one that is named in ``flatten`` gets them to the power
    ``FLATTEN``, so that large values shrink.  Nulls are a
    value of their own, tokens are words between blanks, and a text without
    any has no tokens.  Whether a document is sampled depends on a hash of its
    id and text, so repeated rows fare alike.  Columns of ``docs`` with one of
    the new names are replaced.
    """
    named = {free_name(docs, f"_key_{i}"): F.coalesce(key.cast("string"), F.lit("")) for i, key in enumerate(keys.values())}
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")
    rows = docs.withColumns({**named, "tokens": tokens})
    run_dir = new_run_dir(docs.sparkSession, "mixing")
    cells = snapshot(rows.groupBy(*named).agg(F.sum("tokens").alias("n")).where("n > 0"), f"{run_dir}/cells")
    goals = [((targets or {}).get(name), FLATTEN if name in flatten else 1.0) for name in keys]
    few = cells.count() <= FEW_CELLS
    rated = (_rates_in_memory if few else _rates_by_spark)(cells, list(named), goals, budget, run_dir)
    fitted = free_name(docs, "_rate")
    rated = rated.withColumnRenamed("_rate", fitted)
    joined = rows.join(F.broadcast(rated) if few else rated, list(named), "left")
    rate = F.coalesce(fitted, F.lit(0.0))
    chance = F.pmod(F.xxhash64(doc_id, text, F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    keep = [f"`{c}`" for c in docs.columns if c.lower() not in ("tokens", "rate", "sampled")]
    return joined.select(*keep, "tokens", rate.alias("rate"), (chance < rate).alias("sampled"))


Goal = tuple[Mapping[str, float] | None, float]  # shares by value, or the power of the present ones


def _rates_in_memory(cells: DataFrame, named: list[str], goals: list[Goal], budget: float | None, run_dir: str) -> DataFrame:
    """The columns ``named`` of ``cells`` with ``_rate``."""
    rows = sorted(map(tuple, cells.select(*named, "n").collect()))
    tokens = np.array([row[-1] for row in rows], float)
    at, shares = [], []
    for axis, (wanted, power) in enumerate(goals):
        values = {v: i for i, v in enumerate(sorted({row[axis] for row in rows}))}
        at.append(np.array([values[row[axis]] for row in rows], np.int64))
        now = np.bincount(at[-1], tokens, len(values))
        goal = now**power if wanted is None else np.array([float(wanted.get(v, 0)) for v in values])
        shares.append(goal / max(goal.sum(), 1e-300))
    rates = sampling_rates(tokens, rake(tokens, shares, np.array(at)), budget)
    table = [(*row[:-1], rate) for row, rate in zip(rows, rates.tolist())]
    return cells.sparkSession.createDataFrame(table, ", ".join([*(f"`{c}` string" for c in named), "_rate double"]))


def _rates_by_spark(
    cells: DataFrame, named: list[str], goals: list[Goal], budget: float | None, run_dir: str, rounds: int = 500, tolerance: float = 1e-6
) -> DataFrame:
    """Like ``_rates_in_memory``, for any number of cells; ends when a round moves less than ``tolerance`` of all tokens."""
    spark = cells.sparkSession
    total = float(cells.agg(F.sum("n")).first()[0])
    shares = []
    for i, (column, (wanted, power)) in enumerate(zip(named, goals)):
        now = cells.groupBy(column).agg(F.sum("n").cast("double").alias("now"))
        if wanted is None:
            goal = now.select(column, F.pow("now", F.lit(power)).alias("goal"))
        else:
            given = spark.createDataFrame([(v, float(x)) for v, x in wanted.items()], f"`{column}` string, goal double")
            goal = now.join(given, column, "left").select(column, F.coalesce("goal", F.lit(0.0)).alias("goal"))
        goal = snapshot(goal, f"{run_dir}/goal-{i}")
        whole = max(goal.agg(F.sum("goal")).first()[0], 1e-300)
        shares.append(goal.withColumn("goal", F.col("goal") / whole))

    fitted = cells.withColumn("fitted", F.col("n") / total)
    for number in range(rounds):
        after = fitted.withColumn("before", F.col("fitted"))
        for column, goal in zip(named, shares):
            sums = after.groupBy(column).agg(F.sum("fitted").alias("sum")).join(goal, column)
            factor = sums.select(column, F.when(F.col("sum") > 0, F.col("goal") / F.col("sum")).otherwise(0.0).alias("factor"))
            after = after.join(factor, column).withColumn("fitted", F.col("fitted") * F.col("factor")).drop("factor")
        after = snapshot(after, f"{run_dir}/round-{number}")
        if number:
            discard(spark, f"{run_dir}/round-{number - 1}")
        moved = after.agg(F.sum(F.abs(F.col("fitted") - F.col("before")))).first()[0]
        fitted = after.drop("before")
        if moved < tolerance:
            break

    need = fitted.withColumn("need", F.col("fitted") * total / F.col("n"))
    low, high = need.where("need > 0").agg(F.min("need"), F.max("need")).first()
    if not high:
        return need.select(*named, F.lit(0.0).alias("_rate"))
    level = 1 / high
    if budget is not None:
        # Narrow down the factor that keeps the budget, 30 candidates at a time.
        least, most = min(budget, 1.0) / high, 1 / low
        for _ in range(6):
            tried = np.geomspace(least, most, 32)
            kept = need.agg(*[F.sum(F.least(F.lit(1.0), F.col("need") * float(x)) * F.col("n")) for x in tried[1:-1]]).first()
            enough = 1 + sum(k < budget * total for k in kept)
            least, most = tried[enough - 1], tried[enough]
        level = float(most)
    return need.select(*named, F.least(F.lit(1.0), F.col("need") * level).alias("_rate"))
