"""Exact, linearly interpolated quantiles without gathering a column in one task.

Spark's exact ``percentile`` keeps a counter for every distinct value and merges
them all in one task. Here the approximate quantile sketch first narrows each
wanted rank to a small value bracket (its rank error is at most n / accuracy).
A second pass counts, in one grouping, each value inside a bracket and the rows
that lie below brackets. Only a few hundred numbers reach the driver. A bracket
that fails to hold its ranks (tiny inputs, where the sketch's bound is loose) is
widened, up to the column's whole range, and that pass repeated for it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def _order_statistics(df: DataFrame, brackets: dict[tuple[str, float], tuple[float, float]],
                      ranks: dict[tuple[str, float], set[int]]) -> dict[tuple[tuple[str, float], int], float]:
    """Values at the wanted 0-based ranks, as far as the brackets hold them."""
    keys = list(brackets)
    # Besides its values inside a bracket, every row gives one set of the brackets that it lies below.
    sides = sum((F.when(F.col(c) < F.lit(brackets[c, p][0]), F.lit(1 << i)).otherwise(F.lit(0)) for i, (c, p) in enumerate(keys)),
                F.lit(0)).cast("double")
    marks = F.array_compact(F.array(F.struct(F.lit(-1).alias("k"), sides.alias("v")), *[
        F.when(F.col(c).between(F.lit(brackets[c, p][0]), F.lit(brackets[c, p][1])),
               F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v")))
        for i, (c, p) in enumerate(keys)]))
    counts = (df.select(F.explode(marks).alias("t")).groupBy("t.k", "t.v")
                .agg(F.count(F.lit(1)).alias("c"))).checkpoint()
    below = [0] * len(keys)
    for row in counts.where("k = -1").collect():
        for i in range(len(keys)):
            below[i] += row["c"] * (int(row["v"]) >> i & 1)
    counts = counts.where("k >= 0")
    running = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    offset = F.element_at(F.array(*[F.lit(n).cast("long") for n in below]), F.col("k") + 1)
    wanted = F.array(*[F.struct(F.lit(i).alias("k"), F.lit(r).cast("long").alias("r"))
                       for i, key in enumerate(keys) for r in sorted(ranks[key])])
    ranked = counts.withColumn("end", offset + F.sum("c").over(running))
    hits = (ranked.select("k", "v", "c", "end", F.explode(wanted).alias("w"))
                  .where("w.k = k AND w.r >= end - c AND w.r < end").select("k", "w.r", "v").collect())
    return {(keys[h["k"]], h["r"]): h["v"] for h in hits}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = SKETCH_ACCURACY, extra=()):
    """Quantiles at ``probs`` of each (non-null) column, interpolated at p * (n - 1).

    ``extra`` aggregate columns are computed along with the sketches and returned
    as the second element, a Row.
    """
    margin, missing, values = 3.0 / accuracy, None, {}
    while missing is None or missing:
        edge = lambda p, d: min(1.0, max(0.0, p + d))
        edges = sorted({edge(p, d) for p in probs for d in (-margin, margin)} - {0.0, 1.0}) or [0.5]
        row = df.agg(*[a for c in columns for a in (
            F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"),
            F.percentile_approx(c, edges, accuracy).alias(f"{c}__e"))], *(extra if missing is None else ())).first()
        if missing is None:
            first = row
            position = {(c, p): p * (row[f"{c}__n"] - 1) for c in columns if row[f"{c}__n"] for p in probs}
            ranks = {key: {math.floor(x), math.ceil(x)} for key, x in position.items()}
            missing = set(position)
            if not missing:
                break
        value_at = {c: {0.0: row[f"{c}__lo"], 1.0: row[f"{c}__hi"], **dict(zip(edges, row[f"{c}__e"] or []))}
                    for c in columns}
        brackets = {(c, p): (value_at[c][edge(p, -margin)], value_at[c][edge(p, margin)]) for c, p in sorted(missing)}
        values |= _order_statistics(df, brackets, ranks)
        missing = {key for key in missing if any((key, r) not in values for r in ranks[key])}
        margin *= 16

    def interpolated(key: tuple[str, float]) -> float:
        low, high = (values[key, f(position[key])] for f in (math.floor, math.ceil))
        return low + (position[key] - math.floor(position[key])) * (high - low)

    return {c: [interpolated((c, p)) if (c, p) in position else None for p in probs] for c in columns}, first
