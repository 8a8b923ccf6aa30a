"""Mixes sources to target weights within a token budget.

Sources form a tree, for example domain, language, source. The budget flows from the root along the
weights. A leaf can give no more than ``epochs`` times its tokens; what it lacks is shared out by
weight among its siblings first, and only what those cannot give either goes to the siblings of the
parent. Each leaf then gives its documents as often as whole epochs fit its budget, and of one more
epoch, in a seeded order, the prefix that holds the rest.

Only sizes and hashes are ordered. The prefix of a leaf ends at a hash value, so the texts
themselves are filtered where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyforge.session import scratch_table, shuffle_partitions

#: By level, the target share of some of its values. The others at a place share the rest by their size.
Weights = dict[str, dict]


def token_estimate(text: str = "text") -> Column:
    """Words of a text: spaces and line breaks plus one."""
    return F.coalesce(F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1, F.lit(0)).cast("long")


def share_out(budget: float, weights: dict, most: dict) -> dict:
    """``budget`` by weight, where each child takes at most ``most`` and the others take over the rest."""
    given, open_ = dict.fromkeys(weights, 0.0), {c for c, w in weights.items() if w > 0 and most[c] > 0}
    while open_ and budget > 1e-6:
        total = sum(weights[c] for c in open_)
        full = {c for c in open_ if budget * weights[c] / total >= most[c]}
        if not full:
            return given | {c: budget * weights[c] / total for c in open_}
        given |= {c: most[c] for c in full}
        budget -= sum(most[c] for c in full)
        open_ -= full
    return given


def leaf_budgets(sizes: dict[tuple, int], weights: Weights, budget: float, epochs: int) -> dict[tuple, float]:
    """Tokens that each leaf gives. A leaf is a tuple with a value for each level of ``weights``."""
    levels = list(weights)

    def children(depth: int, held: dict[tuple, int]) -> tuple[dict, dict]:
        """The leaves under each child, and the children's weights."""
        under: dict = {}
        for leaf, n in held.items():
            under.setdefault(leaf[depth], {})[leaf] = n
        listed = {c: w for c, w in weights[levels[depth]].items() if c in under}
        rest = {c: sum(x.values()) for c, x in under.items() if c not in listed}
        scale = max(0.0, 1 - sum(listed.values())) / max(1, sum(rest.values()))
        return under, {c: listed[c] if c in listed else rest[c] * scale for c in under}

    def can_give(depth: int, held: dict[tuple, int]) -> float:
        if depth == len(levels):
            return float(sum(held.values()) * epochs)
        under, wanted = children(depth, held)
        return sum(can_give(depth + 1, x) for c, x in under.items() if wanted[c] > 0)

    def down(depth: int, held: dict[tuple, int], part: float) -> dict[tuple, float]:
        if depth == len(levels):
            return dict.fromkeys(held, part)
        under, wanted = children(depth, held)
        shares = share_out(part, wanted, {c: can_give(depth + 1, x) for c, x in under.items()})
        return {leaf: n for c, x in under.items() for leaf, n in down(depth + 1, x, shares[c]).items()}

    return down(0, sizes, budget) if sizes else {}


def mix(docs: DataFrame, levels: dict[str, str], weights: Weights, tokens: Column | None = None, budget: int | None = None,
        epochs: int = 4, seed: int = 11) -> DataFrame:
    """``docs`` drawn to the target weights, each row with its ``epoch`` (from 1).

    ``levels`` gives each level of the tree as a SQL expression, from the root down. ``tokens`` is a row's
    size, by default its words. The budget is the number of tokens there are unless it is given. Documents are taken whole; the one at which a leaf reaches
    its budget is the last. A null level is a value of its own. A document without tokens is kept if its
    place in the order is. Rows that are equal in all columns stay together. An own column called
    ``epoch`` is replaced; all others stay. An empty table gives no rows.

    The sizes of the leaves go to the driver: a row for each source, not for each document.
    """
    own = [c for c in docs.columns if c != "epoch"]
    at = [f"level_{i}" for i in range(len(levels))]
    places = [F.expr(e).alias(a) for e, a in zip(levels.values(), at, strict=True)]
    mark = F.xxhash64(*own).alias("mark")
    spots = scratch_table(docs.select(*places, mark, (token_estimate() if tokens is None else tokens).cast("long").alias("tokens")))
    sizes = {tuple(r[:-1]): r[-1] for r in spots.groupBy(*at).agg(F.sum("tokens")).collect()}
    given = leaf_budgets(sizes, {n: weights.get(n, {}) for n in levels}, sum(sizes.values()) if budget is None else budget, epochs)

    rows = []
    for leaf, part in given.items():
        whole = int(part / sizes[leaf] + 1e-9) if sizes[leaf] else epochs * (part > 0)
        rows.append((*leaf, whole, max(0.0, part - whole * sizes[leaf])))
    schema = spots.select(*at).schema.add("whole", "integer").add("rest", "double")
    plan = docs.sparkSession.createDataFrame(rows, schema)
    draw = F.xxhash64(F.lit(seed), "whole", "mark")

    def planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
        plan = plan.select(*[F.col(a).alias(f"plan_{a}") for a in at], *[c for c in plan.columns if c not in at])
        return rows.join(F.broadcast(plan), [F.col(a).eqNullSafe(F.col(f"plan_{a}")) for a in at]).drop(*[f"plan_{a}" for a in at])

    # Where the rest of each leaf ends: first the cell of hashes, then the hash in that cell.
    cells = 64 * shuffle_partitions(docs.sparkSession)
    drawn = planned(spots, plan.where("rest > 0.5")).select(*at, "rest", "tokens", draw.alias("draw")).withColumn(
        "cell", F.floor((F.col("draw") / 2.0**64 + 0.5) * cells))
    held = drawn.groupBy(*at, "rest", "cell").agg(F.sum("tokens").alias("held"))
    before = F.sum("held").over(Window.partitionBy(*at).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    last = held.withColumn("start", F.coalesce(before, F.lit(0))).where("start < rest AND rest <= start + held").select(*at, "cell", "start")
    inside = planned(drawn.withColumnRenamed("cell", "own_cell"), last).where("own_cell = cell")
    upto = F.sum("tokens").over(Window.partitionBy(*at).orderBy("draw").rowsBetween(Window.unboundedPreceding, -1))
    ends = inside.withColumn("upto", F.col("start") + F.coalesce(upto, F.lit(0))).where("upto < rest").groupBy(*at).agg(
        F.max("draw").alias("end"))
    plan = plan.join(ends.select(*[F.col(a).alias(f"end_{a}") for a in at], "end"),
                     [F.col(a).eqNullSafe(F.col(f"end_{a}")) for a in at], "left").select(*at, "whole", "end")
    times = F.col("whole") + F.when(draw <= F.col("end"), 1).otherwise(0)
    rows = docs.select(F.struct(*own).alias("row"), mark, *places)
    return planned(rows, plan).withColumn("times", times).where("times > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch")).select("row.*", "epoch")
