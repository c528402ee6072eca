"""Mixing a corpus to target weights over a tree of domains, languages and sources.

The token budget runs down the tree by weight.  A branch that holds fewer
tokens than its share gives all it has, and what it lacks goes to its siblings
by their weights; only what all siblings together cannot supply goes back to
the level above.  Each leaf then gives whole epochs of its documents and a
prefix of one more epoch, each epoch in its own seeded order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import stored

Path = tuple[str, ...]

UNKNOWN = "unknown"
DIGIT_BITS = 8
DIGITS = 4
TOP = 1 << (DIGIT_BITS * DIGITS)


def share_out(budget: float, weights: Sequence[float], capacities: Sequence[float]) -> list[float]:
    """Divide ``budget`` by weight; what a full part cannot take goes to the others by their weights."""
    given, room = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0 and capacities[i] > 0}
    left = min(budget, sum(capacities[i] for i in room))
    while room and left > 0:
        total = sum(weights[i] for i in room)
        full = {i for i in room if capacities[i] <= left * weights[i] / total}
        if not full:
            for i in room:
                given[i] = left * weights[i] / total
            break
        for i in full:
            given[i] = capacities[i]
        left -= sum(capacities[i] for i in full)
        room -= full
    return given


def leaf_budgets(budget: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Tokens for every leaf of the tree that the paths in ``supply`` span.

    ``weights`` gives the weight of a path or a beginning of one among its
    siblings; those not named weigh 1.  A weight of 0 leaves a branch out.
    """
    capacity: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[Path]] = defaultdict(set)
    for path, tokens in supply.items():
        usable = tokens * all(weights.get(path[:i], 1.0) > 0 for i in range(1, len(path) + 1))
        for i in range(len(path) + 1):
            capacity[path[:i]] += usable
            if i:
                children[path[: i - 1]].add(path[:i])
    out: dict[Path, float] = {}
    open_nodes: list[tuple[Path, float]] = [((), budget)]
    while open_nodes:
        node, tokens = open_nodes.pop()
        below = sorted(children.get(node, ()))
        if not below:
            out[node] = tokens
            continue
        open_nodes += zip(below, share_out(tokens, [weights.get(c, 1.0) for c in below], [capacity[c] for c in below]), strict=True)
    return {path: out[path] for path in supply if path in out}


def whole_budget(supply: Mapping[Path, float], max_epochs: int, weights: Mapping[Path, float]) -> float:
    """The smallest budget that gives every leaf with a weight at least what it holds.

    Goes up the tree: the largest branch for its weight sets what its siblings
    get, each up to ``max_epochs`` times what it holds.
    """
    need, room = dict(supply), {path: tokens * max_epochs for path, tokens in supply.items()}
    while need and () not in need:
        families: dict[Path, list[Path]] = defaultdict(list)
        for path in need:
            if weights.get(path, 1.0) > 0:
                families[path[:-1]].append(path)
        level = {parent: max(need[c] / weights.get(c, 1.0) for c in below) for parent, below in families.items()}
        need = {parent: sum(min(room[c], level[parent] * weights.get(c, 1.0)) for c in below) for parent, below in families.items()}
        room = {parent: sum(room[c] for c in below) for parent, below in families.items()}
    return need.get((), 0.0)


def mix_sources(
    docs: DataFrame, path_cols: Sequence[str], tokens_col: str, budget_share: float | None, weights: Mapping[Path, float],
    max_epochs: int = 1, seed: int = 0, id_col: str = "doc_id",
) -> DataFrame:
    """The chosen documents: id, the path columns, epoch, tokens, taken_tokens.

    The budget is ``budget_share`` of the tokens of all documents, or if None
    the smallest that takes every document of a branch with a weight.  No
    document is used in more than ``max_epochs`` epochs.
    A leaf's last document is taken in part if the budget ends within it
    (``taken_tokens`` < ``tokens``).  Null path values are the branch
    ``unknown``; documents without tokens are never chosen; rows of equal id
    count each on its own.  The driver holds one number per leaf and digit of
    the cut, never documents.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(f"path_{i}") for i, c in enumerate(path_cols)]
    rows = docs.select(F.col(id_col).alias("id"), *named, F.col(tokens_col).cast("long").alias("tokens")).where("tokens > 0")
    rows = stored(rows, "token-counts")
    paths = [f"path_{i}" for i in range(len(path_cols))]
    supply = {tuple(r[:-1]): r[-1] for r in rows.groupBy(*paths).agg(F.sum("tokens")).collect()}
    budget = whole_budget(supply, max_epochs, weights) if budget_share is None else budget_share * sum(supply.values())
    budgets = leaf_budgets(budget, {p: n * max_epochs for p, n in supply.items()}, weights)
    whole = {p: int(round(b) // supply[p]) for p, b in budgets.items()}
    rest = {p: int(round(b)) - whole[p] * supply[p] for p, b in budgets.items()}

    # Where each leaf's last epoch ends: digit by digit, the place in its seeded order that the budget reaches.
    leaf_fields = ", ".join(f"{p} string" for p in paths)
    table = lambda values: F.broadcast(docs.sparkSession.createDataFrame(values, f"{leaf_fields}, whole long, start long, rest long"))
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("whole"), F.col("id")), F.lit(TOP))
    start = dict.fromkeys(supply, 0)
    for digit in range(DIGITS):
        width = TOP >> (DIGIT_BITS * (digit + 1))
        ends = table([(*p, whole[p], start[p], rest[p]) for p in supply])
        inside = rows.join(ends, paths).withColumn("cell", F.floor((place - F.col("start")) / width)).where(f"cell between 0 and {(1 << DIGIT_BITS) - 1}")
        sums = defaultdict(dict)
        for r in inside.groupBy(*paths, "cell").agg(F.sum("tokens")).collect():
            sums[tuple(r[:-2])][r[-2]] = r[-1]
        for path, cells in sums.items():
            for cell in sorted(cells):
                if rest[path] < cells[cell] or cell == max(cells):
                    start[path] += cell * width
                    break
                rest[path] -= cells[cell]
    ends = table([(*p, whole[p], start[p], rest[p]) for p in supply])
    placed = rows.join(ends, paths).withColumn("place", place)
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy(*paths).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = placed.where("place = start").withColumn("part", F.least("tokens", F.greatest(F.lit(0), F.col("rest") - before)))
    other = placed.where("place <> start").withColumn("part", F.when(F.col("place") < F.col("start"), F.col("tokens")).otherwise(F.lit(0)))
    epochs = F.explode(F.sequence(F.lit(0), F.col("whole")))
    taken = other.union(last).select("*", epochs.alias("epoch")).withColumn("taken_tokens", F.when(F.col("epoch") < F.col("whole"), F.col("tokens")).otherwise(F.col("part")))
    names = [F.col(p).alias(c) for p, c in zip(paths, path_cols, strict=True)]
    return taken.where("taken_tokens > 0").select(F.col("id").alias(id_col), *names, "epoch", "tokens", "taken_tokens")
