"""Mixing overlapping sources to target weights by a min-cost flow of token capacity.

Documents may belong to several sources.  All documents with the same set of
sources form a pattern; one row per pattern is enough to decide how much of it
serves which source.  A pattern can give its tokens once at no cost, a second
time at a higher cost, and so on, so the cheapest flow that fills the quotas
repeats as little text as possible.  Documents are then taken in a seeded order.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.running import running_total, shuffle_share

#: Weights of the sources in code point order, repeating.
CYCLE = (3, 1, 2)


def quotas(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Share ``budget`` by weight, at most ``most`` times its size to each source; what is cut off is shared again."""
    given, open_ = [0.0] * len(sizes), {i for i in range(len(sizes)) if sizes[i] > 0}
    while open_:
        left = budget - sum(g for i, g in enumerate(given) if i not in open_)
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            given[i] = most * sizes[i] if full else unit * weights[i]
        open_ = open_ - full if full else set()
    return given


def route(capacity: dict[str, int], members: dict[str, list[str]], wanted: dict[str, int], copies: int) -> dict[str, int]:
    """Tokens to take of each pattern so that the sources get what is wanted at the least repetition.

    The k-th copy of any text costs more than the one before, so the cheapest
    flow is found by filling the quotas from first copies as far as any path
    allows, then from second copies, and so on.
    """
    taken: dict[str, int] = dict.fromkeys(capacity, 0)
    flow: dict[tuple[str, str], int] = defaultdict(int)
    users = defaultdict(list)
    for pattern, sources in members.items():
        for source in sources:
            users[source].append(pattern)
    missing = dict(wanted)
    for level in range(1, copies + 1):
        free = {p: level * c - taken[p] for p, c in capacity.items()}
        for source in sorted(missing):
            while missing[source] > 0:
                # Walk back from the source that lacks tokens to a pattern with free ones; on the way
                # a pattern may serve this source instead of another that can be served elsewhere.
                came: dict[str, tuple[str, str]] = {}
                seen, queue, end = {source}, deque([source]), None
                while queue and end is None:
                    needy = queue.popleft()
                    for pattern in users[needy]:
                        if pattern in came:
                            continue
                        came[pattern] = (needy, pattern)
                        if free[pattern] > 0:
                            end = pattern
                            break
                        for other in members[pattern]:
                            if other not in seen and flow[pattern, other] > 0:
                                seen.add(other)
                                came["\0" + other] = (pattern, other)
                                queue.append(other)
                if end is None:
                    break
                path, pattern = [], end
                while True:
                    needy = came[pattern][0]
                    path.append((pattern, needy))
                    if needy == source:
                        break
                    pattern = came["\0" + needy][0]
                    path.append((pattern, needy))
                amount = min(free[end], missing[source], *(flow[edge] for edge in path[1::2]))
                for i, edge in enumerate(path):
                    flow[edge] += -amount if i % 2 else amount
                free[end] -= amount
                taken[end] += amount
                missing[source] -= amount
    return taken


def mix_sources(
    docs: DataFrame, sources: Column, size: Column, budget_share: float = 1.5, copies: int = 2,
    ids: tuple[str, ...] = ("doc_id",), seed: int = 29,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the document) to every row.

    ``sources`` is an array with the sources of a document and ``size`` its
    tokens.  The mix takes ``budget_share`` times all tokens.  Sources in code
    point order weigh 3, 1, 2, repeating; null counts as a source and comes last,
    an empty or null array as [null].  No source gets more than ``copies`` times
    its size, and no document is taken more often than that.  For a document of
    several sources, ``source_size`` and ``target`` are sums over them.

    Only one row for each distinct set of sources is collected.  Texts of size 0
    are taken like any other.  Repeated rows count each.  Working columns (_size,
    _pattern, _share, _before, _all, _whole, _more) must not occur in ``docs``.
    """
    members = F.when(F.size(sources) > 0, F.array_sort(F.array_distinct(sources))).otherwise(F.array(F.lit(None).cast("string")))
    sized = docs.withColumn("_size", size.cast("long")).withColumn("_pattern", F.to_json(members))
    found = sized.groupBy("_pattern").agg(F.sum("_size").alias("n"), F.first(members).alias("sources")).collect()
    if not found:
        return docs.select("*", *(F.lit(0).cast(t).alias(c) for c, t in (("source_size", "long"), ("target", "double"), ("copies", "long"))))
    # Names sort by code point with null last.
    held = {r["_pattern"]: ["1" if x is None else "0" + x for x in r["sources"]] for r in found}
    capacity = {r["_pattern"]: int(r["n"]) for r in found}
    of_source: dict[str, int] = defaultdict(int)
    for pattern, sources_ in held.items():
        for source in sources_:
            of_source[source] += capacity[pattern]
    order = sorted(of_source)
    given = quotas([of_source[s] for s in order], [CYCLE[i % 3] for i in range(len(order))], budget_share * sum(capacity.values()), copies)
    target = dict(zip(order, given, strict=True))
    taken = route(capacity, held, {s: round(t) for s, t in target.items()}, copies)
    plan = pd.DataFrame([
        (p, sum(of_source[s] for s in held[p]), sum(target[s] for s in held[p]), *divmod(taken[p], max(1, capacity[p])))
        for p in sorted(capacity)
    ], columns=["_pattern", "source_size", "target", "_whole", "_more"])
    placed = running_total(sized.withColumn("_share", shuffle_share(seed, *ids)), "_pattern", "_share", list(ids), "_size", "_before", "_all")
    # The document on the border is taken if that comes nearer to the quota.
    once_more = (F.col("_before") + F.col("_size") / 2 <= F.col("_more")) & (F.col("_more") > 0)
    return (
        placed.join(docs.sparkSession.createDataFrame(plan), "_pattern")
        .withColumn("copies", F.col("_whole") + once_more.cast("long"))
        .drop("_size", "_pattern", "_share", "_before", "_all", "_whole", "_more")
    )
