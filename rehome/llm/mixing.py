"""Mix documents of overlapping sources to target weights.

A document may belong to several sources. Documents with the same set of
sources are interchangeable for the quotas, so only their total size matters:
a minimum-cost flow sends capacity from these groups to the sources. Using a
group's text once costs least, and every repetition costs more than the one
before, so text is repeated only where new text has run out. The documents of
a group are then taken in a seeded random order.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rehome.llm.staging import free_name, set_aside, stage

MAX_USES = 3
#: About so many documents are dealt with one by one where a group's share ends.
DOCS_AT_THE_EDGE = 2_000


def share_out(total: float, sizes: Mapping, weights: Mapping, max_uses: int = MAX_USES) -> dict:
    """A target for each source: ``total`` shared by weight, none above ``max_uses`` times the source's size.

    What a source cannot take is shared again among the others by weight. A
    source without a weight gets nothing.
    """
    targets, left = dict.fromkeys(sizes, 0.0), float(total)
    sharing = [s for s in sizes if weights.get(s, 0) > 0]
    while sharing:
        unit = left / sum(weights[s] for s in sharing)
        full = [s for s in sharing if unit * weights[s] > max_uses * sizes[s]]
        if not full:
            return targets | {s: unit * weights[s] for s in sharing}
        targets |= {s: float(max_uses * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        sharing = [s for s in sharing if s not in full]
    return targets


def _cheapest_path(edges: dict, start, end) -> list | None:
    """The cheapest path with capacity left (costs may be negative, there is no negative cycle)."""
    cost, step, queue = {start: 0}, {}, [(0, 0, start)]
    order = 0
    while queue:
        at_cost, _, node = heapq.heappop(queue)
        if at_cost > cost[node]:
            continue
        for edge in edges[node]:
            to, capacity, price, _ = edge
            if capacity > 0 and at_cost + price < cost.get(to, float("inf")):
                cost[to], step[to] = at_cost + price, (node, edge)
                order += 1
                heapq.heappush(queue, (cost[to], order, to))
    if end not in cost:
        return None
    path = []
    while end != start:
        end, edge = step[end]
        path.append(edge)
    return path


def route(groups: Mapping[tuple, int], quotas: Mapping, max_uses: int = MAX_USES) -> dict[tuple, int]:
    """How much of each group of documents to use, repetitions counted.

    ``groups`` maps a tuple of sources to the total size of the documents that
    belong to exactly these; ``quotas`` maps a source to its target. The n-th
    use of a group costs n for each unit. Groups that share no source are
    solved on their own.
    """
    used = dict.fromkeys(groups, 0)
    together: dict = {}

    def top(source):
        while together.setdefault(source, source) != source:
            source = together[source]
        return source

    for group in groups:
        for source in group[1:]:
            together[top(source)] = top(group[0])
    parts = defaultdict(list)
    for group in groups:
        if group:
            parts[top(group[0])].append(group)
    for members in parts.values():
        edges: dict = defaultdict(list)

        def connect(a, b, capacity, price):
            there, back = [b, capacity, price, None], [a, 0, -price, None]
            there[3], back[3] = back, there
            edges[a].append(there)
            edges[b].append(back)

        for group in members:
            for use in range(1, max_uses + 1):
                connect("start", ("group", group), groups[group], use)
            for source in group:
                connect(("group", group), ("source", source), max_uses * groups[group], 0)
        for source in dict.fromkeys(s for group in members for s in group):
            connect(("source", source), "end", round(quotas.get(source, 0)), 0)
        while path := _cheapest_path(edges, "start", "end"):
            amount = min(edge[1] for edge in path)
            for edge in path:
                edge[1] -= amount
                edge[3][1] += amount
        for edge in edges["start"]:
            used[edge[0][1]] += edge[3][1]
    return used


def _fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Use documents once more, in their order, while they fit into what is left of the group's share."""
    docs = docs.sort_values(["order", "id"])
    left, extra = int(docs["left"].iloc[0]) if len(docs) else 0, []
    for size in docs["size"]:
        extra.append(int(size <= left))
        left -= size * extra[-1]
    return docs.assign(extra=extra)[["id", "extra"]]


def mix(docs: DataFrame, size_col: str, sources_col: str, weights: Mapping | None = None, *, id_col: str = "doc_id",
        max_uses: int = MAX_USES, seed: int = 0) -> DataFrame:
    """``docs`` plus ``uses`` (0 to ``max_uses``), and ``source_size`` and ``target`` of its first source.

    ``sources_col`` is a source name or an array of them; NULL is a source of
    its own. ``weights`` maps sources to weights; without it, sources in code
    point order (NULL last) weigh 1, 2, 3, and so on again. The targets share
    out the size of the whole corpus. What is taken of a group misses its share
    by less than one of the group's small documents. The same rows and seed
    give the same mix, whatever the partitioning.

    Sizes that are NULL or negative count as zero, and documents of size zero
    are used once. Rows repeated with their id are used together. A document
    with an empty array of sources is not used. No rows give no rows. Existing
    columns of the added names are replaced. The driver holds one total for
    each distinct set of sources, never documents.
    """
    added = ["uses", "source_size", "target"]
    docs, restore = set_aside(docs.drop(*[c for c in added if c not in (id_col, size_col, sources_col)]),
                              id_col, size_col, sources_col)
    size, group, order, bucket = (free_name(docs, f"_{x}") for x in ("size", "group", "order", "bucket"))
    sources = F.col(sources_col)
    if docs.schema[sources_col].dataType.typeName() != "array":
        sources = F.array(sources)
    sources = F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))))
    keyed = docs.withColumns({size: F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long"),
                              group: F.to_json(sources), order: F.xxhash64(F.lit(seed), F.col(id_col))})
    spark = docs.sparkSession
    totals = {r[0]: (tuple(json.loads(r[0])), r[1], r[2]) for r in
              keyed.groupBy(group).agg(F.sum(size), F.count(F.lit(1))).toLocalIterator()}
    owned: dict = defaultdict(int)
    for members, total, _ in totals.values():
        for source in members:
            owned[source] += total
    if weights is None:
        ranked = sorted(owned, key=lambda s: (s is None, s or ""))
        weights = {s: 1 + i % 3 for i, s in enumerate(ranked)}
    targets = share_out(sum(t for _, t, _ in totals.values()), owned, weights, max_uses)
    amounts = route({members: total for members, total, _ in totals.values()}, targets, max_uses)
    plan = spark.createDataFrame(
        [(key, *divmod(amounts[members], total or 1), max(1, count // DOCS_AT_THE_EDGE),
          owned[members[0]] if members else 0, targets[members[0]] if members else 0.0)
         for key, (members, total, count) in totals.items()],
        f"{group} string, _base long, _rest long, _buckets long, source_size long, target double")
    # The plan comes from the driver, so it is small enough for every executor.
    dealt = keyed.join(F.broadcast(plan), group).withColumn(bucket, F.pmod(F.col(order), F.col("_buckets")))

    # Whole buckets are used once more until one no longer fits; that one is dealt with by document.
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    filled = (dealt.groupBy(group, bucket).agg(F.sum(size).alias("_held"), F.first("_rest").alias("_rest"))
              .withColumn("_left", F.col("_rest") - F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
              .select(group, bucket, "_left", (F.col("_left") >= F.col("_held")).alias("_whole")))
    filled = stage(filled, "mix_buckets")
    edge = dealt.join(filled.where("_left > 0 and not _whole"), [group, bucket])
    edge = edge.groupBy(group, F.col(id_col).alias("id")).agg(
        F.first(order).alias("order"), F.sum(size).alias("size"), F.first("_left").alias("left"))
    id_type = docs.schema[id_col].dataType.simpleString()
    extra = stage(edge.groupBy(group).applyInPandas(lambda g: _fill(g), f"id {id_type}, extra int"), "mix_edge")
    extra = extra.where("extra = 1 and id is not null").select(F.col("id").alias("_extra_id"))
    used = (dealt.join(filled, [group, bucket], "left")
            .join(extra, F.col(id_col) == F.col("_extra_id"), "left"))
    more = F.when(F.col("_whole") | F.col("_extra_id").isNotNull(), 1).otherwise(0)
    uses = F.when((F.col(size) == 0) & (F.col(group) != "[]"), 1).otherwise(F.col("_base") + more)
    return restore(used.withColumn("uses", uses.cast("int")).select(docs.columns + added))
