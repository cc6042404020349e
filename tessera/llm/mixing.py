"""Mix sources to target weights with Sainte-Laguë quotas of equal blocks of words.

Each source's documents are laid end to end in a seeded order and cut into blocks of equally many
words.  Seats (one block each) go to the source with the highest quotient target / (2 * seats + 1),
which gives every output shard an integer quota per source.  Seats are filled with consecutive
blocks from a seeded start, so only the documents at the two ends of what is taken are cut and all
others stay whole; a quota beyond all blocks starts another pass.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD, documents_with, groups_for, packed_row, stored, text_of
from tessera.sources.readers import read_source


def share_targets(sizes: Sequence[int], weights: Sequence[float], max_passes: int) -> list[float]:
    """Share the sum of ``sizes`` by weight, no target above ``max_passes`` times its size.

    What a capped source cannot take is shared again among the others, until none is above.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), [i for i in range(len(sizes)) if sizes[i] > 0]
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > max_passes * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_passes * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def apportion(targets: Sequence[float], limits: Sequence[int], seats: int) -> list[int]:
    """Sainte-Laguë seats per source by highest quotients; a source stops at its limit.

    All seats whose quotient clears a common bound are handed out at once, the few that are left
    one by one, so the work does not grow with the number of seats.
    """
    seats = min(seats, sum(limits))

    def held(bound: float) -> list[int]:
        return [min(limit, int(t / bound + 0.5)) for t, limit in zip(targets, limits)]

    if seats <= 0 or not any(targets):
        return [0] * len(targets)
    low, high = sum(targets) / (seats + len(targets)) / 4, 4 * sum(targets) / seats + 1
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(held(middle)) > seats else (low, middle)
    got = held(high)
    queue = [(-t / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, got)) if n < limits[i] and t > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(got)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        got[i] += 1
        if got[i] < limits[i]:
            heapq.heappush(queue, (-targets[i] / (2 * got[i] + 1), i))
    return got


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_passes: int = 3,
    block_words: int = 64,
    shards: int = 8,
    seed: int = 17,
    rows_per_group: int = 50_000,
    with_rows: bool = False,
) -> DataFrame:
    """Say which words of every document the mix takes.

    Sources are weighed in code-point order, NULL last, by ``weights`` in turn; together the
    targets equal all words.  Returns ``doc_id, source, size, source_size, target, taken, spans``:
    ``spans`` lists the taken runs of words (``start``, ``words``) with the shards that get a copy
    each, and ``taken`` counts their words, copies included.  A document without words has no
    spans.  One row per source passes through the driver.  ``with_rows`` adds ``row``, the whole
    input row.
    """
    rows = stored(
        docs.select(
            "doc_id", "source", F.xxhash64("doc_id", text_of(), F.lit(seed)).alias("draw"),
            F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"),
            *[packed_row(docs, ("n_chars",)).alias("row")] * with_rows,
        ),
        "mix-rows",
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], max_passes)
    blocks = [math.ceil(s / block_words) for s in sizes]
    house = round(sum(sizes) / block_words)
    limits = [max_passes * n for n in blocks]
    quotas = [apportion(targets, limits, round(house * (s + 1) / shards)) for s in range(shards)]
    plan = []
    for i, r in enumerate(totals):
        turn = random.Random(f"{seed}:{r['source']}").randrange(max(1, blocks[i]))
        plan.append((r["source"], sizes[i], targets[i], blocks[i], turn, [q[i] for q in quotas]))
    schema = "source string, source_size long, target double, blocks long, turn long, quotas array<long>"
    plan_rows = docs.sparkSession.createDataFrame(plan, schema).withColumnRenamed("source", "plan_source")

    # Word offsets within a source: a running sum in hash groups plus each group's start, so that a
    # source with a large share of the rows is spread over many tasks.
    groups = groups_for(sum(r["rows"] for r in totals), rows_per_group)
    dealt = rows.withColumn("group", F.pmod("draw", F.lit(groups)))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("source", "group").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("start_source"), F.col("group").alias("start_group"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("first"),
    )
    within = (
        Window.partitionBy("source", "group").orderBy("draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    laid = (
        dealt.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("group") == F.col("start_group")))
        .join(plan_rows, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("begin", F.col("first") + F.col("ahead"))
    )

    def span(block: Column) -> Column:
        start = F.greatest(block * block_words, F.col("begin"))
        end = F.least((block + 1) * block_words, F.col("begin") + F.col("size"))
        seat = F.pmod(block + F.col("turn"), F.col("blocks"))
        taken = F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda c: seat + c * F.col("blocks")),
            lambda s: s < F.element_at("quotas", -1),
        )
        return F.struct(
            (start - F.col("begin")).alias("start"),
            (end - start).alias("words"),
            F.transform(taken, lambda s: F.size(F.filter("quotas", lambda q: q <= s))).alias("shards"),
        )

    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words)
    spans = F.when(F.col("size") > 0, F.filter(F.transform(F.sequence(first, last), span), lambda s: F.size(s["shards"]) > 0))
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"] * F.size(s["shards"]))
    return (
        laid.withColumn("spans", F.coalesce(spans, F.array().cast("array<struct<start:bigint,words:bigint,shards:array<int>>>")))
        .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "spans", *["row"] * with_rows)
    )


def mix_documents(docs: DataFrame, max_passes: int = 3) -> DataFrame:
    """The mixed documents themselves, a row for every copy of a document that the mix takes.

    A copy of which the mix takes only some blocks keeps those words, with the white space before
    each.  Documents that the mix leaves out are dropped.
    """
    plan = mix_plan(docs, max_passes=max_passes, with_rows=True)
    copies = plan.select("row", "size", "spans", F.explode(F.sequence(F.lit(1), F.lit(max_passes))).alias("copy"))
    copies = copies.withColumn("runs", F.filter("spans", lambda s: F.size(s["shards"]) >= F.col("copy")))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = copies.where(F.size("runs") > 0).select(
        "row", "runs", text.alias("text"),
        (F.aggregate("runs", F.lit(0).cast("long"), lambda n, s: n + s["words"]) == F.col("size")).alias("whole"),
        F.inline(F.array(F.struct(words.alias("words")))),
    )
    part = F.array_join(F.flatten(F.transform(
        "runs", lambda s: F.slice("words", (s["start"] + 1).cast("int"), s["words"].cast("int"))
    )), "")
    return documents_with(cut, F.when(F.col("whole"), F.col("text")).otherwise(part), docs.columns)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 5, 2 and 1 in turn."""
    plan = mix_plan(read_source(spark, source_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")
