"""Mixing a corpus to target weights over a tree of domains, languages and sources.

A token budget flows down the tree: each node divides its budget among its children by weight. A child
that holds too little, counting every document up to ``max_epochs`` times, takes what it can, and its
siblings share the rest by weight. Because no node is given more than its whole subtree holds, a
shortage is first made up by siblings and only what they cannot take reaches the level above.

Each source then contributes a prefix of a token stream: epoch after epoch of its documents, each epoch
in its own seeded order. Everything is plain DataFrame work: budgets are computed on one row per source,
and a source's cut is found from token sums per hash range, so no source is sorted or gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import published, text_of

LEVELS = ["domain", "lang", "source"]
#: Hash ranges per source and epoch, among which the end of a prefix is located.
RANGES = 4096

#: Letters of scripts that are written without spaces: Thai to Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: Words, and each punctuation mark on its own: the unit in which budgets are counted.
_TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
#: The same with each letter of those scripts on its own.
_TOKEN_OR_LETTER = rf"[{_UNSPACED}]|[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]+|[^\s\p{{L}}\p{{N}}]"


def token_estimate(text: str = "text") -> Column:
    """Number of words and punctuation marks of a text; 0 for NULL. Letters count singly in scripts without spaces."""
    count = lambda token: F.regexp_count(text_of(text), F.lit(token)).cast("long")
    return F.when(F.rlike(text_of(text), F.lit(f"[{_UNSPACED}]")), count(_TOKEN_OR_LETTER)).otherwise(count(_TOKEN))


def _weight(weights: dict[str, float], name: str) -> Column:
    """The weight of the value in ``name``; 1 where none is given."""
    given = F.lit(None).cast("double")
    for value, weight in weights.items():
        given = F.when(F.col(name) == value, F.lit(float(weight))).otherwise(given)
    return F.coalesce(given, F.lit(1.0))


def _divide(parents: DataFrame | None, nodes: DataFrame, keys: list[str], weight: Column,
            budget: float | None = None) -> DataFrame:
    """Budgets of ``nodes`` (``keys``, ``capacity``) from their parents' budgets.

    All children take ``weight * level`` tokens, or their capacity if that is less. With the children in
    the order in which they fill up, the level is the largest of (budget less what fuller children
    hold) / (weight of the others).
    """
    weighted = nodes.withColumn("weight", weight)
    above = keys[:-1]
    if parents is None:
        weighted = weighted.withColumn("parent_budget", F.lit(budget))
    else:
        weighted = weighted.join(parents.select(*above, F.col("budget").alias("parent_budget")), above)
    fills = (Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0)))
    order = fills.orderBy(F.col("capacity") / F.col("weight"), keys[-1])
    full = F.sum("capacity").over(order) - F.col("capacity")
    left = F.sum("weight").over(fills) - F.sum("weight").over(order) + F.col("weight")
    level = F.max("level").over(fills)
    return (weighted.filter("weight > 0")
            .withColumn("level", (F.col("parent_budget") - full) / left)
            .withColumn("budget", F.least("capacity", F.col("weight") * level))
            .select(*keys, "budget"))


def leaf_budgets(leaves: DataFrame, total: float, weights: dict[str, dict[str, float]],
                 max_epochs: int) -> DataFrame:
    """Token budgets per leaf of ``leaves`` (``domain``, ``lang``, ``source``, ``tokens``).

    A leaf that is left out on any level, by a weight of 0, has no budget and is no capacity of its parents.
    """
    for level in LEVELS:
        leaves = leaves.filter(_weight(weights.get(level, {}), level) > 0)
    capacity = leaves.select(*LEVELS, (F.col("tokens") * max_epochs).cast("double").alias("capacity"))
    budgets = None
    for depth in range(1, len(LEVELS) + 1):
        keys = LEVELS[:depth]
        nodes = capacity.groupBy(*keys).agg(F.sum("capacity").alias("capacity"))
        budgets = _divide(budgets, nodes, keys, _weight(weights.get(keys[-1], {}), keys[-1]), total)
    return budgets


def mix_sources(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]] | None = None,
                total_tokens: int | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """The documents that a mix of ``total_tokens`` takes from each source.

    ``domain`` gives a document's domain; ``weights`` maps ``domain``, ``lang`` and ``source`` to weights
    per value (1 where none is given, 0 to leave a value out). ``total_tokens`` defaults to the tokens of
    ``docs``.

    Returns ``doc_id``, ``text_hash``, ``domain``, ``lang``, ``source``, ``n_tokens`` and ``epoch`` (from
    0): one row for each time a document is taken. The document that reaches a source's budget is taken
    whole. A NULL domain, language or source is the value ``unknown``; a text without tokens is never
    taken, nor is any row of an empty table. Repeated rows are taken together.
    """
    named = [F.coalesce(c, F.lit("unknown")).alias(n) for n, c in
             (("domain", domain), ("lang", F.col("lang")), ("source", F.col("source")))]
    sized = published(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *named,
                                  token_estimate().alias("n_tokens")).filter("n_tokens > 0"), "mixing")
    leaves = sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
    total = total_tokens
    if total is None:
        total = sized.agg(F.sum("n_tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, float(total), weights or {}, max_epochs).join(leaves, LEVELS)
    # Whole epochs, and the tokens that the last, partial epoch still has to give.
    plan = published(budgets.select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest")), "mixing_plan")
    planned = sized.join(F.broadcast(plan) if plan.count() <= 100_000 else plan, LEVELS)
    whole = (planned.filter("whole > 0")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole") - 1))))

    draw = F.xxhash64(F.lit(seed), "whole", "doc_id", "text_hash")
    drawn = planned.filter("rest >= 1").select(
        "*", draw.alias("draw"), F.pmod(F.shiftright(draw, 20), F.lit(RANGES)).alias("range"))
    sums = drawn.groupBy(*LEVELS, "range").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.partitionBy(*LEVELS).orderBy("range")
    begins = published(sums.select(*LEVELS, "range", (F.sum("held").over(earlier) - F.col("held"))
                                   .alias("before"), "held"), "mixing_ranges")
    placed = drawn.join(begins, [*LEVELS, "range"]).filter("before < rest")
    inside = placed.filter("before + held <= rest")
    in_range = Window.partitionBy(*LEVELS, "range").orderBy("draw")
    last = (placed.filter("before + held > rest")
            .withColumn("reached", F.col("before") + F.sum("n_tokens").over(in_range) - F.col("n_tokens"))
            .filter("reached < rest"))
    columns = ["doc_id", "text_hash", *LEVELS, "n_tokens", "epoch"]
    partial_epoch = inside.unionByName(last.drop("reached")).withColumn("epoch", F.col("whole"))
    return whole.select(*columns).unionByName(partial_epoch.select(*columns))


def take_mix(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]] | None = None,
             total_tokens: int | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that ``mix_sources`` takes, with all their columns, once per epoch."""
    taken = (mix_sources(docs, domain, weights, total_tokens, max_epochs, seed)
             .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
             .agg(F.countDistinct("epoch").alias("__epochs")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("__epochs")))
    return docs.join(taken, same).withColumn("__time", times).select(*docs.columns)
