"""Mix document sources to temperature weights, as blocks of equal token budget.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike)
and 1 (as they come). The exponent is the smallest that keeps within a limit on how often
a source repeats, or that brings the weights' entropy down to a target. Every source is
then read in passes, each a fresh permutation of its documents, until its part of the
budget is used up, and all sources advance through the blocks side by side, so that each
block holds the wanted mixture.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.llm.running import running_total
from aerofare.sources.tables import read_table
from aerofare.workspace import stored

#: The most passes over a source while the largest source is read once.
MAX_PASSES = 2.0
#: Tokens of one block.
BLOCK_TOKENS = 1 << 20

#: Exponents tried in one job; each job narrows the bracket by this factor.
_TRIED, _JOBS = 32, 4
_WORD = r"[^\x20\x09-\x0D]+"


def token_count(text: str = "text") -> Column:
    """Words of a text and one end mark; a null text has the mark alone."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Mixture:
    """An exponent and what it gives: the sum of powered shares and the budget in tokens."""

    exponent: float
    total: int
    powers: float
    budget: float

    def passes(self, tokens: Column) -> Column:
        """How often a source of so many tokens is read."""
        share = tokens / F.lit(float(self.total))
        return F.pow(share, F.lit(self.exponent - 1)) * F.lit(self.budget / self.total / self.powers)


def find_mixture(sources: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None, budget: float | None = None) -> Mixture:
    """Bisect the exponent over ``sources`` (source, tokens) until the target is met.

    With ``max_passes`` it is the smallest exponent at which no source is read more often;
    with ``entropy`` (in nats, ``max_passes`` None) the smallest at which the weights'
    entropy is no greater. ``budget`` is the number of tokens to hand out; by default
    just enough that every document is read at least once. If even the plain shares miss
    the target, the exponent is 1. The sources stay distributed: each job returns sums
    for a few dozen exponents.
    """
    total, largest, least = sources.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not total:
        return Mixture(1.0, 1, 1.0, 0.0)
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0

    def mixture(exponent: float, powers: float) -> Mixture:
        enough = powers * total * (largest / total) ** (1 - exponent)
        return Mixture(exponent, total, powers, budget or enough)

    for _ in range(_JOBS):
        tried = [low + (high - low) * k / _TRIED for k in range(_TRIED + 1)]
        sums = sources.agg(*[f(F.pow(share, F.lit(e))) for e in tried for f in (F.sum, lambda x: F.sum(x * F.ln(share)))]).first()
        for k, exponent in enumerate(tried):
            powers, logs = sums[2 * k], sums[2 * k + 1]
            found = mixture(exponent, powers)
            if max_passes is not None:
                met = found.budget / total / powers * (least / total) ** (exponent - 1) <= max_passes * (1 + 1e-9)
            else:
                met = entropy is None or math.log(powers) - exponent * logs / powers <= entropy + 1e-9
            if met or k == _TRIED:
                low, high = tried[max(k - 1, 0)], exponent
                break
    return found


def mix_sources(spark: SparkSession, rows: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None, budget: float | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The mixture: ``rows`` repeated as weighted, with the columns ``pass`` and ``block``.

    Needs ``doc_id``, ``source`` and ``tokens`` (positive, see ``token_count``). ``pass``
    counts the readings of the source from 0, ``block`` is the block of ``block_tokens``
    tokens that the row falls into; columns of those names are replaced. Null and empty
    source names are one source, and rows that repeat an id count as they are. An empty
    table gives an empty result.
    """
    rows = rows.drop("pass", "block")
    named = rows.withColumn("_source", F.coalesce("source", F.lit("")))
    sources = stored(spark, named.groupBy("_source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    mixture = find_mixture(sources, max_passes, entropy, budget)
    plan = sources.select("_source", F.col("tokens").alias("_size"), mixture.passes(F.col("tokens")).alias("_passes"))
    last = F.greatest(F.ceil(F.col("_passes") - 1e-9).cast("int") - 1, F.lit(0))
    copies = named.join(plan, "_source").withColumn("pass", F.explode(F.sequence(F.lit(0), last)))
    copies = copies.withColumn("_order", F.xxhash64("doc_id", "pass", F.lit("pass order")))
    placed = running_total(copies, ["_source", "pass"], "_order", "tokens", "_before")
    progress = (F.col("pass") + F.col("_before") / F.col("_size")) / F.col("_passes")
    block = F.floor(progress * F.lit(mixture.budget / block_tokens)).cast("long").alias("block")
    used = progress < 1 - 1e-9
    # Rounding must not cost the largest source a document of its only reading.
    return placed.filter(used if budget else used | (F.col("pass") == 0)).select(*rows.columns, "pass", block)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all ``documents`` by source: doc_id, source, tokens, pass, block."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", token_count().alias("tokens"))
    return mix_sources(spark, stored(spark, documents, "document-tokens"))
