"""Mixing of document sources to target weights by iterative proportional fitting.

Token counts per combination of source, language and topic are raked until
their sums meet the target share of every source, language and topic; each
document is then sampled with the probability that its combination needs for a
sample of a given size.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.text_columns import n_words
from holdwise.llm.workspace import Workspace
from holdwise.session import bounded_broadcast

#: Words that decide a text's topic; the first topic with one of them applies.  What stands for redacted data counts too.
TOPIC_WORDS = {
    "licensing": r"(?i)\blicen[cs]ed? |\bcopyright\b",
    "contact": r"@|\+[0-9]|\[(?:EMAIL|PHONE)\]",
    "tables": r" \| ",
}
PASSES_PER_WRITE, TOLERANCE, MOST_WRITES = 4, 1e-4, 10
#: Share of all tokens that a sample holds.
KEPT_SHARE = 0.9
#: Misses of a target that are logged one by one, the largest first.
LOGGED = 20

_log = logging.getLogger(__name__)


def topic_of(text: Column) -> Column:
    """Topic of a text by its words; ``general`` if none fits or the text is null."""
    topics = [F.when(F.rlike(text, F.lit(pattern)), F.lit(topic)) for topic, pattern in TOPIC_WORDS.items()]
    return F.coalesce(*topics, F.lit("general"))


def measured_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, source, language, topic and word count of each document."""
    text = F.col(text_column)
    return documents.select(id_column, "source", "lang", topic_of(text).alias("topic"), n_words(text).alias("n_words"))


def _cell(dimension: str) -> str:
    return f"cell_{dimension}"


def _log_misses(misses: DataFrame, reason: str, work: Workspace) -> None:
    """Log the largest misses by ``gap``, their relative distance from the target; the workspace keeps all."""
    misses = work.keep(misses)
    if n := misses.count():
        _log.warning("%d targets are missed, as %s; all are listed in %s", n, reason, f"{work.path}/{work.count:03d}")
        for row in misses.orderBy(F.abs("gap").desc()).limit(LOGGED).collect():
            _log.warning("%s: %+.2f%%", ", ".join(f"{k} {v}" for k, v in row.asDict().items() if k != "gap"), 100 * row.gap)


def _gaps(raked: DataFrame, dimensions: list[str]) -> DataFrame:
    """Relative distance of each value's sum from its target, for all dimensions."""
    gaps = [
        raked.groupBy(F.lit(d).alias("dimension"), F.nullif(F.col(_cell(d)), F.lit("\0")).alias("value")).agg(
            (F.sum("share") / F.first(f"target_{d}") - 1).alias("gap")
        )
        for d in dimensions
    ]
    return reduce(DataFrame.union, gaps)


def target_shares(cells: DataFrame, dimension: str, exponent: float, wanted: dict[str | None, float]) -> DataFrame:
    """Target share of the tokens for each value of a dimension.

    Values in ``wanted`` get the share stated there.  The others divide the
    rest by their tokens raised to the exponent: 1 keeps their mix, 0 makes
    them equal.  Shares are scaled to a sum of 1, so those of absent values fall to the others.
    """
    everything = Window.partitionBy()
    cell, target = _cell(dimension), f"target_{dimension}"
    stated = F.lit(None).cast("double")
    for value, share in wanted.items():
        stated = F.when(F.col(cell) == F.lit("\0" if value is None else value), F.lit(float(share))).otherwise(stated)
    sums = cells.groupBy(cell).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("own")).withColumn("stated", stated)
    rest = F.greatest(1 - F.coalesce(F.sum("stated").over(everything), F.lit(0.0)), F.lit(0.0))
    others = F.sum(F.when(F.col("stated").isNull(), F.col("own"))).over(everything)
    shares = sums.withColumn(target, F.coalesce("stated", rest * F.col("own") / others))
    return shares.select(cell, (F.col(target) / F.sum(target).over(everything)).alias(target))


def raked_cells(
    cells: DataFrame, exponents: dict[str, float], work: Workspace, shares: dict[str, dict[str | None, float]] | None = None
) -> DataFrame:
    """Add ``share``, the raked share of all tokens, to rows of ``tokens`` per cell.

    ``target_shares`` gives the target of each value of a dimension, from its
    exponent and the ``shares`` stated for it.  Passes over the dimensions go on until every sum is within
    the tolerance of its target, or 40 times.  Targets can contradict each
    other: where a language occurs only in a source that has no other language,
    both have the same sum but may have different targets, which no number of
    passes meets.  The gaps that remain are then logged by dimension and value.
    """
    own = {d: Window.partitionBy(_cell(d)) for d in exponents}
    totals = cells.agg(F.sum("tokens").alias("all_tokens"))
    targets = {d: target_shares(cells, d, e, (shares or {}).get(d, {})) for d, e in exponents.items()}
    raked = cells.join(F.broadcast(totals)).withColumn("share", F.col("tokens") / F.col("all_tokens")).drop("all_tokens")
    for d, target in targets.items():
        raked = raked.join(target, _cell(d))
    raked = work.keep(raked)
    for _ in range(MOST_WRITES):
        for _ in range(PASSES_PER_WRITE):
            for d, window in own.items():
                raked = raked.withColumn("share", F.col("share") * F.col(f"target_{d}") / F.sum("share").over(window))
        raked = work.keep(raked)
        gaps = _gaps(raked, list(exponents))
        if (gaps.agg(F.max(F.abs("gap"))).first()[0] or 0.0) <= TOLERANCE:
            return raked
    _log_misses(gaps.filter(F.abs("gap") > TOLERANCE), "the targets contradict each other or need more passes", work)
    return raked


def sampled_cells(cells: DataFrame, kept_share: float) -> DataFrame:
    """Add ``probability`` and ``reached`` to rows of ``tokens`` and ``weight`` per cell.

    All weights are scaled alike and capped at 1, so that the expected sample
    holds ``kept_share`` of the tokens.  With the cells in order of falling
    weight, each possible number of capped cells gives a scale; the largest of
    these is the one that holds.
    """
    everything = Window.partitionBy()
    falling = Window.orderBy(F.desc("weight"))
    above = F.coalesce(F.sum("tokens").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("tokens") * F.col("weight")).over(falling.rowsBetween(0, Window.unboundedFollowing))
    scale = (F.lit(kept_share) * F.sum("tokens").over(everything) - above) / rest
    scaled = cells.withColumn("scale", scale).withColumn("scale", F.max("scale").over(everything))
    probability = F.least(F.lit(1.0), F.col("scale") * F.col("weight"))
    return scaled.withColumn("probability", probability).withColumn("reached", F.col("probability") / (kept_share * F.col("weight"))).drop("scale")


def mix_to_targets(
    documents: DataFrame,
    exponents: dict[str, float],
    work: Workspace,
    id_column: str = "doc_id",
    tokens_column: str = "n_words",
    seed: int = 0,
    kept_share: float = KEPT_SHARE,
    shares: dict[str, dict[str | None, float]] | None = None,
) -> DataFrame:
    """Add ``weight``, ``probability``, ``reached`` and ``sampled`` to each row.

    ``exponents`` names the columns to balance and how strongly, and ``shares``
    states target shares of single values, as in ``{"source": {"web": 0.3}}``;
    the key ``None`` stands for nulls.  ``weight`` is
    the raked over the actual share of the row's combination of values;
    ``probability`` is that scaled so that the expected sample holds
    ``kept_share`` (above 0, at most 1) of all tokens, whatever the rarest value is.
    Combinations too scarce for their target are taken whole, once, and the
    others fill their place: ``reached`` is the expected share of the row's
    combination in the sample over its target, and combinations that stay below
    it are logged.  The draw depends only on the seed and the id, so equal ids are
    drawn alike and a repeated run gives the same sample.

    Nulls in a balanced column form a value of their own.  Rows without tokens
    carry no weight in the mix: they get weight 1, reach their target and are always sampled.
    Existing columns of the added names are replaced.  An empty table gives no
    rows.
    """
    added = {"weight", "probability", "reached", "sampled"}
    rest = [c for c in documents.columns if c.lower() not in added]
    keys = {_cell(d): F.coalesce(F.col(d).cast("string"), F.lit("\0")) for d in exponents}
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(2**40)) / 2**40
    rows = documents.select(
        F.struct(*rest).alias("document"), F.col(tokens_column).alias("tokens"), draw.alias("draw"), *(c.alias(k) for k, c in keys.items())
    )
    cells = rows.filter("tokens > 0").groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    raked = raked_cells(work.keep(cells), exponents, work, shares)
    everything = Window.partitionBy()
    weight = F.col("share") * F.sum("tokens").over(everything) / F.col("tokens")
    weights = work.keep(sampled_cells(raked.select(*keys, "tokens", weight.alias("weight")), kept_share))
    named = [F.nullif(F.col(_cell(d)), F.lit("\0")).alias(d) for d in exponents]
    scarce = weights.filter(F.col("reached") < 1 - TOLERANCE).select(*named, (F.col("reached") - 1).alias("gap"))
    _log_misses(scarce, "these combinations have too few documents", work)
    weights = bounded_broadcast(weights.drop("tokens"))

    has_tokens = F.coalesce(F.col("tokens") > 0, F.lit(False))
    of_cell = {c: F.when(has_tokens, F.col(c)).otherwise(1.0) for c in ("weight", "probability", "reached")}
    return rows.join(weights, list(keys), "left").select(
        "document.*", *(c.alias(name) for name, c in of_cell.items()), (F.col("draw") < of_cell["probability"]).alias("sampled")
    )
