"""Quality rules whose cutoffs are certified on labelled documents.

Fixed rules reject texts that are too short or mostly repeat themselves.
Further rules compare ratios such as the share of symbols with a cutoff per
stratum.  A cutoff is used only if an exact binomial test on labelled good
documents shows that it rejects no more than a stated share of them, at a
level corrected for every test made.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.text_columns import WHITE_SPACE, bound, words, without
from holdwise.llm.workspace import Workspace

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Ratios that grow with poor quality, and the cutoffs tested for each.
RATIOS = {
    "symbol_ratio": (0.01, 0.02, 0.05, 0.1, 0.2, 0.4),
    "repeat_ratio": (0.05, 0.1, 0.2, 0.3, 0.4),
    "dup_line_ratio": (0.05, 0.1, 0.2, 0.3, 0.5),
    "shout_ratio": (0.01, 0.02, 0.05, 0.1, 0.2),
}
FALSE_REJECTION, LEVEL = 0.02, 0.05


def _repeated(own: Column) -> Column:
    """Words that lie in three-word windows found twice or more in the text."""
    windows = F.transform(
        F.slice(own, F.lit(1), F.greatest(F.size(own) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2)).alias("h"), i.alias("i")),
    )

    def covered(ordered: Column) -> Column:
        same = lambda w, k: F.coalesce(F.get(ordered, k)["h"] == w["h"], F.lit(False))
        found = F.filter(ordered, lambda w, k: same(w, k - 1) | same(w, k + 1))
        return F.aggregate(
            F.array_sort(F.transform(found, lambda w: w["i"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda at, i: F.struct((i + 3).alias("end"), (at["n"] + i + 3 - F.greatest(at["end"], i)).alias("n")),
            lambda at: at["n"],
        )

    return bound(F.sort_array(windows), covered)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return bound(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def text_measures(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = bound(words(text), lambda own: F.struct(F.size(own).alias("n"), _repeated(own).alias("repeated")))
    marks = lambda characters: (F.length(text) - F.length(without(text, characters))).cast("long")
    return documents.withColumns(
        {
            "counted": counted,
            "word_chars": F.length(without(text, WHITE_SPACE)).cast("long"),
            "n_symbols": marks(SYMBOLS),
            "n_shouts": marks("!"),
            "n_dup_lines": _repeated_lines(text).cast("long"),
            "n_lines": F.size(F.split(text, "\n")),
        }
    ).withColumns(
        {"n_words": F.col("counted.n").cast("long"), "n_repeat_words": F.col("counted.repeated").cast("long")}
    ).drop("counted")


def _ratios() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_ratio": share("n_symbols", "word_chars"),
        "repeat_ratio": share("n_repeat_words", "n_words"),
        "dup_line_ratio": share("n_dup_lines", "n_lines"),
        "shout_ratio": share("n_shouts", "word_chars"),
    }


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    log = lambda j: (
        math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log1p(-p)
    )
    return min(1.0, math.fsum(math.exp(log(j)) for j in range(k + 1))) if k < n else 1.0


def certified_cutoffs(good: DataFrame, false_rejection: float = FALSE_REJECTION, level: float = LEVEL) -> dict:
    """Lowest safe cutoff of each ratio per stratum, from measured good documents.

    The allowed false rejection is shared among the ratios, so that all rules
    of a stratum together stay within it.  The level is divided by the number
    of strata and ratios; a ratio's cutoffs are tested from the highest down
    and testing stops at the first that fails, which needs no further
    correction.  Strata with too few labelled rows get no cutoff.  One row of
    counts per stratum reaches the driver.
    """
    rejected = {
        f"{name}_{i}": F.count_if(ratio > cutoff) for name, ratio in _ratios().items() for i, cutoff in enumerate(RATIOS[name])
    }
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), *(c.alias(k) for k, c in rejected.items())).collect()
    each, safe = level / max(1, len(counts) * len(RATIOS)), {}
    for row in counts:
        for name, cutoffs in RATIOS.items():
            for i in reversed(range(len(cutoffs))):
                if chance_of_at_most(row[f"{name}_{i}"], row["n"], false_rejection / len(RATIOS)) > each:
                    break
                safe[row["stratum"], name] = cutoffs[i]
    return safe


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    work: Workspace,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    false_rejection: float = FALSE_REJECTION,
) -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``labels`` has the id column and ``quality`` (1 for good).  Returns one row
    per document with its id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than 50 words,
    or more than half of them in repeated three-word windows) and ``kept``.
    Null and empty texts have no words and fail.  Documents of a null stratum
    form a stratum of their own.  Repeated rows are judged alike, other columns
    are ignored, and an empty table gives no rows.
    """
    rows = documents.select(
        F.col(id_column), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"), F.col(text_column).alias("text")
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    measured = work.keep(text_measures(rows).drop("text").withColumn("base_failed", base_failed))
    good = labels.filter("quality = 1").select(id_column).distinct()
    safe = certified_cutoffs(measured.filter("not base_failed").join(good, id_column, "left_semi"), false_rejection)

    beyond = F.lit(False)
    for name, ratio in _ratios().items():
        cutoffs = [F.lit(x) for (stratum, own), cutoff in safe.items() if own == name for x in (stratum, cutoff)]
        if cutoffs:
            beyond = beyond | F.coalesce(ratio > F.element_at(F.create_map(*cutoffs), F.col("stratum")), F.lit(False))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return measured.select(id_column, *columns, (~F.col("base_failed") & ~beyond).alias("kept"))
