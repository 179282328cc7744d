"""Companies that are probably listed twice under slightly different names.

Two names within ``d`` edits of each other agree in at least one of ``d + 1``
pieces of the longer one, shifted by a few characters at most.  So names meet
in equal pieces and no others are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.functions.periods import shift_period

#: Legal forms, which names often leave out or write differently.
LEGAL_FORMS = (
    "inc", "corp", "plc", "ag", "sa", "se", "nv", "ltd", "limited", "co", "ab", "asa", "spa", "tbk", "berhad",
)
#: Months of common history from which a correlation of growth is given.
LEAST_MONTHS = 12


def plain_name(name: Column) -> Column:
    """Lower-case words of a name without punctuation and legal forms."""
    kept = F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}\p{IsWhite_Space}]", "")
    words = F.split(kept, r"\p{IsWhite_Space}+")
    return F.array_join(F.filter(words, lambda w: (w != "") & ~w.isin(*LEGAL_FORMS)), " ")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``(name, other, distance)`` of different names at most a tenth of the longer one's length apart.

    ``names`` has distinct values in ``name``.  Each pair appears once.  The
    pieces of a name are cut by its length, so a shorter name looks them up for
    every length that a similar name can have.  Long names have many pieces,
    and phrases that many names contain meet often.  So pieces and names travel
    as hashes, and each pair is compared once, however often it meets.
    """
    edits = F.floor(F.col("length") / 10).cast("int")
    start, end = (F.floor((F.col("piece") + k) * F.col("length") / (F.col("edits") + 1)).cast("int") for k in (0, 1))
    text = F.xxhash64("length", "piece", F.expr("substring(name, start + 1, size)")).alias("text")

    def in_pieces(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("edits", edits).withColumn("piece", F.explode(F.sequence(F.lit(0), "edits")))
        return rows.withColumns({"start": start, "size": end - start})

    longer = in_pieces(names.withColumn("length", F.char_length("name")).filter("length >= 10"))
    longer = longer.select(text, F.xxhash64("name").alias("longer"))

    own = F.char_length("name")
    shorter = names.withColumn("own", own).filter("own >= 9").withColumn("length", F.explode(F.sequence(own, F.floor(own * 10 / 9).cast("int"))))
    missing = F.col("length") - F.col("own")
    shorter = in_pieces(shorter.filter("length >= 10")).filter(missing <= F.col("edits"))
    # Some equal piece has as many edits before it as pieces, and no more behind it than pieces are left.
    before, behind = F.col("piece"), F.col("edits") - F.col("piece")
    first, last = F.greatest(-before, -missing - behind), F.least(before, behind - missing)
    shorter = shorter.withColumn("start", F.explode(F.sequence(F.col("start") + first, F.col("start") + last)))
    shorter = shorter.filter("start >= 0 and start + size <= own").select(text, F.xxhash64("name").alias("shorter"))

    met = shorter.join(longer, "text").filter("shorter <> longer")
    met = met.select(F.least("shorter", "longer").alias("one"), F.greatest("shorter", "longer").alias("two")).distinct()
    one, two = (names.select(F.xxhash64("name").alias(key), F.col("name").alias(f"{key}_name")) for key in ("one", "two"))
    most = F.floor(F.greatest(F.char_length("one_name"), F.char_length("two_name")) / 10).cast("int")
    return (
        met.join(one, "one")
        .join(two, "two")
        .select(F.least("one_name", "two_name").alias("name"), F.greatest("one_name", "two_name").alias("other"), most.alias("most"))
        .withColumn("distance", F.levenshtein("name", "other"))
        .filter("distance <= most")
        .select("name", "other", "distance")
    )


def monthly_growth(firm_cap: DataFrame) -> DataFrame:
    """Growth of each company's market value over the month before, where both are known."""
    before = firm_cap.select("company_id", shift_period("month", 1, "month").alias("month"), F.col("mktcap_usd").alias("before"))
    return firm_cap.join(before, ["company_id", "month"]).select("company_id", "month", (F.col("mktcap_usd") / F.col("before")).alias("growth"))


def probable_same_entities(master: DataFrame, firm_cap: DataFrame) -> DataFrame:
    """Pairs of companies with similar names, and how closely their market values move together."""
    companies = master.select("company_id", plain_name(F.col("company_name")).alias("name")).filter("company_id is not null and name <> ''")
    companies = companies.distinct()
    alike = similar_names(companies.select("name").distinct())
    same = companies.select("name", F.col("name").alias("other"), F.lit(0).alias("distance")).distinct()
    alike = alike.unionByName(alike.select(F.col("other").alias("name"), F.col("name").alias("other"), "distance")).unionByName(same)
    others = companies.select(F.col("company_id").alias("other_id"), F.col("name").alias("other"))
    pairs = companies.join(alike, "name").join(others, "other").filter("company_id < other_id").select("company_id", "other_id", "distance")

    growth = monthly_growth(firm_cap)
    theirs = growth.select(F.col("company_id").alias("other_id"), "month", F.col("growth").alias("other_growth"))
    varies = (F.min("growth") < F.max("growth")) & (F.min("other_growth") < F.max("other_growth"))
    moves = (
        pairs.join(growth, "company_id")
        .join(theirs, ["other_id", "month"])
        .groupBy("company_id", "other_id")
        .agg(
            F.count("*").alias("n_months"),
            F.when((F.count("*") >= LEAST_MONTHS) & varies, F.corr("growth", "other_growth")).alias("growth_corr"),
        )
    )
    return pairs.join(moves, ["company_id", "other_id"], "left").select(
        "company_id", "other_id", "distance", F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"), "growth_corr"
    )
