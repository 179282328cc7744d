"""Similar company names against a comparison of all pairs, on made-up names."""

import random

from pyspark.sql import functions as F

from holdwise.operators import names


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(10)
    letters = "abcé 漢"
    known = {"", "a", "abcabcabc", "abcabcabca"}
    for _ in range(40):
        name = "".join(draw.choices(letters, k=draw.choice([8, 9, 10, 11, 19, 20, 21, 29, 30, 31, 45])))
        known.add(name)
        for _ in range(6):
            own = list(name)
            for _ in range(draw.randrange(1, 6)):
                at = draw.randrange(len(own) + 1)
                own[at : at + draw.randrange(2)] = draw.choices(letters, k=draw.randrange(2))
            known.add("".join(own))
    expected = {(a, b, _edits(a, b)) for a in known for b in known if a < b and 10 * _edits(a, b) <= max(len(a), len(b))}
    assert len(expected) > 100
    found = names.similar_names(spark.createDataFrame([(name,) for name in known], "name string"))
    assert {tuple(r) for r in found.collect()} == expected


def test_long_names_with_common_phrases_are_compared_once_per_pair(spark):
    """The made-up names share phrases, so nearly all pairs meet in many pieces."""
    draw = random.Random(4)
    phrases = ["registered shares", "in liquidation", "and subsidiaries", "series 2 units"]
    known = {" ".join(draw.choices(phrases, k=12)) for _ in range(12)}
    known |= {name.replace("series 2", "series 3", draw.randrange(1, 30)) + " x" for name in known}
    expected = {(a, b, _edits(a, b)) for a in known for b in known if a < b and 10 * _edits(a, b) <= max(len(a), len(b))}
    assert len(expected) >= 12
    found = names.similar_names(spark.createDataFrame([(name,) for name in known], "name string"))
    assert {tuple(r) for r in found.collect()} == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("levenshtein") < plan.index("Aggregate")


def test_legal_forms_and_punctuation_do_not_count(spark):
    written = [" Zürich-Re  S.A.", "ZÜRICHRE", "Co., Ltd.", "A. G. Smith plc", "3M Corp.", None]
    rows = spark.createDataFrame([(k, name) for k, name in enumerate(written)], "k int, name string")
    plain = [r[1] for r in rows.select("k", names.plain_name(F.col("name"))).orderBy("k").collect()]
    assert plain == ["zürichre", "zürichre", "", "a g smith", "3m", None]


def test_pairs_with_the_growth_they_share(spark):
    companies = [("A", "Norxan Gardun plc"), ("B", "Norxan Gardum Inc."), ("C", "NORXAN GARDUN"), ("D", "Inc."), ("E", None), ("F", "Ltd.")]
    months = [(c, 202001 + k, float(2 ** (k % 3)) * scale) for c, scale in (("A", 1.0), ("B", 5.0)) for k in range(12)]
    months += [("A", 202101, 9.0), ("B", 202101, 45.0), ("C", 202005, 1.0), ("C", 202006, 1.0), ("C", 202008, 1.0)]
    found = names.probable_same_entities(
        spark.createDataFrame(companies, "company_id string, company_name string"),
        spark.createDataFrame(months, "company_id string, month int, mktcap_usd double"),
    )
    rows = {(r.company_id, r.other_id): (r.distance, r.n_months, r.growth_corr and round(r.growth_corr, 9)) for r in found.collect()}
    assert rows == {("A", "B"): (1, 12, 1.0), ("A", "C"): (0, 1, None), ("B", "C"): (1, 1, None)}
