"""Stated target shares are met by the expected sample, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from holdwise.llm.mixing import mix_to_targets, topic_of
from holdwise.llm.workspace import Workspace


def test_stated_shares_are_met(spark):
    rows = [(k, ["a", "a", "a", "b", "b", "c", None][k % 7], ["x", "y"][k % 2], 10 + k % 5) for k in range(700)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_words int")
    shares = {"source": {"b": 0.4, None: 0.1, "absent": 0.2}}
    found = mix_to_targets(table, {"source": 1.0, "lang": 0.0}, Workspace(spark, "test"), kept_share=0.4, shares=shares).collect()
    size = sum(r.n_words * r.probability for r in found)
    share = lambda column, value: sum(r.n_words * r.probability for r in found if r[column] == value) / size
    assert share("lang", "x") == pytest.approx(0.5, abs=1e-3)
    # The absent source gives way, so the shares stated for the others are those of a sum of 1.
    assert share("source", "b") == pytest.approx(0.4, abs=1e-3) and share("source", None) == pytest.approx(0.1, abs=1e-3)
    assert share("source", "a") / share("source", "c") == pytest.approx(3, rel=0.05)


def test_topics_survive_redaction(spark):
    texts = ["write to a@b.example", "write to [EMAIL]", "call [PHONE] now", "nothing", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(topic_of(F.col("text")).alias("topic"))
    assert [r.topic for r in found.collect()] == ["contact", "contact", "contact", "general", "general"]
