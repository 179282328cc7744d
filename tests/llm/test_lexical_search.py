"""Ranked search against a score of every document, on made-up rows."""

import math
import random
import re
from collections import Counter

from holdwise.llm import lexical_search
from holdwise.llm.lexical_search import rank_documents
from holdwise.llm.workspace import Workspace


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _plain(documents, queries, top=10):
    counts = [(key, Counter(_terms(text))) for key, text in documents]
    sizes = [c.total() for _, c in counts if c]
    holders = Counter(term for _, c in counts for term in c)
    ranking = []
    for query, text in queries:
        weight = {t: math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * holders[t] + 1))) for t in _terms(text)}
        found = []
        for key, own in counts:
            damping = 25 + 75 * own.total() * len(sizes) // sum(sizes)
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 8 * damping)) for t in _terms(text) if own[t])
            if score and key is not None:
                found.append((-score, key))
        ranking += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:top], 1)]
    return sorted(ranking)


def _rows():
    draw = random.Random(6)
    words = ["".join(draw.choices("abCdé7", k=draw.randrange(1, 5))) for _ in range(400)]
    some = lambda n: draw.choice([" ", "-", ",\n"]).join(words[int(400 * draw.random() ** 3)] for _ in range(n))
    documents = [some(draw.randrange(1, 200)) for _ in range(400)]
    documents += [documents[3]] * 30 + [None, "", " .,;", some(20_000), "word " * 50_000]
    queries = [some(draw.randrange(1, 30)) for _ in range(25)] + [documents[3], None, "", "!?", "unheard", documents[8] + " " + documents[9]]
    return list(enumerate(documents)) + [(None, documents[3])], list(enumerate(queries))


def test_ranking_equals_scoring_all(spark, monkeypatch):
    documents, queries = _rows()
    clashing = ["'x' as id", "'x' as query", "'x' as score"]
    texts = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", *clashing)
    asked = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", *clashing)
    expected = _plain(documents, queries)
    assert sorted(map(tuple, rank_documents(texts, asked, Workspace(spark, "test")).collect())) == expected
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 3000)
    assert sorted(map(tuple, rank_documents(texts, asked, Workspace(spark, "test")).collect())) == expected


def test_repeated_rows_rank_one_by_one(spark):
    texts = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (2, "grey wolf")], "doc_id long, text string")
    asked = spark.createDataFrame([(5, "fox"), (5, "fox")], "item_id long, text string")
    found = [(r.query_id, r.rank, r.id) for r in rank_documents(texts, asked, Workspace(spark, "test")).collect()]
    assert sorted(found) == [(5, 1, 1), (5, 1, 1), (5, 2, 1), (5, 2, 1)]


def test_empty_tables(spark):
    texts = spark.createDataFrame([(1, "red fox")], "doc_id long, text string")
    asked = spark.createDataFrame([(5, "fox")], "item_id long, text string")
    assert rank_documents(texts.limit(0), asked, Workspace(spark, "test")).isEmpty()
    assert rank_documents(texts, asked.limit(0), Workspace(spark, "test")).isEmpty()
