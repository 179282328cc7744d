"""Every operator and stage on rows with nulls, repeats, long texts and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdwise.llm.bpe import encode_documents, read_encoder
from holdwise.llm.lattice import near_duplicate_vectors
from holdwise.llm.licenses import scan_licenses
from holdwise.llm.minhash import near_duplicate_groups
from holdwise.llm.mixing import mix_to_targets
from holdwise.llm.private_data import find_private_data, fit_span_classifier
from holdwise.llm.quality_classifier import score_quality
from holdwise.llm.quality_rules import apply_quality_rules
from holdwise.llm.queries import URL_RULES, vocabulary_path
from holdwise.llm.repeated_passages import remove_repeated_passages
from holdwise.llm.url_rules import apply_url_rules
from holdwise.llm.workspace import Workspace

#: Names that the operators use for columns of their own.
CLASHING = (
    "id", "component_id", "kept", "part", "bucket", "key", "n", "a", "b", "size", "sketch", "statistics", "score", "quality", "spans",
    "licenses", "sentence_sequence", "stratum", "counted", "n_words", "n_lines", "base_failed", "topic", "tokens", "share", "weight", "top",
    "probability", "sampled", "cell_source", "pack", "ids", "decoded", "host", "path", "rule", "verdict", "judged_url", "won",
)
PROSE = " ".join(f"word{k}" for k in range(200))
ROWS = [
    (1, PROSE, "en", "web"),
    (1, PROSE, "en", "web"),
    (2, PROSE + " end", None, None),
    (3, PROSE + " end", "en", "web"),
    (None, PROSE, "en", "web"),
    (None, None, None, None),
    (4, None, "en", None),
    (5, "", None, "web"),
    (6, " \n\t", "de", "web"),
    (7, "x" * 300_000, "de", "web"),
    (8, "a@b.example 1 " * 20_000, "de", "books"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return rows.withColumn("n_chars", F.length("text").cast("long")).withColumns({c: F.lit(f"own {c}") for c in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(1, 1), (1, 1), (2, 1), (3, None), (None, 1), (7, 0), (8, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int")


def _ids(rows, name="id"):
    return sorted((r[name] for r in rows), key=str)


ALL_IDS = sorted((row[0] for row in ROWS), key=str)


def test_near_duplicates(spark, documents):
    found = near_duplicate_groups(documents, Workspace(spark, "test")).collect()
    assert _ids(found) == ALL_IDS
    assert {(r.id, r.component_id, r.kept) for r in found} == {
        (1, 1, True), (2, 1, False), (3, 1, False), (None, None, True), *((k, k, True) for k in range(4, 9))
    }


def test_private_data(documents):
    found = find_private_data(documents, fit_span_classifier(documents)).collect()
    assert _ids(found, "doc_id") == ALL_IDS and {r.id for r in found} == {"own id"}
    assert {r.doc_id: len(r.spans) for r in found if r.spans} == {8: 20_000}


def test_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (None, [1.0, 0.0], 1), (None, None, None), (3, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns({c: F.lit(c) for c in CLASHING})
    found = near_duplicate_vectors(table, Workspace(spark, "test")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 0, None, True), (None, 0, None, True)], key=str
    )


def test_token_ids(documents):
    found = encode_documents(documents, read_encoder(vocabulary_path())).collect()
    assert _ids(found) == ALL_IDS and {r.id for r in found if not r.ids} == {None, 4, 5, 6}


def test_licences(documents):
    found = scan_licenses(documents).collect()
    assert _ids(found, "doc_id") == ALL_IDS and {tuple(r.licenses) for r in found} == {()} and found[0].stratum == "own stratum"


def test_quality_scores(spark, documents, labels):
    found = score_quality(documents, labels, Workspace(spark, "test")).collect()
    assert _ids(found) == ALL_IDS and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.id in (4, 5, 6)}) == 1


def test_quality_rules(spark, documents, labels):
    found = apply_quality_rules(documents, labels, Workspace(spark, "test")).collect()
    assert _ids(found, "doc_id") == ALL_IDS and {r.doc_id for r in found if r.kept} == {None, 1, 2, 3}


def test_mix(spark, documents):
    rows = documents.withColumn("n_words", F.length("text"))
    found = mix_to_targets(rows, {"source": 0.5, "lang": 0.5}, Workspace(spark, "test")).collect()
    assert _ids(found, "doc_id") == ALL_IDS and {(r.top, r.cell_source) for r in found} == {("own top", "own cell_source")}
    assert all(0 < r.probability <= 1 for r in found) and all(r.sampled for r in found if not r.text)


def test_repeated_passages(spark, documents):
    found = remove_repeated_passages(documents, Workspace(spark, "test")).collect()
    assert _ids(found) == ALL_IDS
    sizes = {(r.id, r.n_bytes, r.n_removed) for r in found}
    n = len(PROSE)
    assert {s for s in sizes if s[0] in (None, 1, 2, 3, 4)} == {(1, n, 0), (2, n + 4, n), (3, n + 4, n + 4), (None, n, 0), (None, 0, 0), (4, 0, 0)}


def test_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.net/fr/" + "x/" * 50_000), (1, None), (None, "")], "page_id long, url string")
    pages = pages.withColumns({c: F.lit(f"own {c}") for c in CLASHING})
    found = apply_url_rules(pages, spark.createDataFrame(URL_RULES, "host string, path string, action string")).collect()
    assert sorted((str(r.page_id), r.verdict, r.won) for r in found) == [("1", "allow", "own won"), ("1", "block", "own won"), ("None", "allow", "own won")]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages(spark, data_dir, documents, name, stage):
    last = name == corpus_pipeline.STAGES[-1][0]
    found = stage(spark, documents, f"{data_dir}/sf0.001")
    rows = found.collect()
    assert rows and {r.doc_id for r in rows} <= set(ALL_IDS)
    if not last:
        assert found.columns == documents.columns
        assert {tuple(r[c] for c in CLASHING) for r in rows} == {tuple(f"own {c}" for c in CLASHING)}
    assert stage(spark, documents.limit(0), f"{data_dir}/sf0.001").collect() == []


def test_near_duplicate_stage_keeps_one_of_each_group(spark, data_dir, documents):
    rows = corpus_pipeline.drop_near_duplicates(spark, documents, data_dir).collect()
    assert _ids(rows, "doc_id") == [1, 1, 4, 5, 6, 7, 8, None, None]


def test_private_data_stage_redacts(spark, data_dir, documents):
    rows = {r.doc_id: r for r in corpus_pipeline.redact_private_data(spark, documents, data_dir).collect()}
    assert rows[8].text == "[EMAIL] 1 " * 20_000 and rows[8].n_chars == len(rows[8].text)
    assert rows[2].text == PROSE + " end" and rows[4].text is None and rows[4].n_chars is None
