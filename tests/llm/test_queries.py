"""The operators applied to whole tables of a folder: names, order and types of their columns, and digests."""

import hashlib

import pytest

from holdwise.llm import queries

COLUMNS = {
    "near_duplicates": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "private_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "near_duplicate_embeddings": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "token_ids": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "license_notices": "doc_id bigint, licenses array<string>, n_license_sentences bigint",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "source_mix": "doc_id bigint, source string, lang string, topic string, n_words bigint, weight double, probability double",
    "quality_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "packed_sequences": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    "vector_codes": "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
    "ranked_documents": "item_id bigint, rank int, doc_id bigint, score bigint",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns(spark, data_dir, name):
    found = getattr(queries, name)(spark, f"{data_dir}/sf0.001")
    wanted = COLUMNS[name].split(", ")
    assert [f"{column} {kind}" for column, kind in found.dtypes][: len(wanted)] == wanted
    assert not found.isEmpty()


def test_digest_of_personal_data(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "é a@b.example, 10.0.0.1"), (2, None)], "doc_id long, text string")
    monkeypatch.setattr(queries, "table", lambda *_: rows)
    found = {r.doc_id: r for r in queries.private_data(spark, "").collect()}
    assert found[1].spans == "email:2:13,ip:15:23" and found[2].spans == ""
    assert [found[k].base_sha256 for k in (1, 2)] == [hashlib.sha256(x).hexdigest() for x in (b"email:2:13,ip:15:23", b"")]
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[2].n_email) == (1, 1, 0, 0)
