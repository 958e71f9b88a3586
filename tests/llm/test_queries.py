"""The named jobs over the training tables return the columns that their readers expect."""

import pytest

from ledgerlens.llm import queries

DIGESTS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
COUNTS = "kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
COLUMNS = {
    "earlier_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "repeated_strings": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "piece_tokens": f"doc_id bigint, {DIGESTS}",
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "benchmark_leaks": "doc_id bigint, item_id bigint, share double",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "vector_groups": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "filter_orders": f"part string, filter_order string, step int, {COUNTS}",
    "source_divergence": "lang string, source string, part string, item string, value bigint, rank int",
    "word_tokens": f"doc_id bigint, {DIGESTS}",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_of_a_job(spark, data_root, name):
    result = getattr(queries, name)(spark, f"{data_root}/odd")
    types = dict(result.dtypes)
    assert {c: types.get(c) for c in (x.split()[0] for x in COLUMNS[name].split(", "))} == dict(x.split() for x in COLUMNS[name].split(", "))
