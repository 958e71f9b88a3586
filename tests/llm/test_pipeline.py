"""The corpus pipeline over a small table of made-up documents, odd rows included."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_the_columns(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    total = docs.count()
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert docs.select("doc_id").distinct().count() == docs.count() > 0.8 * total
    out = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    joined = out.join(docs.select("doc_id", "text"), "doc_id")
    assert joined.where("decoded <> text or size(ids) <> n_tokens").count() == 0
    assert joined.count() == docs.count()


def test_a_repeated_passage_of_55_words_stays_once(spark):
    # Made-up documents that share one passage, with a character of the source that stands for broken text.
    passage = " ".join(f"word{i}" for i in range(55))
    texts = [f"First � text. {passage} One end.", f"Another start � here: {passage} And more é.", "Nothing � shared.", None]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_strings(spark, docs, "").collect()}
    assert [left[0], left[2], left[3]] == [texts[0], texts[2], None]
    assert left[1].startswith("Another start � here:") and left[1].endswith("And more é.") and "word" not in left[1]
