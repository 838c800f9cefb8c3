from fragility.sources.tables import read

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).cache()
        counts.append(docs.count())
        assert docs.columns == (columns if name != "tokens" else ["doc_id", "token_ids", "n_tokens"])
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert counts[4] == counts[5] > 0


def test_empty_corpus(spark, small_dir):
    docs = read(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0


def test_odd_rows_pass_all_stages(spark, small_dir):
    """Nulls in any column, repeated rows and an id on two texts; all made up."""
    plain = read(spark, small_dir, "documents")
    odd = [(None, "a text of its own", None, None, None), (None, None, None, None, None), (900_001, "", "en", "src0", 0), (900_002, "twice the same row", "en", None, 18),
           (900_002, "twice the same row", "en", None, 18), (900_003, "one id", None, "src1", 6), (900_003, "with two texts", None, "src1", 14)]
    docs = plain.union(spark.createDataFrame(odd, plain.schema))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == plain.columns
    texts = sorted(((r.doc_id, r.text) for r in docs.where("doc_id is null or doc_id > 900000").collect()), key=str)
    assert texts.count((900_002, "twice the same row")) == 1
    assert {(None, "a text of its own"), (900_003, "one id"), (900_003, "with two texts")} <= set(texts)
    for name, stage in corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, small_dir).cache()
    assert docs.where("n_tokens is null").count() == 0 < docs.count()
