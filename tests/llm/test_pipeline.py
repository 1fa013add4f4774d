import corpus_pipeline


def test_every_stage_keeps_what_it_should(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).checkpoint()
        assert kept.schema.names == docs.schema.names
        counts.append(kept.count())
        assert counts[-1] == kept.select("doc_id").distinct().count()
        docs = kept
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > 0.6 * counts[0]
    pieces = corpus_pipeline.run(spark, sf0001)
    assert 0.6 * counts[0] < pieces.select("doc_id").distinct().count() < counts[0]


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_copies_with_two_changed_words_go(spark, documents):
    """86 of 106 different word sequences are common to both texts: 0.81."""
    words = [f"w{i}" for i in range(100)]
    changed = [{"w30": "x", "w60": "y"}.get(w, w) for w in words]
    docs = documents([(1, " ".join(words)), (2, " ".join(changed)), (3, "something else altogether")])
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()) == [1, 3]
