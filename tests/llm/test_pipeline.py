"""The pipeline on made-up documents: each stage's decisions take effect."""

import corpus_pipeline


def test_stages(spark, scratch):
    clean = [f"plain words number {i} " + " ".join(f"w{i}x{k}" for k in range(60)) for i in range(20)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(clean)]
    rows += [(100, clean[0], "en", "s0", 0), (101, clean[1].replace(" ", "  ", 2), "en", "s1", 0), (102, "you idiot you moron " + clean[2], "en", "s2", 0), (103, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i == 102)) for i in [*range(20), 102]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, ids = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert ids[1] == ids[2] == {*range(20), 103} and ids[0] - ids[1] == {100, 101}
    assert ids[3] == ids[4] <= ids[2]
