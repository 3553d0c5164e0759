"""The stages together, on documents made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n=90: " ".join("".join(rng.choices("abcdeiou", k=rng.randint(2, 7))) for _ in range(n))
    item = text(25)
    docs = [(i, text(), "en", "s", 0) for i in range(60)]
    docs += [(100 + i, f"{text(40)} idiot {text(40)}", "en", "s", 0) for i in range(40)]
    docs += [(200, docs[0][1] + "\n", "en", "s", 0), (201, docs[1][1] + " extra", "en", "s", 0), (202, f"{text(50)} {item}", "en", "s", 0)]
    docs += [(None, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(d[0], 0, int(100 <= d[0] < 200)) for d in docs[:100]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of equal texts the longest stays, of near ones the smallest id.
    assert set(got) == {None, 200, *range(1, 60)}
    assert got[5] == docs[5][1]
