"""Quality scores: held-out accuracy, statistics of odd texts, and odd tables."""

import numpy as np

from stratum.llm.quality import fit, held_out, keep_good, quality_scores, text_statistics
from stratum.session import read_table


def test_held_out_accuracy(spark, medium):
    scores = quality_scores(spark, medium)
    assert scores.count() == read_table(spark, medium, "documents").count()
    rows = scores.where("held_out").join(read_table(spark, medium, "labels"), "doc_id").select("quality", "predicted").collect()
    right = {k: np.mean([r["predicted"] == k for r in rows if r["quality"] == k]) for k in (0, 1)}
    assert right[0] > 0.9 and right[1] > 0.97


def test_held_out_is_a_third_by_crc(spark):
    import zlib

    ids = spark.range(-5, 300)
    got = {r["id"] for r in ids.where(held_out(ids["id"])).collect()}
    assert got == {i for i in range(-5, 300) if zlib.crc32(str(i).encode()) % 3 == 1}


def test_statistics_are_finite():
    for text in ["", " \n ", "a", "\n\na\n", "é" * 10, "x" * 200_000, "\x00\x1f", "same line\nsame line"]:
        assert np.isfinite(text_statistics(text)).all()


def test_odd_tables(spark):
    good = "the house on the hill was old and the people of the town did not go there"
    rows = [(1, good, 9), (1, good, 9), (2, "%%% $$$ ###" * 30, 9), (3, None, 9), (4, "", 9), (None, good, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, x int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, None), (None, 0), (9, 1)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert texts.count(good) == 3 and rows[2][1] not in texts
    for some, prior in ((labels.limit(0), 0.5), (labels.where("quality = 1"), 1.0)):
        assert fit(docs, some).score(np.zeros((2, 11))).tolist() == [prior, prior]
    assert keep_good(docs.limit(0), labels).count() == 0
