"""The stages of the corpus pipeline on rows with missing and repeated ids; all texts are made up here."""

import random
from collections import Counter

import corpus_pipeline


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_stages_decide_by_row_where_ids_are_missing_or_repeated(spark, tmp_path):
    rng = random.Random(11)
    good = [words(rng, 80) for _ in range(70)]
    noise = [words(rng, 80).replace(" ", " ###$$ ") for _ in range(70)]
    rows = [(i, t) for i, t in enumerate(good[:60] + noise[:60])]
    labels = [(i, int(i < 60)) for i in range(120)]
    rows += [(None, good[60]), (None, noise[60]), (None, good[61]), (None, good[61])]
    rows += [(500, good[62])] * 3 + [(501, good[63]), (501, noise[61]), (502, good[64]), (502, good[0])]
    rows += [(503, good[65]), (503, good[66]), (None, good[66].replace(" ", "  "))]  # near copies: only the spaces differ
    spark.createDataFrame(
        [(i, t, "web", "b", "p", 1.5) for i, t in rows],
        "doc_id long, text string, source string, block string, place string, score double").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = f"{tmp_path}/{name.replace(' ', '-')}"
        stage(spark, docs, str(tmp_path)).write.parquet(out)
        docs = spark.read.parquet(out)
        seen[name] = docs.collect()

    def texts(name):
        return Counter(" ".join(r.text.split()) for r in seen[name])

    clean = Counter(" ".join(t.split()) for _, t in rows if "#" not in t)
    assert texts("quality") == clean
    assert sum(texts("exact duplicates").values()) == len(clean) + 1
    assert texts("near duplicates") == texts("mixing") == Counter(list(clean))
    pieces = seen["packing"]
    assert {r.row_key for r in pieces} == {r.row_key for r in seen["mixing"]}
    assert Counter(r.doc_id for r in pieces if r.start == 0) == Counter(r.doc_id for r in seen["mixing"])
