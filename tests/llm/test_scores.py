"""Quality scores and languages on made-up texts: held-out accuracy, odd rows and empty tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetscope.llm.languages import build_filters, fit_languages, gram_hashes, language_of
from fleetscope.llm.quality import fit_quality, quality_score

DOCS = "doc_id long, text string, lang string, score double"
SOUNDS = {"xa": ["ba", "do", "ni", "lu"], "yo": ["tse", "krö", "wim", "ach"], "zu": ["qui", "eau", "ll", "ó"]}


def prose(rng, lang, n=60):
    # made-up words of a language's own syllables
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_quality_separates_held_out_rows(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        text = prose(rng, "xa", rng.randint(5, 80))
        if i % 4 == 0:  # made-up junk: symbols behind every word
            text = text.replace(" ", "%%% ")
        rows.append((i, text, "xa", 9.0))
        labels.append((i, int(i % 4 != 0)))
    docs, known = spark.createDataFrame(rows, DOCS), spark.createDataFrame([*labels, (None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    model = fit_quality(docs, known.filter("doc_id % 5 <> 0 or doc_id is null"))
    got = docs.filter("doc_id % 5 = 0").select("doc_id", quality_score(model, "text").alias("s")).collect()
    assert sum((r.s >= model.threshold) == (r.doc_id % 4 != 0) for r in got) >= 0.95 * len(got)
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "a" * 3_000_000), (2, "퟿ \U0010ffff")], "doc_id long, text string")
    scores = [r.s for r in odd.select(quality_score(model, "text").alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_quality_learns_from_every_label(spark):
    # made-up texts: 40 poor ones among 40,000, with the ids that come last in the order of their hashes
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    last = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(40).collect()]
    docs = ids.withColumn("quality", (~F.col("doc_id").isin(last)).cast("int"))
    plain = F.concat(F.lit("Some plain words of document "), F.col("doc_id").cast("string"))
    docs = docs.withColumn("text", F.when(F.col("quality") == 1, plain).otherwise(F.translate(plain, " ", "%")))
    model = fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    kept = docs.groupBy("quality").agg(F.avg((quality_score(model, "text") >= model.threshold).cast("int")).alias("share"))
    shares = {r.quality: r.share for r in kept.collect()}
    assert shares[1] > 0.99 and shares[0] < 0.05


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "some text", "xa", 0.0)], DOCS)
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score(model, "text").alias("s")).first().s >= model.threshold
    assert docs.limit(0).select(quality_score(model, "text")).count() == 0


def test_languages_of_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, lang, rng.randint(3, 60)), lang, 0.0) for i in range(300) for lang in [sorted(SOUNDS)[i % 3]]]
    odd = [(900, None, "xa", 0.0), (901, "12 %%", None, 0.0), (902, "", None, 0.0), (None, "ba", "xa", 0.0)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    filters = fit_languages(docs.filter("doc_id % 4 <> 2"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", language_of(filters, "text").alias("p")).collect()}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[i].lang == lang for i, _, lang, _ in held) >= 0.98 * len(held)
    assert {got[i].lang for i in (900, 901, 902)} == {"und"}
    assert all(0 <= p.score <= 1 for p in got.values())


def test_rare_language_is_learnt_from_a_large_table(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, "zu" if i % 500 == 7 else ("xa", "yo")[i % 2], 20), "zu" if i % 500 == 7 else ("xa", "yo")[i % 2], 0.0) for i in range(2000)]
    filters = fit_languages(spark.createDataFrame(rows, DOCS), max_rows=50)
    assert filters.languages == ["xa", "yo", "zu"]
    assert [filters.predict(prose(rng, lang, 20))[0] for lang in filters.languages] == filters.languages


def test_filters_return_every_language_that_holds_a_gram():
    import numpy as np

    names = [f"l{i}" for i in range(11)]  # more than one slice of eight
    grams = {n: np.concatenate(list(gram_hashes(n[1:] + " shared words " + "abcdefghijk"[i] * 9))) for i, n in enumerate(names)}
    filters = build_filters(names, grams)
    assert [filters.predict("abcdefghijk"[i] * 9)[0] for i in range(11)] == names
    assert build_filters([], {}).predict("text") == ("und", 0.0)


def test_no_known_language(spark):
    docs = spark.createDataFrame([(1, "text", None, 0.0)], DOCS)
    assert docs.select(language_of(fit_languages(docs), F.col("text"))["lang"]).first()[0] == "und"
