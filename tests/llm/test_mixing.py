"""Mixtures meet their targets in expectation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import mixing


def corpus(spark, n=6000):
    return spark.range(n).select(
        F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("word "), (F.col("id") % 50).cast("int")), F.when(F.col("id") % 11 == 0, " | ").otherwise("")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.when(F.col("id") % 4 == 0, "de").otherwise("en").alias("lang"), F.lit(1).alias("_tokens"), F.lit("x").alias("topic"))


def shares(rows, margin):
    weight = F.sum(F.col("_tokens") * F.col("_weight"))
    found = {r[0]: r[1] for r in rows.groupBy(f"_{margin}").agg(weight).collect()}
    return {k: v / sum(found.values()) for k, v in found.items()}


def test_given_targets_are_met(spark):
    sources = {"hot": 0.3, "": 0.1, "s0": 0.2, "s1": 0.1, "s2": 0.1, "s3": 0.1, "s4": 0.1}
    rows = mixing.with_weight(corpus(spark), {"lang": {"de": 0.5, "en": 0.5}, "source": sources})
    assert shares(rows, "lang") == pytest.approx({"de": 0.5, "en": 0.5}, rel=0.01)
    assert shares(rows, "source") == pytest.approx(sources, rel=0.01)
    have, want = rows.agg(F.sum("_tokens"), F.sum(F.col("_tokens") * F.col("_weight"))).first()
    assert want == pytest.approx(have)
    drawn, expected = rows.agg(F.sum("_copies"), F.sum("_weight")).first()
    assert abs(drawn - expected) < 4 * expected ** 0.5


def test_drawn_rows_keep_their_columns_and_repeat(spark):
    docs = corpus(spark)
    kept = mixing.mixed(docs)
    assert kept.columns == docs.columns
    first = {r.doc_id for r in kept.collect()}
    assert first == {r.doc_id for r in mixing.mixed(docs.repartition(7)).collect()}
    assert 0 < len(first) < 6000


def test_odd_tables(documents, odd_rows):
    assert mixing.mixed(documents([])).count() == 0
    assert mixing.with_weight(documents(odd_rows)).count() == len(odd_rows)
    with pytest.raises(ValueError):
        mixing.with_weight(documents(odd_rows), {"lang": {"en": 1.0}})


def test_sources_of_one_language_each(spark):
    """Targets that are not given agree, with each other and with given ones."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "'some words' AS text", "concat('s', id % 3) AS source", "if(id % 3 = 0, 'de', 'en') AS lang", "1 AS _tokens")
    assert shares(mixing.with_weight(docs), "lang") == pytest.approx({"de": 1 / 3, "en": 2 / 3}, rel=0.01)
    assert shares(mixing.with_weight(docs, {"lang": {"de": 0.5, "en": 0.5}}), "source") == pytest.approx({"s0": 0.5, "s1": 0.25, "s2": 0.25}, rel=0.01)
    with pytest.raises(ValueError):
        mixing.with_weight(docs, {"lang": {"de": 0.5, "en": 0.5}, "source": {"s0": 0.2, "s1": 0.4, "s2": 0.4}})


def test_a_rare_document_leaves_the_others(spark):
    """One document of another language is repeated; the common ones stay."""
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'some words' AS text", "'s' AS source", "if(id = 7, 'de', 'en') AS lang")
    drawn = {r.lang: (r.n, r.ids) for r in mixing.mixed(docs).groupBy("lang").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert drawn["en"][1] > 0.99 * 20_000
    assert drawn["de"][0] in (2, 3) and drawn["de"][1] == 1
    assert mixing.mixed(docs, budget=30_000).count() == pytest.approx(10_000, rel=0.05)


def test_weights_equal_plain_proportional_fitting(spark):
    """Cells of a small table, fitted in numpy to the margins of the tempered tokens."""
    draw = np.random.default_rng(1)
    have = draw.integers(1, 10_000, (3, 2, 4)) * (draw.random((3, 2, 4)) < 0.8)
    target, want, rounds = np.where(have, have.astype(float) ** 0.5, 0), have.astype(float), 0
    target /= target.sum()
    while rounds == 0 or off > 1e-6:
        off, rounds = 0, rounds + 1
        for others in ((1, 2), (0, 2), (0, 1)):
            factor = target.sum(axis=others, keepdims=True) / want.sum(axis=others, keepdims=True)
            want, off = want * factor, max(off, np.abs(factor - 1).max())
    cells = spark.createDataFrame([(*map(str, i), int(n)) for i, n in np.ndenumerate(have) if n], "_source string, _lang string, _topic string, have long")
    got = mixing.cell_weights(cells, temper=0.5, tolerance=1e-6)
    assert rounds > 1 and got.count() == np.count_nonzero(have)
    for r in got.collect():
        i = int(r._source), int(r._lang), int(r._topic)
        assert r.weight == pytest.approx(want[i] / have[i] * have.sum() / want.sum(), rel=1e-4)


def test_topics_follow_the_words(spark):
    """Two made-up vocabularies fall into different topics."""
    docs = spark.range(400).selectExpr("id AS doc_id", "if(id % 2 = 0, 'river boat lake water fish', 'court law judge clause deed') AS text", "'s' AS source", "'en' AS lang")
    topics = mixing.with_weight(docs).groupBy("_topic").agg(F.countDistinct("text").alias("n")).collect()
    assert len(topics) == 2 and all(r.n == 1 for r in topics)
