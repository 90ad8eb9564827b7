"""Toxicity, line quality and personal data on made-up texts, held out from training."""

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linemill.llm import labelled, line_quality, pii, toxicity

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def sentences(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 5))) for _ in range(n))


def made_up(rng, n, spoil):
    labels = rng.integers(0, 2, n)
    return pd.DataFrame({"text": [spoil(sentences(rng, int(rng.integers(20, 200))), rng) if y else sentences(rng, int(rng.integers(20, 200)))
                                  for y in labels], "label": labels})


def insult(text, rng):
    words = text.split()
    for at in rng.integers(0, len(words), 3):
        words[at] = str(rng.choice(["zwarx", "zwarxen", "Zwarxish,", "quovy!"]))
    return " ".join(words)


def junk(text, rng):
    lines = ["a plain line first", *(" | ".join(text.split()[i:i + 9]) + " ###" for i in range(0, 60, 9))]
    return "\n".join(lines)


def test_toxicity_learns_insults_and_their_forms():
    rng = np.random.default_rng(1)
    weights = toxicity.train(made_up(rng, 600, insult))
    held_out = made_up(rng, 200, insult)
    found = toxicity.text_scores(weights, held_out["text"].tolist()) >= toxicity.THRESHOLD
    assert (found == held_out["label"]).mean() > 0.97
    long_text = sentences(rng, 5000)
    assert toxicity.text_scores(weights, [long_text + " zwarxen quovy zwarx " + long_text])[0] > toxicity.THRESHOLD
    assert toxicity.text_scores(weights, ["", long_text]).max() < toxicity.THRESHOLD


def test_toxicity_searches_all_clean_windows(monkeypatch):
    """The made-up clean text has more than 40,000 windows."""
    examples = pd.DataFrame({"text": ["some plain words " * 500_000, "zwarx quovy"], "label": [0, 1]})
    scored, forward = [], toxicity.forward

    def counted(weights, inputs, ids, keep=False):
        scored.append(0 if keep else len(ids))
        return forward(weights, inputs, ids, keep=keep)

    monkeypatch.setattr(toxicity, "forward", counted)
    toxicity.train(examples, rounds=101)
    assert sum(scored) == sum(toxicity.windows(examples["text"].tolist())[2])


def test_toxicity_gradients():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) * (20 if k in ("word", "gram") else 1) for k, v in toxicity.new_weights(rng).items()}
    words, ids, _ = toxicity.windows(["some words here and there", "a b"])
    aim = np.array([1.0, -2.0])

    def loss():
        return float(toxicity.forward(weights, toxicity.embed(weights, words)[0], ids)[0] @ aim)

    inputs, slots = toxicity.embed(weights, words)
    _, kept = toxicity.forward(weights, inputs, ids, keep=True)
    for name, grad in toxicity.backward(weights, inputs, slots, ids, kept, aim).items():
        at, step = np.unravel_index(np.abs(grad).argmax(), grad.shape), 1e-2
        start = weights[name][at]
        weights[name][at] = start + step
        above = loss()
        weights[name][at] = start - step
        below = loss()
        weights[name][at] = start
        assert grad[at] == pytest.approx((above - below) / (2 * step), rel=0.02)


def test_line_quality_finds_junk_lines():
    rng = np.random.default_rng(2)
    def relabelled(rows):
        return rows.assign(label=1 - rows["label"])
    model = line_quality.train(relabelled(made_up(rng, 300, junk)), rounds=60)
    held_out = relabelled(made_up(rng, 200, junk))
    found = line_quality.text_scores(model, held_out["text"].tolist()) >= line_quality.THRESHOLD
    assert (found == held_out["label"]).mean() > 0.97
    scores = line_quality.text_scores(model, ["", "\n\n", "word " * 50_000, "line\n" * 5000])
    assert ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize("module", [toxicity, line_quality])
def test_one_class_or_no_labels_give_a_constant(module):
    for rows in ([], [("some text", 1)]):
        model = module.train(pd.DataFrame(rows, columns=["text", "label"]))
        assert len(set(np.round(module.text_scores(model, ["a", "b c"]), 6))) == 1


def test_scores_of_odd_rows(documents, odd_rows, spark):
    labels = spark.createDataFrame([(1, 1, None), (2, None, 1), (1, 1, None)], "doc_id long, quality int, toxic int")
    docs = documents(odd_rows)
    for module in (toxicity, line_quality):
        score = module.scorer(module.fitted(docs, labels))
        assert docs.select(score("text").alias("s")).where("s between 0 and 1").count() == len(odd_rows)
        assert documents([]).select(score("text")).count() == 0
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_samples_leave_the_held_out_fold_alone(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    held_out = labelled.in_fold(3, 1)
    found = labelled.sample(docs, labels, "toxic", held_out, 40)
    assert found["label"].value_counts().to_dict() == {0: 40, 1: 40}
    assert not set(found["doc_id"]) & {r.doc_id for r in docs.where(held_out).collect()}


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = [(*m.span(), kind) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if pii.valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_patterns_match_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(5000):
        text = "".join(rng.choice(list("ab12.@ +-()"), 40))
        assert pii.pattern_spans(text) == plain_spans(text)
    assert pii.pattern_spans("a" * 200_000 + " " + "1" * 50_000 + " " + "@" * 50_000) == []


def test_network_adds_other_spellings_only(documents, odd_rows):
    rng = np.random.default_rng(6)
    weights = pii.train([sentences(rng, 500)], rounds=200)
    made = ["(555) 123-4567", "10[.]20[.]30[.]40", "+1 (555) 123-4567"]
    texts = [f"{sentences(rng, 30)} {value} {sentences(rng, 30)}" for value in made * 10]
    found = pii.all_spans(weights, texts)
    for text, (base, spans) in zip(texts, found):
        assert base == plain_spans(text)
        assert set(base) <= set(spans)
    assert sum(bool(spans) for _, spans in found) >= 24
    assert not any(spans for _, spans in pii.all_spans(weights, [sentences(rng, 400) + " 2026-03-02 v1.2.0 12345" for _ in range(20)]))
    docs = documents([*odd_rows, (50, "mail bo@x.example now")])
    clean = {r.doc_id: (r.text, r.n_chars) for r in pii.redacted(docs, weights).collect()}
    assert clean[50] == ("mail <email> now", 16)
    assert clean[2] == (None, None)
    assert clean[1] == ("one short text", 14)
    assert pii.find_personal_data(docs, weights).count() == len(odd_rows) + 1
    assert pii.redacted(documents([]), weights).count() == 0


def test_personal_data_is_counted_by_kind(documents, spark, tmp_path):
    """The addresses and numbers are made up for the test."""
    text = "bo@x.example, al@y.example or +1 555 010 0199; host 10.0.0.7, card 4111 1111 1111 1111"
    documents([(1, text), (2, None), (3, "nothing here"), (4, "10.0.0.8 10.0.0.9")]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in found.items()} == {
        1: (2, 1, 1, 1), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0), 4: (0, 2, 0, 0)}
    base = ",".join(f"{kind}:{start}:{end}" for start, end, kind in plain_spans(text))
    assert found[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()


def test_runs_without_spaces_are_read_in_parts():
    """Memory stays bounded for one very long word, and no character sequence is lost."""
    words, ids, counts = toxicity.windows(["x" * 100_000 + "abcdefgh" + "y" * 100_000, "short", "z" * 64])
    assert max(map(len, words)) == toxicity.LONG_WORD and counts.sum() == len(ids)
    assert any("abcdefgh" in word for word in words) and "short" in words and "z" * 64 in words
