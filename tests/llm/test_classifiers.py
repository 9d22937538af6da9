"""Quality, toxicity and language models: accuracy on texts they were not fitted on, and odd texts."""

from __future__ import annotations

import random

import numpy as np

from roadlake.llm import language, quality, toxicity

ODD = [None, "", "  \n ", "!!!", "word", "x" * 50_000]


def sentence(rng, syllables, words=60):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_quality_orders_grades_of_unseen_texts():
    rng = random.Random(1)
    make = [
        lambda: " ".join(w.upper() + "!!" for w in sentence(rng, ["ka", "to", "mi"]).split()),
        lambda: sentence(rng, ["ka", "to", "mi"]) + " dull dull",
        lambda: sentence(rng, ["ka", "to", "mi"]),
    ]
    model = quality.fit_quality([(make[i % 3](), i % 3) for i in range(300)], grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    expected = [model.reaches([make[g]() for _ in range(30)]).sum(1).mean() for g in range(3)]
    assert expected[0] < 0.3 < expected[1] < expected[2]
    assert np.isfinite(model.reaches(ODD)).all()
    assert (quality.fit_quality([], grades=3).reaches(["any text"]) == 0.5).all()


def test_toxicity_finds_unseen_endings_of_known_stems():
    rng = random.Random(2)

    def text(toxic):
        words = sentence(rng, ["ka", "to", "mi", "lu", "pe"], rng.choice([20, 60, 300])).split()
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = "grumf" + rng.choice("abcdefgh") + rng.choice("abcdefgh")
        return " ".join(words)

    model = toxicity.fit_toxicity([(text(i % 2), i % 2) for i in range(400)], share=0.3)
    held = [i % 2 for i in range(100)]
    wrong = ((model.score([text(t) for t in held]) >= 0.3).astype(int) != held).sum()
    assert wrong <= 5
    scores = model.score(ODD)
    assert ((scores >= 0) & (scores <= 1)).all() and scores[1] < 0.1
    assert toxicity.fit_toxicity([("only one label", 1)]).score(["any"])[0] < 0.01


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    net = toxicity._Network(3, 2)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, real = rng.standard_normal((5, 4, 3)), np.ones((5, 4), bool)
    keep, error = {}, rng.standard_normal(4)
    net.forward(x, real, keep)
    for name, gradient in net.gradients(x, keep, error).items():
        at = tuple(0 for _ in gradient.shape)
        before, step = net.p[name][at], 1e-3
        values = []
        for change in (step, -step):
            net.p[name][at] = before + change
            values.append(net.forward(x, real) @ error)
        net.p[name][at] = before
        assert abs((values[0] - values[1]) / (2 * step) - gradient[at]) < 2e-3, name


def test_languages_of_unseen_texts(spark, documents):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["schu", "ern", "ach"], "cc": ["ção", "lho", "ñe"]}
    rows = [(sentence(rng, sounds[lang], 30), lang) for lang in sounds for _ in range(30)]
    profiles = language.fit_profiles(spark.createDataFrame([*rows, (None, "aa"), ("text", None)], "text string, lang string"))
    assert profiles.names == ["aa", "bb", "cc"]
    texts = [sentence(rng, s, 20) for s in sounds.values()]
    found = {r.doc_id: r for r in language.predict_languages(documents([*texts, *ODD[:4], "中文 文字"]), profiles).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["aa", "bb", "cc", "und", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit_profiles(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict(["text"])[0] == ["und"]
