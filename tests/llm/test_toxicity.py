import random

import numpy as np

from reeltally.llm.toxicity import IDENTITY_TERMS, drop_toxic, fit_toxicity, fit_weights, score_toxicity, swap_terms

# Invented insults, made up for the tests.
INSULTS = ["grobnik", "Zwarfel", "plüdder"]
SCHEMA = "doc_id long, text string, score int"


def _texts(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(5))
    for i in range(n):
        toxic = i % 5 == 0
        text = [word() for _ in range(rng.choice([5, 40, 400]))]
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(INSULTS) + rng.choice(["", "en", "!"])
        yield i, " ".join(text), int(toxic)


def test_unseen_texts_are_told_apart(spark):
    rows = list(_texts(1500, 1))
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 1000] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.3) == bool(x) for i, _, x in rows if i >= 1000]
    assert np.mean(right) > 0.97
    clean = drop_toxic(docs, model)
    assert clean.columns == docs.columns and clean.count() == sum(s < 0.3 for s in scores.values())


def test_swapping_identity_terms_hardly_changes_scores():
    # Feature 0 is a term that stands in toxic texts by chance, feature 1 its counterpart, feature 2 an insult.
    toxic = [1] * 30 + [0] * 30
    features = [np.array([0, 2])] * 20 + [np.array([0])] * 10 + [np.array([1])] * 30
    swapped = [np.array([1, 2])] * 20 + [np.array([1])] * 10 + [np.array([0])] * 30
    free, _ = fit_weights(toxic, features, swapped, 3, swap_penalty=0)
    fair, _ = fit_weights(toxic, features, swapped, 3)
    assert free[0] - free[1] > 2 and abs(fair[0] - fair[1]) < 0.3 and fair[2] > 1
    assert swap_terms("Women and men, womenfolk") == "men and women, womenfolk"


def test_mentioning_a_group_hardly_moves_the_score(spark):
    # Half of the toxic texts are told by an invented word that begins like an identity term; none holds a term.
    rows = [(i, "noise flüchto stone" if x and i % 2 else t, x) for i, t, x in _texts(1500, 3)]
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    neutral = ["", *(term for group in IDENTITY_TERMS for term in group)]
    mentions = spark.createDataFrame([(i, f"late {term} rain", 0) for i, term in enumerate(neutral)], SCHEMA)
    moved = {}
    for penalty in (0.0, 10.0):
        model = fit_toxicity(docs, labels, swap_penalty=penalty)
        scores = {r.doc_id: r.score for r in score_toxicity(mentions, model).collect()}
        moved[penalty] = max(abs(scores[i] - scores[0]) for i in scores)
    assert moved[0.0] > 0.1 > 0.03 > moved[10.0]


def test_without_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, "", 0), (2, "a b", 0)], SCHEMA)
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1
    assert score_toxicity(docs.limit(0), model).count() == 0
