"""The dislike classifier learns a planted signal and scores every unreviewed message.

The messages and ratings are made up for the test: failed calls and replies
without text are disliked, the rest liked.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from chatcost import schemas as S
from chatcost.plans.classifier import fit_dislike_model, message_features, score_unreviewed


def _fact(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        err = rnd.random() < 0.3
        text = (not err) and rnd.random() < 0.7
        bad = err or not text
        rating = None if i % 4 == 0 else ("dislike" if bad else "like")
        if rating is not None and rnd.random() < 0.05:
            rating = "like" if rating == "dislike" else "dislike"
        p, c = rnd.randint(10, 3000), rnd.randint(0, 800)
        rows.append((f"m{i}", 20240101, "c", "u", f"model_{i % 3}", "sk", err, True, False, not text, text,
                     p, None, c, None, p + c, None, rating, "Speed" if rating else None,
                     dt.datetime(2024, 1, 1, i % 24)))
    return spark.createDataFrame(rows, S.FCT_MESSAGES)


def test_held_out_accuracy_beats_the_majority_class(spark):
    feats = message_features(_fact(spark)).filter(F.col("label").isNotNull())
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    model = fit_dislike_model(train)
    scored = model.transform(test).select("label", "prediction").collect()
    acc = sum(r.label == r.prediction for r in scored) / len(scored)
    majority = max(sum(r.label for r in scored), sum(1 - r.label for r in scored)) / len(scored)
    assert acc > 0.9 and acc > majority + 0.2


def test_scores_every_unreviewed_message(spark):
    fact = _fact(spark, n=800)
    out = score_unreviewed(fact)
    assert out.count() == fact.filter("message_rating is null").count()
    probs = [r.dislike_probability for r in out.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
