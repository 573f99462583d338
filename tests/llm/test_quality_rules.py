"""The perplexity band rejects texts that are too easy, but not those that have many copies."""

import random

from arenalytics.llm.perplexity import quality_rules


def test_few_common_words_fail_and_copies_stay(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 3) for i in range(3000)]
    texts = [" ".join(rng.choices(words, weights, k=300)) for _ in range(300)]
    texts += [texts[0]] * 60 + [" ".join(rng.choices(words[:12], k=300))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules(docs).collect()}
    assert got.pop(360) == (False, False)
    assert set(got.values()) == {(False, True)}
