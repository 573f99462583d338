"""Token ids and decoded texts against the tokenizers library, on the file that TOKENIZER_DIR holds."""

import os
import random

from tokenizers import Tokenizer

from arenalytics.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_matches_the_library(spark):
    rng = random.Random(4)
    parts = ["Hello", "wörld's", "ΑΣ", "İ", "日本語", "é", "<|endoftext|>", "<|x", "12345", "...!?", " ", "\n", "ab" * 200, "I'LL", "_a_"]
    texts = [None, "", " ", "<|startoftext|>", "xy" * 5000]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(12)) for _ in range(150)]
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, ids int")
    tokenizer = bpe.read_tokenizer(spark, PATH)
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    with open(PATH) as file:
        encoder = bpe.Encoder(file.read())
    texts = [["one two three four five"], ["one six two"], ["seven one five", "two"]]
    assert [encoder.encode(t) for t in texts * 2] == [encoder.encode(t) for t in texts] * 2


def test_plain_text_and_empty_table(spark):
    tokenizer = bpe.read_tokenizer(spark, PATH)
    docs = spark.createDataFrame([("some unbelievable words",)], "text string")
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert decoded.select(bpe.plain_text(decoded.decoded)).first()[0] == "some unbelievable words"
    assert bpe.encode(docs.limit(0), tokenizer).collect() == []
