"""The corpus pipeline on a small made-up corpus in which each stage has something to do."""

import random

import corpus_pipeline
from arenalytics.sources.tables import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder):
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mi", "ren", "tu"]) for _ in range(rng.randrange(2, 5))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item, banner = prose(30), prose(9)
    texts = {i: prose(120) for i in range(60)}
    texts[60] = "far too short"
    texts[61] = None
    texts[62] = " ".join([prose(3)] * 40)
    texts[63] = texts[7]
    texts[64] = f"{prose(60)} {item} {prose(60)}"
    texts[65], texts[66] = (f"{banner}\n{prose(100)}" for _ in range(2))
    rows = [(i, t, "x", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, banner


def test_each_stage_takes_effect(spark, scratch):
    texts, banner = write_corpus(spark, scratch)
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, scratch))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r for r in docs.collect()}
    rules, lines, copies, leaks = left.values()
    assert texts.keys() - rules.keys() == {60, 61, 62}
    assert lines.keys() == rules.keys()
    assert lines[65].text == texts[65] and lines[66].text == texts[66].removeprefix(f"{banner}\n")
    assert lines[63].text == "" and lines[66].n_chars == len(lines[66].text)
    assert lines.keys() - copies.keys() == set()  # the copy has no text left that could be near another
    assert copies.keys() - leaks.keys() == {64}

    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert encoded.keys() == leaks.keys()
    # This vocabulary marks word ends and decodes with a space between tokens.
    words = {i: r.decoded.replace(" ", "").replace("</w>", " ").split() for i, r in encoded.items()}
    assert words == {i: r.text.split() for i, r in leaks.items()}


def test_near_copies_leave_one_document(spark):
    words = [f"word{i}" for i in range(150)]
    texts = [" ".join(words), " ".join(words).upper(), " ".join(reversed(words)), None, ""]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_documents_without_an_id_or_with_a_shared_one_are_judged_alone(spark, scratch):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(900)]
    prose = lambda: " ".join(rng.choice(words) for _ in range(120))
    good, item = [prose() for _ in range(30)], " ".join(rng.choice(words) for _ in range(30))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    frame = lambda rows: spark.createDataFrame([(i, t, "x", None, len(t)) for i, t in rows], SCHEMA)
    left = lambda stage, rows: sorted((r.doc_id or 0, r.text) for r in stage(spark, frame(rows), scratch).collect())
    clean = [(None, good[0]), (None, good[1]), (5, good[2]), *((10 + i, t) for i, t in enumerate(good[3:]))]
    named = sorted((i or 0, t) for i, t in clean)

    assert left(corpus_pipeline.keep_good_text, [*clean, (None, "too short"), (5, "short")]) == named
    leaked = f"{good[4]} {item}"
    assert left(corpus_pipeline.drop_benchmark_leaks, [*clean, (None, leaked), (5, leaked)]) == named
    assert left(corpus_pipeline.keep_one_of_copies, [*clean, (None, good[0]), (None, good[2]), (5, good[2])]) == named
    twice = [(None, f"{good[0]}\n{good[1]}"), (5, good[0]), (5, good[2])]
    assert left(corpus_pipeline.strip_repeated_lines, twice) == sorted([(0, good[1]), (5, good[0]), (5, good[2])])


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_lines_with_a_long_word_edited_are_stripped(spark):
    word = "harbour-" * 8
    docs = spark.createDataFrame([(1, f"to {word}a", 0), (2, f"to {word}b\nmore", 0)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.strip_repeated_lines(spark, docs, "").collect()}
    assert got == {1: (f"to {word}a", 68), 2: ("more", 4)}
