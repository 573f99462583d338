"""Repeated lines against a brute-force reading of the rule."""

import random

from arenalytics.llm.line_dedup import LEAST_SHARED, _texts, remove_repeated_lines

NO_LETTERS = "0123456789 "


def near(a, b, least_shared):
    """One letter replaced, added or missing, and enough characters beside it."""
    a, b = sorted((a, b), key=len)
    if len(b) - 1 < least_shared or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[at + 1 :] == b[at + 1 :] and a[at] not in NO_LETTERS and b[at] not in NO_LETTERS
    return a[at:] == b[at + 1 :] and b[at] not in NO_LETTERS


def brute(rows, least_shared):
    lines = [
        ((i, n), line)
        for i, text in rows
        for n, line in enumerate((text or "").split("\n"))
        if i is not None and text is not None and line.strip()
    ]
    gone = {at for at, line in lines for other, own in lines if other < at and (own == line or near(own, line, least_shared))}
    out = []
    for i, text in rows:
        own = [] if text is None else text.split("\n")
        kept = [line for n, line in enumerate(own) if (i, n) not in gone]
        out.append((i, None if text is None else "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    pool = [[rng.choice("abcdefghij") for _ in range(rng.randrange(1, 12))] for _ in range(40)]
    rows = [(None, " ".join(pool[5]) + "\nx"), (1, None), (2, ""), (3, "\n\n"), (4, "é  double  spaces in here")]
    for doc_id in range(10, 70):
        text = []
        for _ in range(rng.randrange(5)):
            line = list(rng.choice(pool))
            if rng.random() < 0.5:
                i = rng.randrange(len(line))
                line[i : i + rng.randrange(2)] = rng.choice([[], ["z"], ["az"], ["a1"], ["a2"], ["a12"], ["abz"], ["x" * 40], ["x" * 41], ["x" * 42]])
            text.append(" ".join(line))
        rows.append((doc_id, "\n".join(text)))
    rows.append((1000, rows[20][1]))
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, `first` string").repartition(3)
    result = remove_repeated_lines(docs)
    assert result.columns == ["doc_id", "text", "first", "n_lines", "n_removed"]
    got = sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in result.collect()), key=str)
    assert got == brute(rows, LEAST_SHARED)


def test_other_words_and_numbers_stay(spark):
    rows = [
        (1, "The court found the defendant guilty\nline number 1 of text\nThe colour of the house"),
        (2, "The court found the defendant innocent\nline number 2 of text\nThe color of the house"),
        (3, "The court found the defendant guilt\nline number 12 of text\nThe colour of the horse"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in remove_repeated_lines(docs).collect()}
    assert got[1] == rows[0][1].split("\n") and got[2] == rows[1][1].split("\n")[:2]
    assert got[3] == ["line number 12 of text"]
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_texts_of_very_many_lines(spark):
    lines = [f"{'abcdefgh'[i % 8]}{i} is the name of this line" for i in range(30_000)]
    docs = spark.createDataFrame([(i, "\n".join([f"only {i}", *lines])) for i in range(3)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert got[0][1] == 0 and got[1] == ("only 1", 30_000) and got[2] == ("only 2", 30_000)


def test_short_lines_and_scripts_without_spaces(spark):
    lines = ["All rights reserved.", "版权所有，未经许可不得转载本网站内容", "Home"]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["\r", *lines, "", "本店每天早上九点开门欢迎光临"])), (3, "\r\nHone\nAll rights reserved. 2020")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "\r\n\n本店每天早上九点开门欢迎光临", 3: "\r\nHone\nAll rights reserved. 2020"}


def test_long_words_and_lines_of_one_word(spark):
    address = "https://example.org/" + "articles/about/the/old/harbour/" * 40  # made up for the test
    lines = [f"See {address}x", "本店每天早上九点开门欢迎光临", "Subscribe", "a" * 3000]
    edited = [f"See {address}y", "本店每天早上八点开门欢迎光临", "Subscribed", "a" * 1500 + "b" + "a" * 1500]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*edited, "Subscriber 2"]))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {1: "\n".join(lines), 2: "Subscriber 2"}


def test_texts_are_not_shuffled_for_a_few_lines(spark):
    docs = spark.createDataFrame([(i, f"first {i}\nsecond {i}") for i in range(300)], "doc_id long, text string")
    wanted = docs.filter("doc_id % 100 = 7").selectExpr("xxhash64(concat('second ', doc_id)) id", "struct(doc_id, 1 as place) first")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _texts(docs, wanted)
        got = sorted((r["first"].doc_id, r["first"].place, r.line) for r in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [(i, 1, f"second {i}") for i in (7, 107, 207)]
    assert "hashpartitioning(doc_id" not in plan


def test_an_edit_at_any_place_is_found(spark):
    rng = random.Random(5)
    lines, edited = [], []
    for size in [8, 9, 15, 16, 17, 31, 32, 33, 47, 48, 49, 64]:
        for place in range(size):
            for new in ("", "é", "zé"):  # one letter less, another one, and one more
                line = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(size))
                edit = line[:place] + (new and new[:-1].replace("z", line[place]) + "é") + line[place + 1 :]
                lines.append(line)
                edited.append(edit)
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*edited, "another line"]))], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: ("\n".join(lines), 0), 2: ("another line", len(lines))}
