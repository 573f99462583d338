"""Byte-level encoding against the library that the vocabulary is for, and exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import tiktoken

from arenalytics.llm import byte_bpe
from arenalytics.llm.queries import byte_round_trip
from arenalytics.llm.token_counts import PATTERN


def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as f:
        ranks = f.read()
    table = {base64.b64decode(t): int(r) for t, r in map(str.split, ranks.splitlines())}
    return ranks, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def texts():
    rng = random.Random(2)
    letters = "aabcdeeeinorst   '''\n\n.,!\t0123éßñ漢字🙂  　\x1c\x85Ⅷ²Ᲊ꟎"
    out = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(300)]
    out += ["<|endoftext|> it's they'll  we've 'S", "x" * 3000, "ab" * 2000 + " ", "!?" * 1500, " " * 5000 + "x", "\n" * 4000]
    return out + [chr(c) + "a1!" + chr(c) for c in rng.sample([*range(0xD800), *range(0xE000, 0x40000)], 3000)]


def test_query_matches_the_library(spark, tmp_path):
    _, encoding = library()
    rows = [*enumerate(texts()), (-1, None), (-2, ""), (7, "one id, two texts")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'k' AS ids", "doc_id AS block")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = byte_round_trip(spark, str(tmp_path))
    assert got.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    want = []
    for i, text in rows:
        ids = encoding.encode_ordinary(text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), (text or "").encode()))
        want.append((i, len(ids), *digests))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_blocks_very_long_texts_and_other_columns(spark, monkeypatch):
    ranks, encoding = library()
    long = [" " * 1_000_000 + "x", "\n" * 1_000_000, "word " * 400_000]
    docs = spark.createDataFrame([(i, t, "kept", [1]) for i, t in enumerate(long)], "id int, text string, `a b` string, ids array<int>")
    got = {r.id: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    assert [bytes(got[i].decoded).decode() for i in range(3)] == long and got[1]["a b"] == "kept"
    assert np.frombuffer(got[2].ids, "<u4").tolist() == encoding.encode_ordinary(long[2])


def test_empty_table_and_null_ids(spark):
    ranks, _ = library()
    docs = spark.createDataFrame([], "text string")
    assert byte_bpe.encode(docs, ranks).collect() == []
    ids = spark.createDataFrame([(None,), (b"",), (bytes([0, 0, 0, 0, 1, 0, 0, 0]),)], "ids binary")
    assert sorted(bytes(r.decoded) for r in byte_bpe.decode(ids, ranks).collect()) == [b"", b"", b'!"']


def test_numbers_pack_and_unpack():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31 - 1, 5])
    data, size = byte_bpe.packed_numbers(values)
    assert byte_bpe.unpacked_numbers(data).tolist() == values.tolist() and len(data) == size.sum()
