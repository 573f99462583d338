"""The clan registry's bulk operations, one request table at a time.

Each service call becomes a row of a request table; errors become a status or
reason column, so one bad request never fails the batch. The registry is a
Parquet table (id, name, region, created_at); changes are written as new
tables or appends, and every job returns what it stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.functions.clan_ids import canonical_clan_id
from arenalytics.functions.patterns import (
    MIN_TERM_LENGTH, anchor_grams, like_pattern, literal_runs, lower_each, name_grams, plain_needle,
)
from arenalytics.functions.ranking import global_positions
from arenalytics.functions.text import strip
from arenalytics.operators.checks import check_table_constraints
from arenalytics.schemas import CLAN_COLUMNS, CLAN_SCHEMA
from arenalytics.sources.tables import has_table, materialize

NAME_MAX = 255
REGION_MIN, REGION_MAX = 2, 10
#: Blocks of the registry in which the ranks of a search are counted side by side.
RANK_BLOCKS = 64
#: Search requests among which those for one term travel as one row.
REQUESTS_TOGETHER = 16_384
DELETED_MESSAGE = "Clan deleted successfully"


def newest_first() -> list[Column]:
    """Registry listing order: created_at descending, ties by id."""
    return [F.col("created_at").desc(), F.col("id").asc()]


# ---------------------------------------------------------------- registry table

def ensure_clan_table(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty registry table at ``path`` if none exists; return the table."""
    if not has_table(spark, path):
        spark.createDataFrame([], CLAN_SCHEMA).write.mode("overwrite").parquet(path)
    return read_clans(spark, path)


def read_clans(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLAN_SCHEMA).parquet(path).select(*CLAN_COLUMNS)


def list_clans(clans: DataFrame) -> DataFrame:
    """All clans newest first (created_at descending, then id), with their rank."""
    return global_positions(clans.select(*CLAN_COLUMNS), newest_first(), "rank").select(
        "rank", *CLAN_COLUMNS
    ).orderBy("rank")


def check_clan_constraints(clans: DataFrame) -> DataFrame:
    """id unique and no NULL in any column: (check_name, column_name, failures, passed)."""
    return check_table_constraints(clans, "id", CLAN_COLUMNS)


def clans_to_json(clans: DataFrame) -> DataFrame:
    """Each clan's response object as JSON text: (id, json).

    created_at is written as ISO 8601 with microseconds and a UTC offset. A NULL value is written as null.
    """
    ts = F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    body = F.to_json(F.struct("id", "name", "region", ts.alias("created_at")), {"ignoreNullFields": "false"})
    return clans.select("id", body.alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON-lines text files."""
    df.select("json").write.mode("overwrite").text(path)


# ---------------------------------------------------------------- create requests

_DUP_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parse_bodies(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc``: the request body parsed as JSON (NULL when malformed).

    A repeated key takes its last value. Spark fixes that behaviour when the
    expression is analysed, so the setting is switched on only around it.
    """
    conf = requests.sparkSession.conf
    previous = conf.get(_DUP_KEYS, "false")
    conf.set(_DUP_KEYS, "true")
    try:
        doc = F.try_parse_json(F.col(body))
        return requests.withColumn("_doc", F.when(single_json_value(F.col(body)), doc))
    finally:
        conf.set(_DUP_KEYS, previous)


def single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it.

    Spark's JSON parsers stop after the first value and ignore what follows
    (``{"a": 1} x``). Wrapped as ``[text,0]``, such text fails to parse or gives
    an array whose length is not 2, unless it closes the array itself
    (``{"a": 1},0]``); then it is no value of an object either.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    named = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1
    return F.coalesce(listed & named, F.lit(False))


def _absent(field_type: Column) -> Column:
    """A key that is missing or JSON null."""
    return field_type.isNull() | (field_type == F.lit("VOID"))


def _field_type(doc: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{key}", "variant"))


def clans_from_json(requests: DataFrame, body: str = "body") -> DataFrame:
    """Decode create-request bodies.

    Adds ``body_ok`` (the body is one JSON object), ``name`` and ``region`` (the
    string values, NULL when absent or not strings) and ``name_type`` and
    ``region_type`` (the JSON type of each field: NULL when absent, ``VOID``
    for JSON null, ``STRING``, ``BIGINT``, ``OBJECT<...>`` ...).
    """
    doc = F.col("_doc")
    parsed = parse_bodies(requests, body)
    return parsed.withColumns({
        "body_ok": doc.isNotNull() & F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False)),
        "name": F.try_variant_get(doc, "$.name", "string"),
        "name_type": _field_type(doc, "name"),
        "region": F.try_variant_get(doc, "$.region", "string"),
        "region_type": _field_type(doc, "region"),
    }).drop("_doc")


def name_reason(name: Column, name_type: Column | None = None) -> Column:
    """Why a clan name is rejected (NULL when it is valid): required, a string,
    1..255 characters before stripping, not only white space."""
    reason = F.when(name.isNull() if name_type is None else _absent(name_type), "name_missing")
    if name_type is not None:
        reason = reason.when(name_type != "STRING", "name_not_string")
    return (
        reason.when(F.length(name) == 0, "name_too_short")
        .when(F.length(name) > NAME_MAX, "name_too_long")
        .when(strip(name) == "", "name_blank")
    )


def region_reason(region: Column, region_type: Column | None = None) -> Column:
    """Why a region is rejected (NULL when it is valid): required, a string,
    2..10 characters before stripping."""
    reason = F.when(region.isNull() if region_type is None else _absent(region_type), "region_missing")
    if region_type is not None:
        reason = reason.when(region_type != "STRING", "region_not_string")
    return (
        reason.when(F.length(region) < REGION_MIN, "region_too_short")
        .when(F.length(region) > REGION_MAX, "region_too_long")
    )


def validate_clan_requests(requests: DataFrame) -> DataFrame:
    """Verdict per distinct request_id: valid, reason, and the name and region as stored.

    Checks, first failure wins: the body is a JSON object; name present, a
    string, 1..255 characters, not only white space; region present, a string,
    2..10 characters. Lengths count characters before stripping. The stored
    name is stripped; the stored region is stripped and upper-cased. A
    repeated request_id (a logged copy) counts once.
    """
    judged = judge_requests(requests.dropDuplicates(["request_id"]))
    return judged.select("request_id", "valid", "reason", "name", "region")


def judge_requests(requests: DataFrame) -> DataFrame:
    """``requests`` with the verdict on each row's body: see ``validate_clan_requests``."""
    decoded = clans_from_json(requests)
    c = F.col
    reason = F.when(~c("body_ok"), "malformed_body").otherwise(
        F.coalesce(name_reason(c("name"), c("name_type")), region_reason(c("region"), c("region_type")))
    )
    checked = decoded.withColumn("reason", reason).drop("body_ok", "name_type", "region_type")
    valid = c("reason").isNull()
    return checked.withColumns({
        "valid": valid,
        "name": F.when(valid, strip("name")),
        "region": F.when(valid, F.upper(strip("region"))),
    })


def create_clans(
    verdicts: DataFrame,
    registry_path: str,
    log_path: str,
    now: dt.datetime | None = None,
    id_expr: Column | None = None,
) -> DataFrame:
    """Add the valid requests of ``verdicts`` to the registry with new ids.

    Receipts (request_id, status, reason, name, region, id, created_at) are
    first appended to the request log at ``log_path``; request ids already in
    the log are skipped, so a logged repeat or a rerun creates no second clan.
    Logged clans missing from the registry are then appended to it, which also
    completes a run stopped between the two writes. Returns the receipts of the
    requests in ``verdicts``, as stored. A batch shares one creation time.
    """
    spark = verdicts.sparkSession
    ensure_clan_table(spark, registry_path)
    todo = verdicts
    if has_table(spark, log_path):
        done = spark.read.parquet(log_path).select("request_id")
        todo = verdicts.join(done, "request_id", "left_anti")
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    new_id = id_expr if id_expr is not None else F.expr("uuid()")
    ok = F.col("valid")
    receipts = todo.select(
        "request_id",
        F.when(ok, "created").otherwise("rejected").alias("status"),
        "reason",
        F.when(ok, F.col("name")).alias("name"),
        F.when(ok, F.col("region")).alias("region"),
        F.when(ok, new_id).alias("id"),
        F.when(ok, stamp).alias("created_at"),
    )
    receipts.write.mode("append").parquet(log_path)
    log = spark.read.parquet(log_path)
    registry = read_clans(spark, registry_path)
    missing = (
        log.filter(F.col("status") == "created")
        .select(*CLAN_COLUMNS)
        .join(registry.select("id"), "id", "left_anti")
        .select(*CLAN_COLUMNS)
    )
    missing.write.mode("append").parquet(registry_path)
    return log.join(verdicts.select("request_id"), "request_id", "left_semi")


# ---------------------------------------------------------------- get / delete

def parse_clan_ids(ops: DataFrame, arg: str = "arg") -> DataFrame:
    """Add ``valid`` and ``id`` (canonical lower-case hyphenated, NULL when invalid)."""
    cid = canonical_clan_id(F.col(arg))
    return ops.withColumn("id", cid).withColumn("valid", F.col("id").isNotNull())


def _join_by_id(calls: DataFrame, other: DataFrame) -> DataFrame:
    """``calls`` with the row of ``other`` of the same clan id, if there is one.

    Calls with an invalid id match nothing. They are joined by their request id, which is never a clan id, so
    that they spread over all tasks; as NULL keys they would meet in one.
    """
    key = F.coalesce(F.col("id"), F.col("request_id").cast("string"))
    theirs = other.withColumnRenamed("id", "_id")
    return calls.withColumn("_key", key).join(theirs, F.col("_key") == F.col("_id"), "left").drop("_key", "_id")


def get_clans(requests: DataFrame, clans: DataFrame) -> DataFrame:
    """Look up each request's id: status found, not_found or invalid_id, with the clan."""
    reqs = parse_clan_ids(requests)
    found = _join_by_id(reqs, clans.select(*CLAN_COLUMNS).withColumn("_hit", F.lit(True)))
    status = (F.when(~F.col("valid"), "invalid_id")
              .when(F.col("_hit"), "found").otherwise("not_found"))
    return found.select("request_id", "arg", status.alias("status"), "id", "name", "region", "created_at")


def _call_order() -> Column:
    return F.struct(F.col("requested_at").alias("t"), F.col("request_id").alias("r"))


def first_deletes(calls: DataFrame) -> DataFrame:
    """``id`` of every clan that ``calls`` (with canonical ids) delete, and when: ``gone``, in call order."""
    deletes = calls.filter((F.col("op") == "delete") & F.col("id").isNotNull())
    return deletes.groupBy("id").agg(F.min(_call_order()).alias("gone"))


def answer_calls(calls: DataFrame, clans: DataFrame, deletes: DataFrame) -> DataFrame:
    """The status of each call, given the clans at the start and the first delete of those that go.

    A get is 'found' while its clan is there, and the first delete is 'deleted'; all later calls find nothing.
    """
    gone, me = F.col("gone"), _call_order()
    known = clans.select("id").join(deletes, "id", "left").withColumn("present", F.lit(True))
    status = (
        F.when(F.col("id").isNull(), "invalid_id")
        .when(F.col("present").isNull(), "not_found")
        .when(F.col("op") == "delete", F.when(me == gone, "deleted").otherwise("not_found"))
        .when(gone.isNull() | (me < gone), "found")
        .otherwise("not_found")
    )
    return _join_by_id(calls, known).select("request_id", "op", status.alias("status"), "id", "requested_at")


def replay_calls(calls: DataFrame, clans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay get and delete calls in (requested_at, request_id) order.

    Returns (answers, survivors). A delete removes its clan if present at that
    moment ('deleted'), else 'not_found'; a get is 'found' while the clan is
    present. Per id only the first delete matters, so the replay is an
    aggregate per id plus a join, not a sequential loop.
    """
    reqs = parse_clan_ids(calls)
    deletes = first_deletes(reqs)
    survivors = clans.join(deletes, "id", "left_anti").select(*CLAN_COLUMNS)
    return answer_calls(reqs, clans, deletes), survivors


def delete_clans(deletes: DataFrame, clans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply delete calls in call order: (receipts, survivors).

    Receipts hold status deleted, not_found or invalid_id, the message for a
    deletion, and the canonical id.
    """
    answers, survivors = replay_calls(deletes.filter(F.col("op") == "delete"), clans)
    msg = F.when(F.col("status") == "deleted", F.lit(DELETED_MESSAGE))
    return answers.select("request_id", "status", msg.alias("message"), "id"), survivors


# ---------------------------------------------------------------- history

def clans_at_calls(log: DataFrame) -> DataFrame:
    """Every call of a log with the clan that its id named just before it.

    The log's creates, gets and deletes (call_id, called_at, op, clan_id, body) apply in (called_at, call_id) order to
    an empty registry; copies of a call count once. A create adds a clan if its body is valid and the id is free; a delete
    frees the id again. Returns call_id, called_at, op, ``id`` (canonical, NULL when invalid), ``adds`` (the clan that
    this call creates: created_at, create_call_id, name, region) and ``clan`` (the same for the clan found, NULL if none).

    Calls are sorted by id and time over all tasks, so the calls for one busy clan are shared out. Each part works out
    its own calls; what it needs to know of earlier parts is one row per clan.
    """
    c = F.col
    calls = log.dropDuplicates(["call_id"]).withColumn("id", canonical_clan_id(c("clan_id")))
    known = c("id").isNotNull()
    new = F.struct(c("called_at").alias("created_at"), c("call_id").alias("create_call_id"), "name", "region")
    rows = judge_requests(calls).select(
        "call_id", "called_at", "op", "id",
        F.when(known & (c("op") == "create") & c("valid"), new).alias("new"),
        (known & (c("op") == "delete")).alias("deletes"),
    )
    order = ["called_at", "call_id"]
    part = F.shiftright(F.monotonically_increasing_id(), 33)
    rows = materialize(rows.orderBy("id", *order).withColumn("part", part))
    here = Window.partitionBy("part", "id")
    before = here.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"gone": F.count_if("deletes").over(before), "all_gone": F.count_if("deletes").over(here)})
    # A clan is there from the first create since the last delete on.
    since = Window.partitionBy("part", "id", "gone").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    left = F.min(F.when(c("gone") == c("all_gone"), c("new"))).alias("left")
    parts = rows.filter(known).groupBy("part", "id").agg(F.bool_or("deletes").alias("frees"), left)
    by_part = Window.partitionBy("id").orderBy("part")
    parts = parts.withColumn("life", F.count_if("frees").over(by_part))
    parts = parts.withColumn("left", F.min("left").over(Window.partitionBy("id", "life").orderBy("part")))
    carried = parts.select("part", "id", F.lag("left").over(by_part).alias("carried")).filter("carried IS NOT NULL")
    found = F.coalesce(F.when(c("gone") == 0, c("carried")), F.min("new").over(since))
    answered = rows.join(carried, ["part", "id"], "left").withColumn("clan", found)
    return answered.select(
        "call_id", "called_at", "op", "id", F.when(c("clan").isNull(), c("new")).alias("adds"), "clan"
    )


def clan_history(log: DataFrame) -> DataFrame:
    """The answer to every call of a log (see ``clans_at_calls``), with the clan as it was at that moment.

    Returns call_id, op, id, status ('found', 'not_found' or 'invalid_id'), and the found clan's create_call_id, name,
    region and created_at.
    """
    status = F.when(F.col("id").isNull(), "invalid_id").when(F.col("clan").isNull(), "not_found").otherwise("found")
    clan = [F.col(f"clan.{x}").alias(x) for x in ("create_call_id", "name", "region", "created_at")]
    return clans_at_calls(log).select("call_id", "op", "id", status.alias("status"), *clan)


def clan_lives(log: DataFrame) -> DataFrame:
    """The life of every clan that a call log adds to an empty registry (see ``clans_at_calls``).

    Returns call_id, id, name, region, created_at, deleted_at (NULL while present) and reads, the gets that
    found the clan.
    """
    calls = materialize(clans_at_calls(log))
    met = calls.filter("clan IS NOT NULL").groupBy(F.col("clan.create_call_id").alias("call_id")).agg(
        F.max(F.when(F.col("op") == "delete", F.col("called_at"))).alias("deleted_at"),
        F.count_if(F.col("op") == "get").alias("reads"),
    )
    added = calls.filter("adds IS NOT NULL").select("call_id", "id", "adds.name", "adds.region", "adds.created_at")
    return added.join(met, "call_id", "left").select(
        "call_id", "id", "name", "region", "created_at", "deleted_at", F.coalesce("reads", F.lit(0)).cast("long").alias("reads")
    )


def shared_names(clans: DataFrame) -> DataFrame:
    """Names that two or more clans share when case is ignored.

    Returns name (lower-cased), clans, spellings (different names as stored), and first_id and first_created_at of
    the oldest clan. White space, accents and punctuation tell names apart.
    """
    oldest = F.struct("created_at", "id")
    spelled = clans.groupBy("name").agg(F.count(F.lit(1)).alias("clans"), F.min(oldest).alias("first"))
    return (
        spelled.filter(F.col("name").isNotNull())
        .groupBy(lower_each(F.col("name")).alias("name"))
        .agg(F.sum("clans").alias("clans"), F.count(F.lit(1)).alias("spellings"), F.min("first").alias("first"))
        .filter(F.col("clans") > 1)
        .select("name", "clans", "spellings", F.col("first.id").alias("first_id"),
                F.col("first.created_at").alias("first_created_at"))
    )


# ---------------------------------------------------------------- search

def search_clans(terms: DataFrame, clans: DataFrame, mode: str = "like",
                 term_col: str = "arg") -> DataFrame:
    """Match each search request against clan names, newest first.

    ``mode='like'`` reads the term as the registry's LIKE pattern; ``'literal'``
    as a plain substring. Both ignore case. Terms under three characters are
    rejected (no rows). Output: request_id, rank (1.. newest first per
    request), and the clan's columns.

    Instead of testing every term against every name, each different term is joined once to an index of the different
    names, on one short text that any matching name must contain (its longest literal stretch, up to three
    characters), then verified exactly. Ranks are found once per term too.

    The result has a row per request and matching clan, which can be thousands of times the input. None of these rows
    is shuffled: clans and requests meet in blocks of the registry, and rows are made there. Each partition of the
    result holds one block, request after request or clan after clan, so that a stored result repeats few values.
    """
    # Case never matters, so terms that differ in it share their matches.
    asked = terms.filter(F.length(term_col) >= MIN_TERM_LENGTH).select("request_id", lower_each(F.col(term_col)).alias("_term"))
    term, name = F.col("_term"), F.col("_name")
    if mode == "like":
        anchors = anchor_grams(literal_runs(term))
        needle, pattern = plain_needle(term), like_pattern(term)
        matches = F.when(F.col("_needle").isNotNull(), name.contains(F.col("_needle"))).otherwise(
            F.like(name, F.col("_pattern"), F.lit("\\")))
    elif mode == "literal":
        anchors = anchor_grams(F.array(term))
        needle, pattern = term, F.lit(None).cast("string")
        matches = name.contains(F.col("_needle"))
    else:
        raise ValueError(f"unknown search mode {mode!r}")
    keyed = asked.select("_term").distinct().select(
        "_term", needle.alias("_needle"), pattern.alias("_pattern"), F.explode(anchors).alias("_gram"))
    names = clans.select(lower_each(F.col("name")).alias("_name")).distinct()
    index = names.select("_name", F.explode(name_grams(name)).alias("_gram"))
    found = materialize(keyed.join(index, "_gram").filter(matches).select("_term", "_name").distinct())

    # The registry, newest first, in blocks of equal size: ranks are counted within a block, after those of newer blocks.
    block = F.floor((F.col("_place") - 1) * RANK_BLOCKS / max(clans.count(), 1)).cast("int")
    placed = global_positions(clans.select(*CLAN_COLUMNS), newest_first(), "_place").withColumns(
        {"_name": lower_each(F.col("name")), "_block": block})
    held = placed.groupBy("_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy("_term").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.join(held, "_name").groupBy("_term", "_block").agg(F.sum("_n").alias("_n")).select(
        "_term", "_block", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_newer"))

    # A clan travels once, with all terms that find it, and is repeated only where its block has arrived.
    finding = found.groupBy("_name").agg(F.collect_list("_term").alias("_terms"))
    within = F.row_number().over(Window.partitionBy("_term", "_block").orderBy("_place"))
    hits = (
        placed.join(finding, "_name").drop("_name").repartitionById(RANK_BLOCKS, "_block")
        .withColumn("_term", F.explode("_terms")).drop("_terms").withColumn("_rank", within)
    )
    groups = _requests_by_term(asked).join(blocks, "_term").repartitionById(RANK_BLOCKS, "_block")
    return groups.join(hits, ["_term", "_block"]).select(
        F.explode("_requests").alias("request_id"), (F.col("_newer") + F.col("_rank")).cast("int").alias("rank"), *CLAN_COLUMNS)


def _requests_by_term(asked: DataFrame) -> DataFrame:
    """The ids of the requests for each term, as arrays; a term with very many requests gets several."""
    shares = asked.count() // REQUESTS_TOGETHER + 1
    ids = F.transform(F.collect_list(F.struct("request_id")), lambda r: r["request_id"])  # keeps NULL ids
    return (
        asked.groupBy("_term", F.pmod(F.xxhash64("request_id"), F.lit(shares)).alias("_share"))
        .agg(ids.alias("_requests"))
        .drop("_share")
    )


def search_clan_names(clans: DataFrame, term: str, mode: str = "like") -> DataFrame:
    """One search, as the service answers it: matching clans newest first.

    Raises ``ValueError`` for a term under three characters.
    """
    if term is None or len(term) < MIN_TERM_LENGTH:
        raise ValueError(f"search term must have at least {MIN_TERM_LENGTH} characters")
    spark = clans.sparkSession
    one = spark.createDataFrame([(0, term)], "request_id bigint, arg string")
    return search_clans(one, clans, mode).drop("request_id")


def clan_ops_of(ops: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return ops.filter(F.col("op").isin(list(kinds)))
