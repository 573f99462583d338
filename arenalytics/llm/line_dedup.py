"""Remove lines that repeat an earlier line, exactly or but for one letter.

Equal lines count once from then on. Lines one letter apart are found by their deletion neighbourhood: each line emits
variants that lack a short stretch, as hashed keys. Where two lines share one, they differ in that stretch only, and it
emits itself and every variant that lacks a letter. Equal keys then mean that one letter makes the difference, so the
earliest line of a key decides for all others, and pairs are never formed. Since one edited letter leaves the first or the
last half of a line as it was, only lines that share such a half with another line emit variants at all, and only those that
share a variant without a long stretch emit the ones without a short stretch.

Everything runs in built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arenalytics.sources.tables import materialize

#: Characters that two lines must share beside the edited letter. Equal lines count at any length.
LEAST_SHARED = 7
#: Characters of the pieces that lines are cut into, first to find lines that may be near, then to compare those.
PIECES = (16, 4)
#: Most rows, of 64 bits each, of the table that tells wanted lines from others.
BIT_SLOTS = 1 << 19


def remove_repeated_lines(docs: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """``docs`` with each ``text`` stripped of repeated lines, and the columns ``n_lines`` and ``n_removed``.

    A line goes if an equal line comes earlier, or one that has one letter more, less or replaced. Digits and spaces are no
    letters here: lines that differ in a number stay. Earlier means a smaller ``doc_id``, or a higher place in
    the same text. Lines end at a line feed. They are judged on the input, not on what is left. Blank lines
    stay. Lines that share fewer than ``least_shared`` characters beside the edited letter must be equal.

    A null text stays null and has no lines. Rows without a ``doc_id`` stay whole and take nothing from others.
    Rows that share a ``doc_id`` lose the same places. All other columns pass through.
    """
    lines = _lines(docs, least_shared)
    distinct = materialize(lines.groupBy("id").agg(F.min("at").alias("first"), F.first("ends").alias("ends")))
    near = _near_lines(materialize(_texts(docs, materialize(_suspects(distinct)))), least_shared)
    kept = distinct.join(near, "id", "left_anti").select("id", "first")
    repeated = lines.select("at", "id").join(kept, "id", "left")
    repeated = repeated.filter(F.col("first").isNull() | (F.col("at") > F.col("first")))
    gone = repeated.groupBy("at.doc_id").agg(F.sort_array(F.collect_set("at.place")).alias("places"))
    # The names can't clash with columns of docs: they hold a space.
    gone = gone.select(F.col("doc_id").alias("its id"), F.col("places").alias("its places"))
    joined = docs.drop("n_lines", "n_removed").join(gone, docs["doc_id"] == F.col("its id"), "left")
    joined = joined.withColumn("its lines", _occurrences("text", "\n") + 1)
    n_lines = F.col("its lines")
    own = F.filter("its places", lambda place: place < n_lines)
    # Only texts that lose lines are taken apart.
    text = F.when(F.col("its places").isNull(), F.col("text")).otherwise(_without(own, n_lines))
    n_removed = F.when(F.col("its places").isNull(), 0).otherwise(F.size(own))
    count = lambda size: F.when(F.col("text").isNull(), 0).otherwise(size).cast("long")
    columns = [F.when(F.col("text").isNotNull(), text).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    columns = [c for c, name in zip(columns, docs.columns) if name not in ("n_lines", "n_removed")]
    return joined.select(*columns, count(n_lines).alias("n_lines"), count(n_removed).alias("n_removed"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once, however often and in whatever loop ``use`` names it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _without(places: Column, n_lines: Column) -> Column:
    """The column ``text`` without the lines at the sorted ``places``, in time that grows with the text."""
    after, before = F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(n_lines))
    runs = F.zip_with(after, before, lambda a, b: F.concat(F.array_repeat(F.lit(True), b - a - 1), F.array(F.lit(False))))
    return _let(F.flatten(runs), lambda stays: F.array_join(F.filter(F.split("text", "\n"), lambda _, i: F.get(stays, i)), "\n"))


def _occurrences(text: str, byte: str) -> Column:
    """How often a one-byte character comes up in the column ``text``."""
    return F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit(byte), F.lit("")))


def _lines(docs: DataFrame, least_shared: int) -> DataFrame:
    """Every line that isn't blank: where it stands, a hash as its ``id``, and hashes of its halves.

    Of two lines that differ by one letter, one half is equal. The longer one may have an even length, so such lines are
    halved as if they lacked a letter too. Lines too short to have neighbours have no halves.
    """
    lines = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("n", F.length("line"))

    def halves(size: str) -> list[Column]:
        return [F.expr(f"xxhash64('{side}', {side}(line, {size}))") for side in ("left", "right")]

    even, odd = F.array(*halves("n div 2"), *halves("n div 2 - 1")), F.array(*halves("n div 2"))
    ends = F.when(F.col("n") < least_shared, F.array().cast("array<long>")).when(F.col("n") % 2 == 0, even).otherwise(odd)
    at = F.struct("doc_id", "place").alias("at")
    return lines.filter(F.col("line").rlike(r"\S")).select(at, F.xxhash64("line").alias("id"), ends.alias("ends"))


def _suspects(distinct: DataFrame) -> DataFrame:
    """``id`` and ``first`` of the distinct lines that share a half with another one."""
    halves = distinct.select("id", "first", F.explode("ends").alias("end"))
    shared = halves.groupBy("end").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    return halves.join(shared.select("end"), "end", "left_semi").select("id", "first").distinct()


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` lines (id, first) with their text, from where each first stands.

    Few lines are wanted, so texts aren't shuffled for them: each task gets a table of bits, of bounded size, that rules out
    nearly all others. The join drops the rest.
    """
    def marked(lines: DataFrame) -> DataFrame:
        spot = F.xxhash64("id", "first")
        return lines.withColumns({"slot": F.pmod(spot, F.lit(BIT_SLOTS)), "bit": F.shiftrightunsigned(spot, 58).cast("int")})

    bits = marked(wanted).groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    lines = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = marked(lines.select(F.xxhash64("line").alias("id"), F.struct("doc_id", "place").alias("first"), "line"))
    likely = lines.join(F.broadcast(bits), "slot").filter(F.getbit("bits", F.col("bit")) == 1).select("id", "first", "line")
    return likely.join(wanted, ["id", "first"]).dropDuplicates(["id"])


def _near_lines(lines: DataFrame, least_shared: int) -> DataFrame:
    """``id`` of each line (id, first, line) that an earlier one is a letter away from."""
    for width in PIECES[:-1]:
        near = _sharing(_variants(lines, width).select("id", "key")).select("id").distinct()
        lines = materialize(lines.join(near, "id", "left_semi"))
    gaps = _sharing(_variants(lines, PIECES[-1]))
    # The gap itself, and by place the gap that lacks the letter there: for a letter replaced, and for one added.
    place = F.when((F.col("gap") != "") & (F.col("size") > least_shared), F.sequence(F.lit(1), F.length("gap")))
    letters = F.filter(F.coalesce(place, F.array().cast("array<int>")), lambda i: ~F.substr("gap", i, F.lit(1)).rlike("[0-9 ]"))
    lacking = lambda i: F.concat(F.substr("gap", F.lit(1), i - 1), F.substr("gap", i + 1))
    replaced = F.transform(letters, lambda i: F.struct(F.lit("replaced").alias("kind"), F.xxhash64("key", i, lacking(i)).alias("spot")))
    longer = F.transform(letters, lambda i: F.struct(F.lit("longer").alias("kind"), F.xxhash64("key", lacking(i)).alias("spot")))
    whole = F.array(F.struct(F.lit("whole").alias("kind"), F.xxhash64("key", "gap").alias("spot")))
    spots = materialize(gaps.select("id", "first", F.inline(F.concat(whole, longer, replaced))))
    earliest = spots.groupBy("spot").agg(
        F.min("id").alias("least"),
        F.max("id").alias("most"),
        *(F.min(F.when(F.col("kind") == kind, F.col("first"))).alias(kind) for kind in ("whole", "longer", "replaced")),
    ).filter("least < most").drop("least", "most")
    other = F.when(F.col("kind") == "whole", F.col("longer")).when(F.col("kind") == "longer", F.col("whole"))
    pairs = spots.join(earliest, "spot").withColumn("other", other.otherwise(F.col("replaced"))).filter("other < first")
    pairs = pairs.groupBy("id").agg(F.min("other").alias("other"))
    others = lines.select(F.col("first").alias("other"), F.col("line").alias("other line"))
    checked = pairs.join(lines.select("id", "line"), "id").join(others, "other")
    return checked.filter(F.levenshtein("line", "other line", 1) == 1).select("id")


def _sharing(variants: DataFrame) -> DataFrame:
    """Those of ``variants`` (id, key) whose key comes from several lines."""
    shared = variants.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    return variants.join(shared.select("key"), "key", "left_semi")


def _variants(lines: DataFrame, width: int) -> DataFrame:
    """Each line without each of its stretches: the missing ``gap``, and a ``key`` that stands for the rest.

    The rest is ``n`` pieces of ``width`` characters, some counted from the front and the others from the back, so a gap
    has up to twice that many. Wherever a letter is edited, both lines have a gap there with the same pieces around it.
    A key combines the hashes of pieces with their places, so running totals give the key of every variant.
    """
    def pieces(line: Column) -> Column:
        return F.regexp_extract_all(line, F.lit(f"(?s).{{1,{width}}}"), F.lit(0))

    cut = lines.select("id", "first", F.length("line").alias("size"), pieces(F.col("line")).alias("front"), pieces(F.reverse("line")).alias("back"))
    most = [F.expr(f"cast((size - {shorter}) div {width} as int)") for shorter in (0, 1)]
    cut = cut.withColumn("n", F.explode(F.array_distinct(F.array(*most, *(n - 1 for n in most))))).filter("n >= 0")
    n, size = F.col("n"), F.col("size")

    def variant(i: Column) -> Column:
        front = F.when(i < n, F.xxhash64(F.lit("front"), i, F.get("front", i)))
        back = F.when(i < n, F.xxhash64(F.lit("back"), n - 1 - i, F.get("back", n - 1 - i)))
        gap = F.left(F.array_join(F.slice("front", i + 1, F.lit(3)), ""), size - n * width)
        return F.struct(i.alias("place"), front.alias("front"), back.alias("back"), gap.alias("gap"))

    each = cut.select("id", "first", "size", "n", F.inline(F.transform(F.sequence(F.lit(0), n), variant)))
    line = Window.partitionBy("id", "n")
    ahead = line.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    changed = F.coalesce(F.bit_xor(F.col("front").bitwiseXOR(F.col("back"))).over(ahead), F.lit(0))
    key = F.xxhash64(changed.bitwiseXOR(F.coalesce(F.bit_xor("back").over(line), F.lit(0))), n)
    return each.select("id", "first", "size", key.alias("key"), "gap")
