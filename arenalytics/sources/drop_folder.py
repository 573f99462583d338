"""The daily CSV drop folder: file selection, header layouts and typed records.

The folder is handled as a table of text lines (``file_path``, ``line_no``,
``line``), which either comes stored as such or is read from the gzip files by
``read_drop_folder``. Everything after that is Spark work:

* a file qualifies when it lies directly in the drop folder and its name ends
  with ``csv.gz`` (so ``x_00103csv.gz`` does, ``.csv.gz.tmp`` and sub-folders
  do not);
* line 1 of a file is its header; fields of every other line are matched to
  the header by name, so files with other column orders or column sets load
  into the same columns;
* each record is split with Spark's CSV parser (``from_csv``) and joined to its
  file's header. The header side has one row per file: Spark broadcasts it
  when it is small and otherwise splits a file holding many records across
  tasks (adaptive skew handling), so no file is parsed by a single task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.functions.ranking import global_positions
from arenalytics.schemas import ACTIVITY_COLUMNS, ACTIVITY_FIELDS

# Cell texts read as NULL (the defaults of the exporting tool's CSV reader),
# besides the empty cell.
NULL_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

DROP_ROOT = "landing"
FILE_SUFFIX = "csv.gz"


def qualifying_rule(root: str = DROP_ROOT, suffix: str = FILE_SUFFIX) -> Column:
    """True for a path directly under ``root`` whose name ends with ``suffix``."""
    pattern = "^" + re.escape(root.rstrip("/")) + "/[^/]*" + re.escape(suffix) + "$"
    return F.col("file_path").rlike(pattern)


def read_drop_folder(spark: SparkSession, folder: str, root: str = DROP_ROOT,
                     suffix: str = FILE_SUFFIX) -> DataFrame:
    """Read the qualifying files of a real drop folder as (file_path, line_no, line).

    Only files directly in ``folder`` whose names end with ``suffix`` are read
    (not recursive). Gzip is decoded by Spark; a gzip file is read by one task
    in order, so line numbers follow from each row's position in its task.
    ``file_path`` is ``root/<name>``. Raises ``FileNotFoundError`` when no file
    qualifies.
    """
    paths = list_folder_files(spark, folder, suffix)
    named = spark.read.text(paths).select(F.col("_metadata.file_name").alias("_name"), F.col("value").alias("line"))
    return number_lines(named, root)


def number_lines(named: DataFrame, root: str = DROP_ROOT) -> DataFrame:
    """(file_path, line_no, line) from rows (_name, line) read in file order.

    A gzip file is read by one task from start to end, so the position of a
    line in its task (``monotonically_increasing_id`` counts up within a task)
    minus the position of the file's first line gives its line number.
    """
    lines = named.select("_name", F.monotonically_increasing_id().alias("_pos"), "line")
    first = lines.groupBy("_name").agg(F.min("_pos").alias("_first"))
    return lines.join(first, "_name").select(
        F.concat(F.lit(root.rstrip("/") + "/"), F.col("_name")).alias("file_path"),
        (F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def qualifying_lines(lines: DataFrame, root: str = DROP_ROOT, suffix: str = FILE_SUFFIX) -> DataFrame:
    """Lines of the files a load reads."""
    return lines.filter(qualifying_rule(root, suffix))


def require_files(lines: DataFrame) -> DataFrame:
    """Raise ``FileNotFoundError`` when ``lines`` holds no file."""
    if lines.select("file_path").limit(1).count() == 0:
        raise FileNotFoundError("no qualifying activity file in the drop folder")
    return lines


def list_input_files(lines: DataFrame, root: str = DROP_ROOT, suffix: str = FILE_SUFFIX) -> DataFrame:
    """The qualifying files, sorted by path: file_path, n_lines, position (1..).

    Raises ``FileNotFoundError`` when none qualifies.
    """
    files = (
        require_files(qualifying_lines(lines, root, suffix))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return global_positions(files, ["file_path"], "position").select(
        "file_path", "n_lines", "position"
    ).orderBy("position")


def _text(c: Column) -> Column:
    """A line without its final carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1, split on commas, kept exactly)."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_path", F.split(_text(F.col("line")), ",", -1).alias("header")
    )


def header_layouts(lines: DataFrame, root: str = DROP_ROOT, suffix: str = FILE_SUFFIX) -> DataFrame:
    """Distinct header layouts of the qualifying files, with the number of
    files using each, the activity columns each lacks (table order) and the
    names it adds (header order)."""
    known = F.array(*[F.lit(c) for c in ACTIVITY_COLUMNS])
    heads = file_headers(qualifying_lines(lines, root, suffix))
    return (
        heads.groupBy(F.col("header").alias("columns"))
        .agg(F.count(F.lit(1)).alias("n_files"))
        .select(
            "columns",
            "n_files",
            F.array_except(known, F.col("columns")).alias("missing"),
            F.array_except(F.col("columns"), known).alias("extra"),
        )
    )


def _distinct_names(heads: DataFrame) -> tuple[int, list[str]]:
    """Widest header and every distinct column name, in first-seen order.

    Reads only the distinct header layouts (a handful of rows), to fix the
    parsed schema before the records are read.
    """
    layouts = [r["header"] for r in heads.select("header").distinct().collect()]
    width = max((len(h) for h in layouts), default=0)
    names: list[str] = []
    for h in sorted(layouts, key=lambda x: (len(x), x)):
        for n in h:
            if n not in names:
                names.append(n)
    return width, names


def _unquote(name: Column) -> Column:
    """A header name without CSV quotes (``"a""b"`` reads as ``a"b``)."""
    inner = F.regexp_extract(name, r'^"(.*)"$', 1)
    return F.when(name.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(name)


def null_if_token(c: Column, tokens: Sequence[str] = tuple(NULL_TOKENS)) -> Column:
    """NULL for an empty cell or a NULL token, else the text unchanged."""
    return F.when(~(c.isin(list(tokens)) | (c == F.lit(""))), c)


def _fail(kind: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"unparsable {kind} in an activity file: "), c))


#: A whole ISO date, which a time of day may follow.
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?\z"


def _column_names(extra: Sequence[str]) -> list[str]:
    """Names for extra columns that differ from all others in more than letter case."""
    used, names = {c.lower() for c in ACTIVITY_COLUMNS}, []
    for name in extra:
        own, n = name, 1
        while own.lower() in used:
            n += 1
            own = f"{name}_{n}"
        used.add(own.lower())
        names.append(own)
    return names


def _typed(c: Column, dtype) -> Column:
    """Cast cell text to the column's type; text that does not fit fails the job
    (whatever the session's ANSI setting)."""
    name = dtype.simpleString()
    if name == "string":
        return c
    if name == "bigint":
        # Precision 28 keeps the comparison below exact (no widening past 38 digits).
        dec = c.try_cast("decimal(28,9)")
        whole = dec.cast("decimal(28,0)")
        return (
            F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(dec == whole, whole.cast("bigint"))
            .otherwise(_fail("count", c))
        )
    value = c.try_cast(name)
    if name == "date":
        value = F.when(c.rlike(ISO_DATE), F.substring(c, 1, 10).try_cast(name))
    return F.when(c.isNull() | value.isNotNull(), value).otherwise(_fail(name, c))


def _split_records(lines: DataFrame, width: int) -> DataFrame:
    """``file_path`` and ``cells``, the texts of up to ``width`` fields, of every record line."""
    ddl = ", ".join(f"c{i} STRING" for i in range(max(width, 1)))
    opts = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    return (
        lines.filter(F.col("line_no") > 1)
        .select("file_path", _text(F.col("line")).alias("text"))
        .filter(F.col("text") != "")
        .select("file_path", F.from_csv(F.col("text"), ddl, opts).alias("rec"))
        .select("file_path", F.array(*[F.col(f"rec.c{i}") for i in range(max(width, 1))]).alias("cells"))
    )


def parse_records(
    lines: DataFrame,
    null_tokens: Sequence[str] = tuple(NULL_TOKENS),
    keep_extra: bool = False,
    exact_names: bool = False,
) -> DataFrame:
    """Typed activity rows from the record lines of the files in ``lines``.

    Fields are matched to the file's header by name; a column a file lacks is
    NULL. Empty lines are skipped and a final carriage return is not data.
    Cells that are empty or one of ``null_tokens`` become NULL; other text is
    kept exactly. Dates are ISO (a time part is dropped) and counts integers
    (``3.0`` reads as 3); any other text in a date or count column fails the
    job. With ``keep_extra``, header names beyond the 14 activity columns are
    kept as text columns after them. Names that differ only in letter case get
    a number; ``exact_names`` keeps them, for case-sensitive sessions.
    """
    heads = file_headers(lines).withColumn("header", F.transform("header", _unquote))
    width, names = _distinct_names(heads)
    extra = [n for n in names if n not in ACTIVITY_COLUMNS] if keep_extra else []
    joined = _split_records(lines, width).join(heads, "file_path")

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("cells"), pos))
        return null_if_token(raw, null_tokens)

    typed = [_typed(cell(n), t).alias(n) for n, t in ACTIVITY_FIELDS]
    return joined.select(*typed, *[cell(n).alias(own) for n, own in zip(extra, extra if exact_names else _column_names(extra))])


#: Kinds of field text, as bits: the fields of a column together have the sum of their kinds.
_WHOLE, _DECIMAL, _DATE, _OTHER = 1, 2, 4, 8


def _kind(text: Column) -> Column:
    """The kind of one field: a whole number of 64 bits, any other decimal number, a real day, or other text."""
    whole = text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull()
    decimal = text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    day = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & text.try_cast("date").isNotNull()
    return F.when(text.isNull(), 0).when(whole, _WHOLE).when(decimal, _DECIMAL).when(day, _DATE).otherwise(_OTHER)


def _narrowest_type(kinds: Column) -> Column:
    """The narrowest type that holds all kinds, NULL if there are none."""
    number = F.when(kinds == _WHOLE, "bigint").when(kinds.isin(_DECIMAL, _WHOLE | _DECIMAL), "double")
    return F.when(kinds == 0, None).when(kinds == _DATE, "date").otherwise(F.coalesce(number, F.lit("string")))


def column_types(lines: DataFrame, null_tokens: Sequence[str] = tuple(NULL_TOKENS)) -> DataFrame:
    """The type of every column in each file of ``lines``, and whether it departs from that over all files.

    Returns file_path, column_name (as the header has it), file_type, column_type and departs. Types are 'bigint', 'double',
    'date' or 'string', whichever is the narrowest to hold all fields; NULL where every field is NULL. Each field only adds a
    bit to its file's column, so Spark combines them before any data moves.
    """
    heads = file_headers(lines)
    width, _ = _distinct_names(heads)
    fields = _split_records(lines, width).select("file_path", F.posexplode("cells").alias("place", "text"))
    kinds = fields.groupBy("file_path", "place").agg(F.bit_or(_kind(null_if_token(F.col("text"), null_tokens))).alias("kinds"))
    named = heads.select("file_path", F.posexplode("header").alias("place", "column_name")).join(kinds, ["file_path", "place"], "left")
    by_file = named.groupBy("file_path", "column_name").agg(F.bit_or(F.coalesce("kinds", F.lit(0))).alias("kinds"))
    overall = by_file.groupBy("column_name").agg(_narrowest_type(F.bit_or("kinds")).alias("column_type"))
    typed = by_file.withColumn("file_type", _narrowest_type(F.col("kinds"))).join(overall, "column_name")
    departs = F.coalesce(F.col("file_type") != F.col("column_type"), F.lit(False))
    return typed.select("file_path", "column_name", "file_type", "column_type", departs.alias("departs"))


def read_csv_gz(
    spark: SparkSession,
    folder: str,
    null_tokens: Sequence[str] = tuple(NULL_TOKENS),
    keep_extra: bool = True,
) -> DataFrame:
    """Typed activity records of the ``*csv.gz`` files directly in ``folder``.

    Columns align by header name; see ``parse_records`` for cell rules. Raises
    ``FileNotFoundError`` when no file qualifies.
    """
    return parse_records(read_drop_folder(spark, folder), null_tokens=null_tokens, keep_extra=keep_extra)


def list_folder_files(spark: SparkSession, folder: str, suffix: str = FILE_SUFFIX) -> list[str]:
    """Sorted paths of the files directly in ``folder`` whose names end with ``suffix``.

    Raises ``FileNotFoundError`` when there are none.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(conf)
    paths = sorted(
        st.getPath().toString()
        for st in fs.listStatus(base)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    )
    if not paths:
        raise FileNotFoundError(f"no *{suffix} file in {folder}")
    return paths
