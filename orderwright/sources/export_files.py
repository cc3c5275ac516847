"""Raw seller export files -> typed order lines plus a quarantine.

Input is the text of export files as one row per physical line
(``file_name, line_no, line``). Records follow RFC 4180: a field that starts with
``"`` is quoted, ``""`` inside it is a quote and it may hold line breaks; a quote
inside an unquoted field is literal.

Everything runs on the JVM:

1. Each line gets its quote-state transition: does it end inside a quoted field when
   it starts outside one, and when it starts inside one (two regular expressions).
2. A running composition of those transitions gives the state at each line start (a
   line starting outside quotes starts a record). Transitions are identity, negation or
   a constant, so a composition is the last constant seen combined with the parity of
   negations after it - plain running window aggregates. The scan is two-level (per
   chunk of lines, then per file over chunk summaries), so no file is one task's work.
3. Lines are grouped into records and each record is split into fields by regex.

A record is valid with exactly 24 fields whose integer columns are empty or a signed
decimal integer within 64 bits. Blank records and records equal to the header are
skipped; everything else that is not valid goes to quarantine with its raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from orderwright.schemas import ORDER_LINE_COLUMNS, ORDER_LINE_FIELDS

HEADER = ",".join(ORDER_LINE_COLUMNS)
FIELD_COUNT = len(ORDER_LINE_COLUMNS)
INTEGER_COLUMNS = [n for n, t in ORDER_LINE_FIELDS if isinstance(t, T.LongType)]

# Body of a quoted field: runs of non-quotes with doubled quotes between them (possessive,
# so long values never backtrack).
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
# One field: quoted (plus any literal text up to the next comma), unquoted, or empty.
_FIELD = rf'(?:"{_QUOTED_BODY}"[^,]*+|[^,"][^,]*+|)'
# A line (or record) that starts outside quotes and ends outside quotes.
_CLOSED_FROM_OUTSIDE = rf'^(?:{_FIELD},)*+{_FIELD}\z'
# A line that starts inside a quoted field and ends outside quotes.
_CLOSED_FROM_INSIDE = rf'^{_QUOTED_BODY}"[^,]*+(?:,{_FIELD})*+\z'
# Field extraction over ',' + record: each match is a comma and one field (group 1), so
# no match is empty and empty fields are never skipped.
_FIELD_ITEM = rf',("{_QUOTED_BODY}"[^,]*+|[^,"][^,]*+|)'
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_BLANK = r"^\s*\z"


def _raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_ITEM), 1)


def _unquote(raw: Column) -> Column:
    """Field value: quoted content with doubled quotes undone (plus any text after it)."""
    quoted = F.regexp_extract(raw, rf'(?s)^"({_QUOTED_BODY})"(.*)\z', 1)
    tail = F.regexp_extract(raw, rf'(?s)^"{_QUOTED_BODY}"(.*)\z', 1)
    return F.when(raw.startswith('"'),
                  F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), tail)).otherwise(raw)


# Lines per chunk of the parallel scan: the per-line work runs per (file, chunk), so a
# single very large file is spread over many tasks.
CHUNK_LINES = 65_536


def clean_physical_lines(lines: DataFrame) -> DataFrame:
    """Drop one carriage return ending any line (the byte-order mark is handled with the
    file's first line in :func:`assemble_records`)."""
    return lines.withColumn("line", F.regexp_replace(F.col("line"), r"\r\z", ""))


def _with_prefix(df: DataFrame, a: str, b: str, window: Window, x: str, y: str) -> DataFrame:
    """Add ``x`` / ``y``: the composition of the transitions of all earlier rows in ``window``.

    A transition maps the state at a row's start (inside quotes or not) to the state at
    its end; columns ``a`` / ``b`` hold its results from outside / inside. Each
    transition is the identity, a negation or a constant, so the composition of the
    earlier rows is fixed by the last constant among them and the parity of the
    negations after it: ``x`` / ``y`` are its results for a start outside / inside.
    """
    is_const = F.col(a) == F.col(b)
    is_neg = F.col(a) & ~F.col(b)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    upto = window.rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn("__negs_upto", F.sum(is_neg.cast("int")).over(upto))
    staged = staged.withColumns({
        "__negs_before": F.col("__negs_upto") - is_neg.cast("int"),
        "__const_val": F.last(F.when(is_const, F.col(a)), ignorenulls=True).over(before),
        "__negs_at_const": F.last(F.when(is_const, F.col("__negs_upto")),
                                  ignorenulls=True).over(before),
    })
    odd_since_const = ((F.col("__negs_before") - F.coalesce("__negs_at_const", F.lit(0))) % 2) == 1
    odd_all = (F.col("__negs_before") % 2) == 1
    const_out = F.col("__const_val") != odd_since_const
    has_const = F.col("__const_val").isNotNull()
    return staged.withColumns({
        x: F.when(has_const, const_out).otherwise(odd_all),
        y: F.when(has_const, const_out).otherwise(~odd_all),
    }).drop("__negs_upto", "__negs_before", "__const_val", "__negs_at_const")


def assemble_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Physical lines -> records: ``file_name, first_line, text, closed, is_first``.

    A line starts a record when it starts outside quotes. The state at each line start
    comes from a two-level scan: per (file, chunk) window over lines for the composition
    of the earlier lines of the chunk (both possible chunk-start states), then a per-file
    window over the chunk summaries (one row per chunk) for each chunk's start state,
    joined back to the lines on (file, chunk). ``closed`` is false only for a record
    whose quoted field never ends (the file ran out inside quotes); ``is_first`` marks
    the record at the file's first line, where a byte-order mark is removed.
    """
    cleaned = clean_physical_lines(lines)
    kinds = cleaned.select(
        "file_name", "line_no", "line",
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("__chunk"),
        (~F.col("line").rlike(_CLOSED_FROM_OUTSIDE)).alias("__a"),
        (~F.col("line").rlike(_CLOSED_FROM_INSIDE)).alias("__b"))
    in_chunk = Window.partitionBy("file_name", "__chunk").orderBy("line_no")
    local = _with_prefix(kinds, "__a", "__b", in_chunk, "__x", "__y")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    local = local.withColumns({
        # Latest record start so far in the chunk, for either chunk-start state.
        "__first_f": F.max(F.when(~F.col("__x"), F.col("line_no"))).over(upto),
        "__first_t": F.max(F.when(~F.col("__y"), F.col("line_no"))).over(upto),
    })
    last = F.max_by(F.struct("__x", "__y", "__a", "__b", "__first_f", "__first_t"),
                    F.col("line_no"))
    chunks = local.groupBy("file_name", "__chunk").agg(
        last.alias("__last"), F.min("line_no").alias("__chunk_min"))
    # Whole-chunk transition: the last line's transition after the earlier lines'.
    cx = F.when(F.col("__last.__x"), F.col("__last.__b")).otherwise(F.col("__last.__a"))
    cy = F.when(F.col("__last.__y"), F.col("__last.__b")).otherwise(F.col("__last.__a"))
    chunks = chunks.withColumns({"__ca": cx, "__cb": cy})
    by_chunk = Window.partitionBy("file_name").orderBy("__chunk")
    chunks = _with_prefix(chunks, "__ca", "__cb", by_chunk, "__start_inside", "__unused")
    last_start = F.when(F.col("__start_inside"), F.col("__last.__first_t")) \
        .otherwise(F.col("__last.__first_f"))
    prior = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("__last_start", last_start).withColumns({
        "__carry": F.max("__last_start").over(prior),
        "__file_first": F.min("__chunk_min").over(Window.partitionBy("file_name")),
    }).select("file_name", "__chunk", "__start_inside", "__carry", "__file_first")

    joined = local.join(chunks, ["file_name", "__chunk"])
    start_inside = F.when(F.col("__start_inside"), F.col("__y")).otherwise(F.col("__x"))
    local_first = F.when(F.col("__start_inside"), F.col("__first_t")).otherwise(F.col("__first_f"))
    is_file_first = F.col("line_no") == F.col("__file_first")
    marked = joined.select(
        "file_name", "line_no",
        F.when(is_file_first, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
        .alias("line"),
        F.when(start_inside, F.col("__b")).otherwise(F.col("__a")).alias("__end_inside"),
        F.coalesce(local_first, F.col("__carry")).alias("first_line"),
        is_file_first.alias("__is_file_first"))
    records = marked.groupBy("file_name", "first_line").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda r: r["line"]), "\n").alias("text"),
        F.max_by(F.col("__end_inside"), F.col("line_no")).alias("__open"),
        F.bool_or("__is_file_first").alias("is_first"),
    )
    return records.select("file_name", "first_line", "text",
                          (~F.col("__open")).alias("closed"), "is_first")


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``kind`` ('blank', 'header', 'valid', 'invalid') and the raw fields."""
    fields = F.transform(_raw_fields(F.col("text")), _unquote)
    parsed = records.withColumn(
        "fields", F.when(F.col("closed") & F.col("text").rlike(_CLOSED_FROM_OUTSIDE), fields))
    ints_ok = F.lit(True)
    for name in INTEGER_COLUMNS:
        v = F.try_element_at(F.col("fields"), F.lit(ORDER_LINE_COLUMNS.index(name) + 1))
        ok = (v == "") | (v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())
        ints_ok = ints_ok & ok
    kind = (F.when(F.col("text").rlike(_BLANK), F.lit("blank"))
            .when(F.col("text") == F.lit(HEADER), F.lit("header"))
            .when(F.col("fields").isNotNull() & (F.size("fields") == FIELD_COUNT)
                  & F.coalesce(ints_ok, F.lit(False)), F.lit("valid"))
            .otherwise(F.lit("invalid")))
    return parsed.withColumn("kind", kind)


def typed_lines(classified: DataFrame) -> DataFrame:
    """Valid records as typed order lines (empty field -> null), with their file name."""
    valid = classified.where(F.col("kind") == "valid")
    cols = []
    for i, (name, dtype) in enumerate(ORDER_LINE_FIELDS):
        v = F.try_element_at(F.col("fields"), F.lit(i + 1))
        v = F.when(v == "", F.lit(None).cast("string")).otherwise(v)
        cols.append(v.try_cast(dtype).alias(name))
    return valid.select("file_name", *cols)


def quarantined(classified: DataFrame) -> DataFrame:
    """Records that are neither blank, a header, nor valid: file, first line and raw text."""
    return (classified.where(F.col("kind") == "invalid")
            .select("file_name", F.col("first_line").alias("line_no"), F.col("text").alias("raw")))


def parse_export_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Classified records of the given physical lines (see :func:`classify_records`)."""
    return classify_records(assemble_records(lines, chunk_lines))


def file_report(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: physical lines, records, valid, quarantined, header repeats and blanks."""
    kind = F.col("kind")
    is_header = kind == "header"
    per_file = classified.groupBy("file_name").agg(
        F.count_if((kind == "valid") | (kind == "invalid")).alias("records"),
        F.count_if(kind == "valid").alias("valid"),
        F.count_if(is_header & ~F.col("is_first")).alias("header_repeats"),
        F.count_if(kind == "blank").alias("blank"),
    )
    physical = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("physical_lines"))
    return (physical.join(per_file, "file_name", "left")
            .select("file_name", "physical_lines",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("valid", F.lit(0)).alias("valid"),
                    (F.coalesce("records", F.lit(0)) - F.coalesce("valid", F.lit(0)))
                    .alias("quarantined"),
                    F.coalesce("header_repeats", F.lit(0)).alias("header_repeats"),
                    F.coalesce("blank", F.lit(0)).alias("blank")))


def infer_types(classified: DataFrame) -> DataFrame:
    """Per header column: the type a header-and-infer read would give, over valid records.

    'bigint' when every non-empty value is a 64-bit integer, 'double' when every one is a
    decimal number but not all integers, 'string' otherwise (also when all are empty).
    """
    valid = classified.where(F.col("kind") == "valid")
    aggs = []
    for i, _ in enumerate(ORDER_LINE_COLUMNS):
        v = F.try_element_at(F.col("fields"), F.lit(i + 1))
        filled = v != ""
        is_int = v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()
        aggs += [F.count_if(filled).alias(f"n{i}"),
                 F.count_if(filled & ~F.coalesce(is_int, F.lit(False))).alias(f"i{i}"),
                 F.count_if(filled & ~v.rlike(_DECIMAL)).alias(f"d{i}")]
    wide = valid.agg(*aggs)
    rows = []
    for i, name in enumerate(ORDER_LINE_COLUMNS):
        inferred = (F.when(F.col(f"n{i}") == 0, F.lit("string"))
                    .when(F.col(f"i{i}") == 0, F.lit("bigint"))
                    .when(F.col(f"d{i}") == 0, F.lit("double"))
                    .otherwise(F.lit("string")))
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
                             inferred.alias("inferred_type"), F.col(f"n{i}").alias("non_empty")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def file_name_of(path: Column) -> Column:
    """Export file name of a landed file path: its own name, or the value of a
    ``file_name=<name>`` folder it was landed under."""
    decoded = F.url_decode(path)
    in_folder = F.regexp_extract(decoded, r"file_name=([^/]+)/[^/]+$", 1)
    own = F.regexp_extract(decoded, r"([^/]+)$", 1)
    return F.when(in_folder != "", in_folder).otherwise(own)


def whole_files_to_lines(files: DataFrame) -> DataFrame:
    """Whole landed files (``path``, binary ``content``) -> physical lines
    (``file_name, line_no, line``).

    Content is decoded as UTF-8, with a replacement character for each invalid byte sequence,
    and split at line feeds, so line numbers follow the
    file; a final line feed ends the last line rather than starting an empty one.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "\n\\z", "")
    named = files.select(file_name_of(F.col("path")).alias("file_name"), text.alias("value"))
    return (named.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def read_export_files(spark, path: str) -> DataFrame:
    """Read landed export files as physical lines (``file_name, line_no, line``).

    Each file is read whole (the binary-file source never splits a file), so line
    numbers follow the file; a file is the unit of arrival and one task's work.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return whole_files_to_lines(files.select("path", "content"))
