"""Landing of raw uploaded files: fingerprint, header detection, header
mapping, file typing, quality, and canonical all-string rows.

Uploads arrive as rows ``(file_id, entity_id, file_name, uploaded_at,
uploaded_by, content BINARY)``.  Everything that looks at a whole file (line
split, header search in the first six non-empty lines, header mapping, type
scoring) is written as array expressions over that file's own row, so it
needs no shuffle; only data lines are exploded into rows, after the header
is known.  CSV cells are split with a quote-aware regular expression; a
quoted cell loses its quotes and doubled quotes become one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import is_blank
from ledgerlake.functions.rules import (
    CANONICAL_FIELDS,
    FILE_SIGNATURES,
    FILE_TYPE_MIN_SCORE,
    HEADER_ALIASES,
    ROLE_TOKENS,
)

# A cell after its comma: text with quoted stretches, which may hold commas.
_CSV_CELL = r',([^",]*+(?:"[^"]*+"[^",]*+)*+)'
# Comma with an even number of quotes behind it, for lines in which a quote is never closed.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'^\s*"(.*)"\s*$'
HEADER_SEARCH_LINES = 6


def _squash(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def _alias_maps() -> tuple[Column, Column]:
    """Literal maps header-text -> canonical field (exact lower-case, and
    squashed to a-z0-9).  Later definitions override earlier ones."""
    exact: dict[str, str] = {}
    squashed: dict[str, str] = {}
    for field, aliases in HEADER_ALIASES:
        for name in [field, *aliases]:
            exact[name.strip().lower()] = field
            key = "".join(ch for ch in name.lower() if ch.isalnum() and ch.isascii())
            if key:
                squashed[key] = field
    def as_map(d):
        return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])
    return as_map(exact), as_map(squashed)


def canonical_of(header: Column) -> Column:
    """Canonical field of a header cell, or null."""
    exact, squashed = _alias_maps()
    t = F.trim(header)
    return F.coalesce(F.try_element_at(exact, F.lower(t)), F.try_element_at(squashed, _squash(t)))


def csv_cells(line: Column) -> Column:
    """Array of cell texts of one CSV line (untrimmed, quotes removed)."""
    open_quote = F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1
    quoted = F.transform(
        F.when(open_quote, F.split(line, _CSV_SPLIT, -1)).otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL), F.lit(1))),
        lambda c: F.when(c.rlike(_QUOTED), F.replace(F.regexp_extract(c, _QUOTED, 1), F.lit('""'), F.lit('"'))).otherwise(c),
    )
    # Most lines hold no quote at all: a plain split is enough for them.
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def _recognised(line: Column) -> Column:
    return F.size(F.filter(csv_cells(line), lambda c: canonical_of(c).isNotNull()))


def file_headers(files: DataFrame) -> DataFrame:
    """One row per file with its header line, mapping and type.

    Columns: file_id, entity_id, file_name, uploaded_at, uploaded_by,
    lines (array of physical lines), header_line, recognised, headers
    (trimmed header cells), canons (canonical per column), present
    (distinct mapped fields), detected_type, confidence, column_count.
    """
    text = F.decode(F.col("content"), "UTF-8")
    lines = F.transform(F.split(text, "\n", -1), lambda s: F.regexp_replace(s, "\r$", ""))
    f = files.select("file_id", "entity_id", "file_name", "uploaded_at", "uploaded_by", lines.alias("lines"))
    nonempty = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.trim(F.element_at("lines", i)) != "")
    f = f.withColumn("nonempty", nonempty)
    cand = F.slice("nonempty", 1, HEADER_SEARCH_LINES)
    good = F.filter(cand, lambda i: _recognised(F.element_at("lines", i)) >= 2)
    header_line = F.coalesce(F.try_element_at(good, F.lit(1)), F.try_element_at(F.col("nonempty"), F.lit(1)))
    f = f.withColumn("header_line", header_line.cast("int"))
    header_text = F.when(F.col("header_line").isNotNull(), F.element_at("lines", F.col("header_line")))
    headers = F.when(header_text.isNotNull(), F.transform(csv_cells(header_text), lambda c: F.trim(c)))
    f = f.withColumn("headers", headers)
    f = f.withColumn("canons", F.transform("headers", lambda h: canonical_of(h)))
    f = f.withColumn(
        "recognised",
        F.coalesce(F.size(F.filter("canons", lambda c: c.isNotNull())), F.lit(0)).cast("int"),
    )
    f = f.withColumn("present", F.coalesce(F.array_distinct(F.filter("canons", lambda c: c.isNotNull())),
                                           F.array().cast("array<string>")))
    f = f.withColumn("column_count", F.coalesce(F.size("headers"), F.lit(0)).cast("int"))
    scores = []
    for order, (ftype, req, sup) in enumerate(FILE_SIGNATURES):
        req_hits = F.size(F.array_intersect("present", F.array(*[F.lit(x) for x in req])))
        sup_hits = F.size(F.array_intersect("present", F.array(*[F.lit(x) for x in sup])))
        score = F.bround((3 * req_hits + sup_hits) / F.lit(float(3 * len(req) + len(sup))), 4)
        scores.append(F.struct(score.alias("score"), F.lit(-order).alias("neg_order"), F.lit(ftype).alias("type")))
    best = F.array_max(F.array(*scores))
    f = f.withColumn("_best", best)
    no_header = F.col("header_line").isNull()
    f = f.withColumn(
        "detected_type",
        F.when(no_header | (F.col("_best.score") < FILE_TYPE_MIN_SCORE), F.lit("other")).otherwise(F.col("_best.type")),
    ).withColumn("confidence", F.when(no_header, F.lit(0.0)).otherwise(F.col("_best.score")).cast("double"))
    return f.drop("_best", "nonempty")


def overridden(info: DataFrame, overrides) -> DataFrame:
    """``info`` with the fields that users want for headers, the automatic ones kept as ``auto_canons``.

    ``overrides`` are (file type, header, field); a file type of None means every
    file.  Headers compare trimmed and in any case.  Of several overrides for one
    header the last one holds.  The file type stays as detected.
    """
    unknown = {field for *_, field in overrides} - set(CANONICAL_FIELDS)
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)}")
    field = lambda x: F.coalesce(
        *(F.when((F.col("detected_type") == kind if kind else F.lit(True)) & (F.lower(F.trim(x["headers"])) == header.strip().lower()), F.lit(to))
          for kind, header, to in reversed(overrides)),
        x["canons"])
    info = info.withColumn("auto_canons", F.col("canons"))
    if not overrides:
        return info
    info = info.withColumn("canons", F.transform(F.arrays_zip("headers", "canons"), field))
    present = F.array_distinct(F.filter("canons", lambda c: c.isNotNull()))
    return info.withColumn("present", F.coalesce(present, F.array().cast("array<string>")))


def header_mapping(info: DataFrame) -> DataFrame:
    """One row per header cell: file_id, col_no, header, canonical, is_duplicate."""
    cells = info.where(F.col("headers").isNotNull()).select(
        "file_id", "canons", F.posexplode("headers").alias("pos", "header")
    )
    canon = F.element_at("canons", F.col("pos") + 1)
    earlier = F.slice("canons", 1, F.col("pos"))
    dup = canon.isNotNull() & F.exists(earlier, lambda x: x == canon)
    return cells.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("col_no"), "header", canon.alias("canonical"),
        F.coalesce(dup, F.lit(False)).alias("is_duplicate"),
    )


def data_lines(info: DataFrame) -> DataFrame:
    """Non-empty physical lines after the header: file_id, line_no, cells."""
    rows = info.where(F.col("header_line").isNotNull()).select(
        "file_id", "entity_id", "file_name", "detected_type", "header_line", "canons", "column_count",
        F.posexplode("lines").alias("pos", "text"),
    )
    return rows.where((F.col("pos") + 1 > F.col("header_line")) & (F.trim("text") != "")).select(
        "file_id", "entity_id", "file_name", "detected_type", "canons", "column_count",
        (F.col("pos") + 1).cast("int").alias("line_no"), csv_cells(F.col("text")).alias("cells"),
    )


def landed_rows(lines: DataFrame, fields: list[str] = CANONICAL_FIELDS) -> DataFrame:
    """Canonical all-string rows: each field holds the trimmed text of the
    first column mapped to it, null when empty or unmapped.  Lines whose
    cells are all empty are left out."""
    any_cell = F.exists("cells", lambda c: F.trim(c) != "")
    out = lines.where(any_cell)
    cols = []
    for field in fields:
        idx = F.array_position("canons", F.lit(field))
        cell = F.when(idx > 0, F.trim(F.try_element_at("cells", idx.cast("int"))))
        cols.append(F.when(cell != "", cell).alias(field))
    return out.select("file_id", "entity_id", "file_name", "detected_type", "line_no", *cols)


def file_quality(info: DataFrame, lines: DataFrame) -> DataFrame:
    """Blank-cell rate of data cells and header recognition rate per file."""
    h = F.col("column_count")
    first = F.slice("cells", 1, F.greatest(h, F.lit(1)))
    nonblank = F.size(F.filter(first, lambda c: ~is_blank(c)))
    per_line = lines.select("file_id", h.alias("h"), F.when(h > 0, h - nonblank).otherwise(0).alias("blank"))
    agg = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"), F.sum("blank").alias("blank"), F.first("h").alias("h")
    )
    j = info.select("file_id", "column_count", "recognised").join(agg, "file_id", "left")
    cells_n = F.coalesce(F.col("data_rows"), F.lit(0)) * F.col("column_count")
    null_rate = F.when(cells_n > 0, F.col("blank") / cells_n).otherwise(F.lit(0.0))
    match_rate = F.when(F.col("column_count") > 0, F.col("recognised") / F.col("column_count")).otherwise(F.lit(0.0))
    j = j.select(
        "file_id", F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.round(null_rate.cast("double"), 4).alias("null_rate"), F.round(match_rate.cast("double"), 4).alias("match_rate"),
    )
    quality = (
        F.when(F.col("null_rate") > 0.5, "high-null")
        .when(F.col("match_rate") < 0.2, "low-recognition")
        .when((F.col("match_rate") >= 0.7) & (F.col("null_rate") < 0.1), "clean")
        .otherwise("partial")
    )
    return j.withColumn("quality", quality)


REQUIRED_FIELDS = {ftype: req for ftype, req, _ in FILE_SIGNATURES}


def required_fields() -> Column:
    """The fields that a file's detected type needs."""
    req = F.create_map(*[x for t, r in REQUIRED_FIELDS.items() for x in (F.lit(t), F.array(*[F.lit(v) for v in r]))])
    return F.coalesce(F.try_element_at(req, F.col("detected_type")), F.array().cast("array<string>"))


def missing_fields(info: DataFrame) -> DataFrame:
    missing = F.filter(required_fields(), lambda x: ~F.array_contains("present", x))
    return info.select("file_id", "detected_type", missing.alias("missing"), F.size(missing).cast("int").alias("n_missing"))


def mapping_review(info: DataFrame) -> DataFrame:
    """One row per header cell with its field before and after overrides, and one per required field that no header supplies."""
    text = lambda array: F.coalesce(F.get(array, F.col("pos")), F.lit(""))
    cells = info.where("headers is not null").select("*", F.posexplode("headers").alias("pos", "header"))
    field = text("canons")
    cells = cells.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("col_no"), "header", text("auto_canons").alias("auto_field"), field.alias("field"),
        F.array_contains(required_fields(), field).alias("required"), F.when(field == "", "unmapped").otherwise("matched").alias("status"))
    absent = missing_fields(info).select("file_id", F.explode("missing").alias("field"))
    return cells.unionByName(absent.select(
        "file_id", F.lit(0).alias("col_no"), F.lit("").alias("header"), F.lit("").alias("auto_field"), "field", F.lit(True).alias("required"),
        F.lit("not found").alias("status")))


def fingerprints(files: DataFrame) -> DataFrame:
    """SHA-256 of content and earlier uploads of the same content."""
    f = files.select("file_id", "file_name", "uploaded_at", F.sha2("content", 256).alias("file_hash"))
    w = Window.partitionBy("file_hash").orderBy("uploaded_at", "file_id")
    return f.select(
        "file_id", "file_name", "file_hash", F.substring("file_hash", 1, 12).alias("short_hash"),
        (F.row_number().over(w) - 1).cast("bigint").alias("earlier_uploads"),
        F.first("file_id").over(w).alias("first_file_id"),
    )


def detect_role(files: DataFrame) -> DataFrame:
    tokens = F.split(F.lower("file_name"), "[^a-z0-9]+")
    role = None
    for r, toks in ROLE_TOKENS:
        cond = F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in toks]))
        role = F.when(cond, F.lit(r)) if role is None else role.when(cond, F.lit(r))
    return files.select("file_id", "file_name", role.otherwise(F.lit(None).cast("string")).alias("role"))
