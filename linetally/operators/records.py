"""Parsing, validation and routing of delimited record lines.

Every classifier keeps the columns of its input (which must include
``value``; pass only the columns you need, since the classified rows are
sealed and later projections no longer prune the scan) and adds the parsed
fields plus a ``reason``:

* ``null``   - the value is null (the bytes were not valid text)
* ``blank``  - only characters up to U+0020
* ``fields`` - wrong field count for the feed
* ``number`` - right count, but a number field does not parse
* ``ok``     - usable

Jobs keep ``ok`` rows and quarantine ``fields`` and ``number`` rows, so one
policy covers every feed and bad lines are never silently lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import (
    is_blank,
    java_split,
    parse_decimal,
    parse_long,
    strip_control,
    whitespace_fields,
)

OK, NULL, BLANK, FIELDS, NUMBER = "ok", "null", "blank", "fields", "number"


def _reason(value: Column, checks: Sequence[tuple[Column, str]]) -> Column:
    expr = F.when(value.isNull(), F.lit(NULL)).when(is_blank(value), F.lit(BLANK))
    for cond, label in checks:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OK))


# ---------------------------------------------------------------- generic ---

def parse_delimited(
    lines: DataFrame,
    fields: Sequence[tuple[str, int, str]],
    sep: str,
    line: str = "value",
    trim: bool = False,
    min_fields: int | None = None,
    on_error: str = "fail",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split lines on ``sep`` and pick typed fields by position.

    ``fields`` lists ``(name, position, type)`` with type ``string``,
    ``bigint`` or ``double``.  Blank and null lines are skipped.  A line with
    too few fields or a bad number is an error quoting the line
    (``on_error="fail"``), or is dropped (``on_error="drop"``).
    """
    value = strip_control(line) if trim else F.col(line)
    parts = java_split(value, sep)
    need = min_fields or (max(p for _, p, _ in fields) + 1)
    exprs, checks = [], [(F.size(parts) < need, FIELDS)]
    for name, pos, typ in fields:
        raw = F.get(parts, pos)
        if typ in ("bigint", "long"):
            parsed = parse_long(raw)
        elif typ == "double":
            parsed = parse_decimal(raw)
        else:
            parsed = raw
        if typ != "string":
            checks.append((parsed.isNull(), NUMBER))
        exprs.append(parsed.alias(name))
    df = lines.select(*keep, F.col(line).alias("_line"), _reason(F.col(line), checks).alias("_reason"), *exprs)
    df = df.filter(~F.col("_reason").isin(NULL, BLANK))
    if on_error == "fail":
        df = df.withColumn(
            "_reason",
            F.when(
                F.col("_reason") != OK,
                F.raise_error(F.concat(F.lit("bad record line: "), F.col("_line"))),
            ).otherwise(F.col("_reason")),
        )
    return df.filter(F.col("_reason") == OK).drop("_line", "_reason")


def filter_wellformed(lines: DataFrame, sep: str, n_fields: int | None = None, line: str = "value") -> DataFrame:
    """Drop null and blank lines and, if asked, lines without exactly ``n_fields``."""
    cond = F.col(line).isNotNull() & ~is_blank(line)
    if n_fields is not None:
        cond = cond & (F.size(java_split(line, sep)) == n_fields)
    return lines.filter(cond)


def route_by_arity(
    lines: DataFrame, sep: str, min_fields: int, max_fields: int | None = None, line: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """Split a mixed bag of lines into (matching, rest) by field count."""
    n = F.size(java_split(line, sep))
    match = n >= min_fields if max_fields is None else n.between(min_fields, max_fields)
    usable = F.col(line).isNotNull() & ~is_blank(line)
    return lines.filter(usable & match), lines.filter(usable & ~match)


# ------------------------------------------------------------ feed rules ---
#
# The classifiers compute in stages: the split fields first, then the parsed
# numbers, then the reason.  Each stage is its own projection, so the
# optimizer keeps one evaluation of the split per line instead of inlining
# it into every expression that uses it.

def seal(df: DataFrame) -> DataFrame:
    """End a chain of derived columns so later filters use the computed values.

    Spark pushes a filter below the projections it depends on by substituting
    their expressions, which would re-expand one split or regex into every
    place a derived column is used.  Filters cannot move below a generator,
    so passing the row through a one-element ``inline`` keeps each derived
    value computed once per line, inside the same code-generated stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _staged_reason(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    return df.withColumn("reason", _reason(F.col("value"), checks))


def classify_scores(lines: DataFrame) -> DataFrame:
    """``name score`` on whitespace; score a finite decimal; extra fields ignored."""
    a = lines.select(*lines.columns, whitespace_fields("value").alias("_f"))
    b = a.select("*", F.get("_f", 0).alias("name"), parse_decimal(F.get("_f", 1)).alias("score"))
    c = _staged_reason(b, [(F.size("_f") < 2, FIELDS), (F.col("score").isNull(), NUMBER)])
    return seal(c.drop("_f"))


def classify_numbers(lines: DataFrame) -> DataFrame:
    """One 64-bit integer per line, padding allowed."""
    a = lines.select(*lines.columns, parse_long(strip_control("value")).alias("v"))
    return seal(_staged_reason(a, [(F.col("v").isNull(), NUMBER)]))


def classify_costs(lines: DataFrame) -> DataFrame:
    """Exactly four comma fields; field 2 an integer cost, padding allowed."""
    a = lines.select(*lines.columns, java_split("value", ",").alias("_f"))
    b = a.select("*", parse_long(strip_control(F.get("_f", 2))).alias("cost"))
    c = _staged_reason(b, [(F.size("_f") != 4, FIELDS), (F.col("cost").isNull(), NUMBER)])
    return seal(c.drop("_f"))


def classify_keyed_ints(lines: DataFrame, key: str = "k", value: str = "v") -> DataFrame:
    """Trimmed ``key<TAB>integer`` lines (pairs and prices); extra fields ignored."""
    a = lines.select(*lines.columns, java_split(strip_control("value"), "\t").alias("_f"))
    b = a.select("*", F.get("_f", 0).alias(key), parse_long(F.get("_f", 1)).alias(value))
    c = _staged_reason(b, [(F.size("_f") < 2, FIELDS), (F.col(value).isNull(), NUMBER)])
    return seal(c.drop("_f"))


def classify_edges(lines: DataFrame) -> DataFrame:
    """``child<TAB>parent`` edges; names whole and exact; one field is bad."""
    a = lines.select(*lines.columns, java_split("value", "\t").alias("_f"))
    b = a.select("*", F.get("_f", 0).alias("child"), F.get("_f", 1).alias("parent"))
    return seal(_staged_reason(b, [(F.size("_f") < 2, FIELDS)]).drop("_f"))


def classify_staff(lines: DataFrame) -> DataFrame:
    """Route department (1-3 fields) and worker (8+ fields) lines.

    ``kind`` is ``dept``, ``worker`` or ``bad``; ``ref_no`` is the department
    number (field 0 of a department, field 7 of a worker) parsed strictly.
    """
    a = lines.select(*lines.columns, java_split("value", "\t").alias("_f"))
    b = a.select("*", F.size("_f").alias("_n"))
    is_dept, is_worker = F.col("_n").between(1, 3), F.col("_n") >= 8
    c = b.select(
        "*", F.when(is_dept, parse_long(F.get("_f", 0))).when(is_worker, parse_long(F.get("_f", 7))).alias("_ref")
    )
    d = _staged_reason(c, [(~(is_dept | is_worker), FIELDS), (F.col("_ref").isNull(), NUMBER)])
    ok = F.col("reason") == OK
    return seal(d.select(
        *lines.columns,
        F.col("_n").cast("int").alias("fields"),
        F.when(ok, F.when(is_dept, F.lit("dept")).otherwise(F.lit("worker")))
        .when(F.col("reason").isin(FIELDS, NUMBER), F.lit("bad")).alias("kind"),
        F.when(ok, F.col("_ref")).alias("ref_no"),
        F.get("_f", 0).alias("f0"),
        F.coalesce(F.get("_f", 1), F.lit("")).alias("f1"),
        "reason",
    ))


def classify_addressing(lines: DataFrame) -> DataFrame:
    """Route address (exactly 2 fields) and member (3+ fields) lines.

    For an address ``number`` is field 0; for a member it is field 2 (the
    address it points at).  Numbers are strict integers compared by value.
    """
    a = lines.select(*lines.columns, java_split("value", "\t").alias("_f"))
    b = a.select("*", F.size("_f").alias("_n"))
    is_addr, is_member = F.col("_n") == 2, F.col("_n") >= 3
    c = b.select(
        "*", F.when(is_addr, parse_long(F.get("_f", 0))).when(is_member, parse_long(F.get("_f", 2))).alias("_num")
    )
    d = _staged_reason(c, [(~(is_addr | is_member), FIELDS), (F.col("_num").isNull(), NUMBER)])
    ok = F.col("reason") == OK
    return seal(d.select(
        *lines.columns,
        F.col("_n").cast("int").alias("fields"),
        F.when(ok, F.when(is_addr, F.lit("address")).otherwise(F.lit("member")))
        .when(F.col("reason").isin(FIELDS, NUMBER), F.lit("bad")).alias("kind"),
        F.when(ok, F.col("_num")).alias("number"),
        F.get("_f", 0).alias("f0"),
        F.get("_f", 1).alias("f1"),
        "reason",
    ))


def good(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason") == OK)


def rejected(df: DataFrame) -> DataFrame:
    """Lines a job cannot use and must quarantine (not null, not blank)."""
    return df.filter(F.col("reason").isin(FIELDS, NUMBER)).select("file", "offset", "value", "reason")


def _position(df: DataFrame) -> list[str]:
    """``file`` and ``offset`` when the rows still carry them."""
    return [c for c in ("file", "offset") if c in df.columns]


def departments(staff: DataFrame) -> DataFrame:
    return staff.filter(F.col("kind") == "dept").select(
        *_position(staff), F.col("ref_no").alias("dept_no"), F.col("f1").alias("dept_name")
    )


def workers(staff: DataFrame) -> DataFrame:
    return staff.filter(F.col("kind") == "worker").select(
        *_position(staff), F.col("f0").alias("worker_no"), F.col("f1").alias("worker_name"),
        F.col("ref_no").alias("dept_no"),
    )


def addresses(addressing: DataFrame) -> DataFrame:
    return addressing.filter(F.col("kind") == "address").select(
        *_position(addressing), F.col("number").alias("address_no"), F.col("f1").alias("address_name")
    )


def members(addressing: DataFrame) -> DataFrame:
    return addressing.filter(F.col("kind") == "member").select(
        *_position(addressing), F.col("f0").alias("member_no"), F.col("f1").alias("member_name"),
        F.col("number").alias("address_no"),
    )
