"""Joins of workers to departments and members to addresses.

Both inputs are mixed bags of lines: a line's field count, not its table,
decides whether it is a dimension row or a fact row.  Numbers are strict
integers compared by value, so ``010`` joins ``10``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.fields import java_split
from linetally.operators import dedup, joins, records
from linetally.plans._common import output_dirs, publish, quarantine
from linetally.sources.tables import read_lines


ALL = ("file", "offset", "value")
VALUE = ("value",)


def staff_lines(spark: SparkSession, tables_dir: str, cols=ALL) -> DataFrame:
    """Department and worker lines together, routed by field count."""
    both = read_lines(spark, tables_dir, "dept_lines").select(*cols).unionByName(
        read_lines(spark, tables_dir, "worker_lines").select(*cols)
    )
    return records.classify_staff(both)


def addressing_lines(spark: SparkSession, tables_dir: str, cols=ALL) -> DataFrame:
    """Address and member lines together, routed by field count."""
    both = read_lines(spark, tables_dir, "address_lines").select(*cols).unionByName(
        read_lines(spark, tables_dir, "member_lines").select(*cols)
    )
    return records.classify_addressing(both)


def worker_department_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    staff = staff_lines(spark, tables_dir, VALUE)
    w = records.workers(staff).select("worker_no", "worker_name", "dept_no")
    d = records.departments(staff).select("dept_no", "dept_name")
    return joins.equi_join(w, d, "dept_no").select("worker_no", "worker_name", "dept_no", "dept_name")


def worker_department_join_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inner join of workers and departments; writes tab-separated records."""
    out, bad_dir = output_dirs(spark, "worker_department_join", out_dir)
    both = read_lines(spark, tables_dir, "dept_lines").select(*ALL).unionByName(
        read_lines(spark, tables_dir, "worker_lines").select(*ALL)
    )
    return publish_worker_department_join(both, out, bad_dir)


def publish_worker_department_join(raw: DataFrame, out: str, bad_dir: str) -> DataFrame:
    """Join workers to departments from one mixed bag of ``raw`` lines."""
    quarantine(records.rejected(records.classify_staff(raw)), bad_dir)
    staff = records.classify_staff(raw.select("value"))
    joined = joins.equi_join(
        records.workers(staff).select("worker_no", "worker_name", "dept_no"),
        records.departments(staff).select("dept_no", "dept_name"),
        "dept_no",
    ).select("worker_no", "worker_name", "dept_no", "dept_name")
    return publish(joined, out, ["worker_no", "worker_name", "dept_no", "dept_name"])


def member_address_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = addressing_lines(spark, tables_dir, VALUE)
    m = records.members(lines)
    a = records.addresses(lines)
    return joins.lookup_join(m, a, "address_no", "address_no", ["address_name"]).select(
        "member_no", "member_name", "address_name"
    )


def member_address_join_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Left join of members to addresses; writes ``member_no<TAB>member_name<TAB>address_name``."""
    out, bad_dir = output_dirs(spark, "member_address_join", out_dir)
    both = read_lines(spark, tables_dir, "address_lines").select(*ALL).unionByName(
        read_lines(spark, tables_dir, "member_lines").select(*ALL)
    )
    return publish_member_address_join(both, out, bad_dir)


def publish_member_address_join(raw: DataFrame, out: str, bad_dir: str) -> DataFrame:
    """Give every member its address name, from one mixed bag of ``raw`` lines."""
    quarantine(records.rejected(records.classify_addressing(raw)), bad_dir)
    lines = records.classify_addressing(raw.select("value"))
    joined = joins.lookup_join(records.members(lines), records.addresses(lines), "address_no", "address_no", ["address_name"])
    return publish(joined.select("member_no", "member_name", "address_name"), out, ["member_no", "member_name", "address_name"])


def route_staff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    staff = staff_lines(spark, tables_dir).filter(~F.col("reason").isin(records.NULL, records.BLANK))
    return staff.select("file", "offset", "fields", "kind", "ref_no")


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined workers per department, from counts of both sides, so that no hot department is joined row by row."""
    staff = staff_lines(spark, tables_dir, VALUE)
    workers = records.workers(staff).groupBy("dept_no").agg(F.count(F.lit(1)).alias("workers"))
    departments = records.departments(staff).groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("dept_name").alias("names")
    )
    return workers.join(departments, "dept_no").select("dept_no", (F.col("workers") * F.col("lines")).alias("workers"), "names")


def members_per_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = addressing_lines(spark, tables_dir, VALUE)
    per = records.members(lines).groupBy("address_no").agg(F.count(F.lit(1)).alias("members"))
    known = records.addresses(lines).select("address_no").distinct().withColumn("known", F.lit(True))
    return per.join(known, "address_no", "left").select(
        "address_no", "members", F.coalesce("known", F.lit(False)).alias("known")
    )


def members_without_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = addressing_lines(spark, tables_dir)
    return joins.unmatched(records.members(lines), records.addresses(lines), "address_no", "address_no").select(
        "file", "offset", "member_no", "member_name", "address_no"
    )


def workers_without_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    staff = staff_lines(spark, tables_dir)
    return joins.unmatched(records.workers(staff), records.departments(staff), "dept_no", "dept_no").select(
        "file", "offset", "worker_no", "worker_name", "dept_no"
    )


def departments_without_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    staff = staff_lines(spark, tables_dir)
    return joins.unmatched(records.departments(staff), records.workers(staff), "dept_no", "dept_no").select(
        "file", "offset", "dept_no", "dept_name"
    )


def repeated_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department and address numbers carried by two or more lines."""
    d = records.departments(staff_lines(spark, tables_dir, VALUE)).select(
        F.lit("dept").alias("dimension"), F.col("dept_no").alias("number"), F.col("dept_name").alias("name")
    )
    a = records.addresses(addressing_lines(spark, tables_dir, VALUE)).select(
        F.lit("address").alias("dimension"), F.col("address_no").alias("number"), F.col("address_name").alias("name")
    )
    return (
        d.unionByName(a)
        .groupBy("dimension", "number")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("name").alias("names"))
        .filter(F.col("lines") > 1)
    )


def dedup_worker_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct worker line (8+ fields): first occurrence and copies."""
    lines = read_lines(spark, tables_dir, "worker_lines").select("file", "offset", "value")
    wellformed = lines.filter(F.col("value").isNotNull() & (F.size(java_split("value", "\t")) >= 8))
    return dedup.first_occurrences(wellformed, "value", ["file", "offset"]).select("file", "offset", "value", "copies")


# ------------------------------------------------------------------------
# DuckDB SQL stating the same results over the landing tables, used by the
# tests as an independent check of the Spark plans.

_INT = r"'^[+-]?[0-9]+$'"
_SPLIT = (
    r"CASE WHEN regexp_replace(value, '\t+$', '') = '' AND value <> '' THEN []::VARCHAR[] "
    r"ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END"
)
_BLANK = r"regexp_matches(value, '^[\x00-\x20]*$')"


def _num(field: str) -> str:
    return f"CASE WHEN regexp_matches({field}, {_INT}) THEN TRY_CAST({field} AS BIGINT) END"


_STAFF_SQL = rf"""
SELECT file, "offset", value, len(f)::INTEGER AS fields, f[1] AS f0, coalesce(f[2], '') AS f1,
  CASE WHEN len(f) BETWEEN 1 AND 3 THEN {_num('f[1]')} WHEN len(f) >= 8 THEN {_num('f[8]')} END AS ref,
  CASE WHEN len(f) BETWEEN 1 AND 3 THEN 'dept' WHEN len(f) >= 8 THEN 'worker' ELSE 'bad' END AS k0
FROM (SELECT *, {_SPLIT} AS f FROM (SELECT * FROM dept_lines UNION ALL SELECT * FROM worker_lines))
WHERE value IS NOT NULL AND NOT {_BLANK}
"""

ROUTE_STAFF_LINES_SQL = f"""
SELECT file, "offset", fields, CASE WHEN k0 <> 'bad' AND ref IS NULL THEN 'bad' ELSE k0 END AS kind,
       CASE WHEN k0 <> 'bad' THEN ref END AS ref_no
FROM ({_STAFF_SQL})
"""

_DEPTS_SQL = f"""SELECT file, "offset", ref AS dept_no, f1 AS dept_name FROM ({_STAFF_SQL}) WHERE k0 = 'dept' AND ref IS NOT NULL"""
_WORKERS_SQL = f"""SELECT file, "offset", f0 AS worker_no, f1 AS worker_name, ref AS dept_no FROM ({_STAFF_SQL}) WHERE k0 = 'worker' AND ref IS NOT NULL"""

WORKER_DEPARTMENT_JOIN_SQL = f"""
SELECT w.worker_no, w.worker_name, w.dept_no, d.dept_name FROM ({_WORKERS_SQL}) w JOIN ({_DEPTS_SQL}) d USING (dept_no)
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT dept_no, count(*)::BIGINT AS workers, count(DISTINCT dept_name)::BIGINT AS names
FROM ({WORKER_DEPARTMENT_JOIN_SQL}) GROUP BY dept_no
"""

WORKERS_WITHOUT_DEPARTMENT_SQL = f"""
SELECT * FROM ({_WORKERS_SQL}) w WHERE NOT EXISTS (SELECT 1 FROM ({_DEPTS_SQL}) d WHERE d.dept_no = w.dept_no)
"""

DEPARTMENTS_WITHOUT_WORKERS_SQL = f"""
SELECT * FROM ({_DEPTS_SQL}) d WHERE NOT EXISTS (SELECT 1 FROM ({_WORKERS_SQL}) w WHERE d.dept_no = w.dept_no)
"""

_ADDRESSING_SQL = rf"""
SELECT file, "offset", value, len(f) AS n, f[1] AS f0, f[2] AS f1,
  CASE WHEN len(f) = 2 THEN {_num('f[1]')} WHEN len(f) >= 3 THEN {_num('f[3]')} END AS num
FROM (SELECT *, {_SPLIT} AS f FROM (SELECT * FROM address_lines UNION ALL SELECT * FROM member_lines))
WHERE value IS NOT NULL AND NOT {_BLANK}
"""

_ADDRESSES_SQL = f"""SELECT file, "offset", num AS address_no, f1 AS address_name FROM ({_ADDRESSING_SQL}) WHERE n = 2 AND num IS NOT NULL"""
_MEMBERS_SQL = f"""SELECT file, "offset", f0 AS member_no, f1 AS member_name, num AS address_no FROM ({_ADDRESSING_SQL}) WHERE n >= 3 AND num IS NOT NULL"""

MEMBER_ADDRESS_JOIN_SQL = f"""
SELECT m.member_no, m.member_name, a.address_name FROM ({_MEMBERS_SQL}) m LEFT JOIN ({_ADDRESSES_SQL}) a USING (address_no)
"""

MEMBERS_PER_ADDRESS_SQL = f"""
SELECT address_no, count(*)::BIGINT AS members,
       address_no IN (SELECT address_no FROM ({_ADDRESSES_SQL})) AS known
FROM ({_MEMBERS_SQL}) GROUP BY address_no
"""

MEMBERS_WITHOUT_ADDRESS_SQL = f"""
SELECT * FROM ({_MEMBERS_SQL}) m WHERE NOT EXISTS (SELECT 1 FROM ({_ADDRESSES_SQL}) a WHERE a.address_no = m.address_no)
"""

REPEATED_DIMENSION_KEYS_SQL = f"""
SELECT dimension, number, count(*)::BIGINT AS lines, count(DISTINCT name)::BIGINT AS names FROM (
  SELECT 'dept' AS dimension, dept_no AS number, dept_name AS name FROM ({_DEPTS_SQL})
  UNION ALL SELECT 'address', address_no, address_name FROM ({_ADDRESSES_SQL}))
GROUP BY dimension, number HAVING count(*) > 1
"""

DEDUP_WORKER_LINES_SQL = rf"""
SELECT arg_min(file, (file, "offset")) AS file, arg_min("offset", (file, "offset")) AS "offset", value,
       count(*)::BIGINT AS copies
FROM (SELECT *, {_SPLIT} AS f FROM worker_lines) WHERE value IS NOT NULL AND len(f) >= 8 GROUP BY value
"""
