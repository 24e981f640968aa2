"""Employee documents: positional reads, flattens of skills, clouds and certifications,
and a table procedure that filters employees by role.

Each row of the source holds one JSON document. It is parsed once into a variant;
every job then reads paths or expands collections with built-in generators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.functions.temporal import dmy_date
from stratum.operators.flatten import explode_array, flatten
from stratum.session import read_table

# Default role of the employees-by-role procedure.
DEFAULT_ROLE = "Engineer"

# Name under which the employees relation is registered for the table procedure.
EMPLOYEES_VIEW = "employees"


def parsed(docs: DataFrame) -> DataFrame:
    """The documents parsed, with the top-level fields every job uses."""
    v = J.parse(F.col("json"))
    return docs.select(F.col("doc_id"), v.alias("v")).select(
        "doc_id",
        "v",
        J.whole("v", "$.id").alias("id"),
        J.text("v", "$.full_name").alias("name"),
        J.text("v", "$.designation").alias("designation"),
        J.whole("v", "$.salary").alias("salary"),
    )


def _docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parsed(read_table(spark, sf_dir, "employee_docs"))


def subscript_report(emp: DataFrame) -> DataFrame:
    """One wide row per document, reading array elements by position."""
    v = F.col("v")

    def elem(arr: str, i: int, prefix: str, first: str) -> list[Column]:
        b = f"$.{arr}[{i}]"
        return [
            J.text(v, f"{b}.{first}").alias(f"{prefix}{i}_{first}"),
            J.text(v, f"{b}.proficiency").alias(f"{prefix}{i}_proficiency"),
            J.text(v, f"{b}.experience.version").alias(f"{prefix}{i}_version"),
            J.whole(v, f"{b}.experience.years").alias(f"{prefix}{i}_years"),
        ]

    return emp.select(
        "id",
        "name",
        dmy_date(J.text(v, "$.joining_date")).alias("join_date"),
        dmy_date(J.text(v, "$.dob")).alias("date_of_birth"),
        J.text(v, "$.department").alias("department"),
        "designation",
        "salary",
        J.text(v, "$.city_of_birth").alias("city_of_birth"),
        J.text(v, "$.country_of_birth").alias("country_of_birth"),
        J.size_of(v, "$.programming_skills").alias("prg_exp_cnt"),
        *elem("programming_skills", 0, "prog", "language"),
        *elem("programming_skills", 1, "prog", "language"),
        J.size_of(v, "$.database_proficiency").alias("db_exp_cnt"),
        *elem("database_proficiency", 0, "db", "technology"),
        *elem("database_proficiency", 1, "db", "technology"),
        J.size_of(v, "$.cloud_experience").alias("cloud_exp_cnt"),
        J.text(v, "$.cloud_experience[0]").alias("cloud0"),
        J.text(v, "$.cloud_experience[1]").alias("cloud1"),
        J.json_text(J.get(v, "$.certifications.cloud")).alias("cert_cloud"),
    )


def employee_subscript_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fields, the first two skills, databases and clouds, and collection sizes."""
    return subscript_report(_docs(spark, sf_dir))


def skills_outer(emp: DataFrame) -> DataFrame:
    """Each programming skill; employees without skills keep one row of NULLs."""
    base = emp.select("id", "name", J.array_of("v", "$.programming_skills").alias("skills"))
    rows = explode_array(base, F.col("skills"), outer=True, pos="idx", value="s")
    return rows.select(
        "id",
        "name",
        F.col("idx").cast("int").alias("idx"),
        J.text("s", "$.language").alias("lang"),
        J.text("s", "$.proficiency").alias("proficiency"),
    ).orderBy("id", F.col("idx").asc_nulls_first())


def employee_skills_outer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages and proficiency per employee, keeping those without skills."""
    return skills_outer(_docs(spark, sf_dir))


# Every cross below first extracts the header fields and the arrays it expands, so
# the rows a generator emits carry those, not the whole document.


def skill_db_rows(emp: DataFrame) -> DataFrame:
    """Every programming skill crossed with every database skill of one document."""
    base = emp.select(
        "id", "name", "designation", "salary",
        J.array_of("v", "$.programming_skills").alias("skills"),
        J.array_of("v", "$.database_proficiency").alias("dbs"),
    )
    rows = explode_array(base, F.col("skills"), pos="prog_idx", value="p")
    rows = explode_array(rows.drop("skills"), F.col("dbs"), pos="db_idx", value="d")
    return rows.select(
        "id",
        "name",
        "designation",
        "salary",
        F.col("prog_idx").cast("int").alias("prog_idx"),
        F.col("db_idx").cast("int").alias("db_idx"),
        J.json_text("p").alias("prog_value"),
        J.text("d", "$.technology").alias("technology"),
    )


def employee_skill_db_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Skills by database skills, one row per pair."""
    return skill_db_rows(_docs(spark, sf_dir))


def skill_cloud_cert_rows(emp: DataFrame) -> DataFrame:
    """Skills by clouds (both inner) by certification members (outer)."""
    base = emp.select(
        "id", "name", dmy_date(J.text("v", "$.dob")).alias("dob"), "designation", "salary",
        J.array_of("v", "$.programming_skills").alias("skills"),
        J.array_of("v", "$.cloud_experience").alias("clouds"),
        J.get("v", "$.certifications").alias("certs"),
    )
    rows = explode_array(base, F.col("skills"), pos="prog_idx", value="p")
    rows = explode_array(rows.drop("skills"), F.col("clouds"), pos="cloud_idx", value="c")
    rows = flatten(rows.drop("clouds"), "certs", mode="object", outer=True, alias="cert")
    return rows.select(
        "id",
        "name",
        "dob",
        "designation",
        "salary",
        F.col("prog_idx").cast("int").alias("prog_idx"),
        J.json_text("p").alias("prog_value"),
        F.col("cloud_idx").cast("int").alias("cloud_idx"),
        J.text("c").alias("cloud_value"),
        F.col("cert.key").alias("cert_key"),
        J.json_text(F.col("cert.value")).alias("cert_value"),
    )


def employee_skill_cloud_cert_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Skills by clouds by certifications, certifications kept outer."""
    return skill_cloud_cert_rows(_docs(spark, sf_dir))


def java_beginner_db2(emp: DataFrame) -> DataFrame:
    """Pairs of a Beginner Java skill and a DB2 database skill of one employee.

    Each condition is applied right after the generator that produces it, so the
    second expansion only runs for documents that have a matching skill.
    """
    v = F.col("v")
    base = emp.select(
        "id",
        "name",
        dmy_date(J.text(v, "$.joining_date")).alias("join_date"),
        dmy_date(J.text(v, "$.dob")).alias("date_of_birth"),
        J.text(v, "$.department").alias("department"),
        "designation",
        "salary",
        J.text(v, "$.city_of_birth").alias("city_of_birth"),
        J.text(v, "$.country_of_birth").alias("country_of_birth"),
        J.array_of(v, "$.programming_skills").alias("skills"),
        J.array_of(v, "$.database_proficiency").alias("dbs"),
    )
    rows = explode_array(base, F.col("skills"), pos="prog_idx", value="p").drop("skills")
    rows = rows.where(
        (J.text("p", "$.language") == "Java") & (J.text("p", "$.proficiency") == "Beginner")
    )
    rows = explode_array(rows, F.col("dbs"), pos="db_idx", value="d").drop("dbs")
    rows = rows.where(J.text("d", "$.technology") == "DB2")
    return rows.select(
        "id",
        "name",
        "join_date",
        "date_of_birth",
        "department",
        "designation",
        "salary",
        "city_of_birth",
        "country_of_birth",
        J.text("p", "$.language").alias("lang"),
        J.text("p", "$.proficiency").alias("proficiency"),
        J.text("d", "$.technology").alias("technology"),
        F.col("prog_idx").cast("int").alias("prog_idx"),
        F.col("db_idx").cast("int").alias("db_idx"),
    )


def employee_java_beginner_db2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employees with a Beginner Java skill and DB2 experience, per matching pair."""
    return java_beginner_db2(_docs(spark, sf_dir))


def cert_path_entries(emp: DataFrame) -> DataFrame:
    """Members of ``certifications.java``, reached with a path below the input."""
    certs = emp.select("id", J.get("v", "$.certifications").alias("certs"))
    rows = flatten(certs, "certs", path="java", mode="object", alias="f")
    return rows.select(
        "id",
        F.col("f.key").alias("key"),
        F.col("f.path").alias("path"),
        F.col("f.index").alias("idx"),
        J.json_text(F.col("f.value")).alias("value"),
    )


def employee_cert_path_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per member of each employee's ``certifications.java`` object."""
    return cert_path_entries(_docs(spark, sf_dir))


def cert_java_recursive(emp: DataFrame) -> DataFrame:
    """Every member at every depth below ``certifications.java``, objects only."""
    certs = emp.select("id", J.get("v", "$.certifications").alias("certs"))
    rows = flatten(certs, "certs", path="java", recursive=True, mode="object", alias="f")
    return rows.select(
        "id",
        F.col("f.key").alias("key"),
        F.col("f.path").alias("path"),
        J.json_text(F.col("f.value")).alias("value"),
    )


def employee_cert_java_recursive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursive, object-only flatten of ``certifications.java``."""
    return cert_java_recursive(_docs(spark, sf_dir))


def years_pluck(emp: DataFrame) -> DataFrame:
    """All ``experience.years`` of the skills as one array, plus skill 1 by subscript."""
    v = F.col("v")
    years = F.transform(
        J.array_of(v, "$.programming_skills"), lambda s: J.whole(s, "$.experience.years")
    )
    return emp.select(
        "id",
        "name",
        J.text(v, "$.programming_skills[1].language").alias("skill1_language"),
        J.text(v, "$.programming_skills[1].proficiency").alias("skill1_proficiency"),
        J.text(v, "$.programming_skills[1].experience.version").alias("skill1_version"),
        years.alias("years"),
    )


def employee_years_pluck(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Years of experience of every skill, collected into one array."""
    return years_pluck(_docs(spark, sf_dir))


def certification_entries(emp: DataFrame) -> DataFrame:
    """One row per top-level member of the certifications object."""
    certs = emp.select("id", J.get("v", "$.certifications").alias("certs"))
    rows = flatten(certs, "certs", mode="object", alias="f")
    return rows.select(
        "id",
        F.col("f.key").alias("key"),
        F.col("f.index").alias("idx"),
        J.json_text(F.col("f.value")).alias("value"),
    )


def employee_certification_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each employee's certifications, one row per key and value."""
    return certification_entries(_docs(spark, sf_dir))


def cloud_positions(emp: DataFrame) -> DataFrame:
    """Each cloud platform with its position in the array."""
    base = emp.select("id", J.array_of("v", "$.cloud_experience").alias("clouds"))
    rows = explode_array(base, F.col("clouds"), pos="idx", value="c")
    return rows.select("id", F.col("idx").cast("int").alias("idx"), J.text("c").alias("cloud"))


def employee_cloud_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cloud platforms per employee with their positions."""
    return cloud_positions(_docs(spark, sf_dir))


def employees_relation(emp: DataFrame) -> DataFrame:
    """The employees relation: id, name and role (the designation)."""
    return emp.select("id", "name", F.col("designation").alias("role"))


# The table procedure as one statement: the table and the role are parameters, so
# the table is chosen when the statement runs. SQL callers run it with
# EXECUTE IMMEDIATE <statement> USING '<table>', '<role>'.
ROWS_WITH_ROLE_STATEMENT = (
    "SELECT CAST(id AS BIGINT) AS id, CAST(name AS STRING) AS name, CAST(role AS STRING) AS role "
    "FROM IDENTIFIER(?) WHERE role = ?"
)


def rows_with_role(spark: SparkSession, table: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Table procedure: rows of the table named ``table`` whose role is ``role``.

    The table is resolved by name when called; the comparison is exact, and a NULL
    role never matches. The result always has the schema id, name, role.
    """
    return spark.sql(ROWS_WITH_ROLE_STATEMENT, args=[table, role])


def rows_with_role_from_sql(spark: SparkSession, table: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """The same procedure called from SQL text, with the table chosen at call time."""
    statement = ROWS_WITH_ROLE_STATEMENT.replace("'", "''")
    return spark.sql(f"EXECUTE IMMEDIATE '{statement}' USING :table, :role", args={"table": table, "role": role})


def register_rows_with_role(
    spark: SparkSession, table: str = EMPLOYEES_VIEW, function_name: str = "rows_with_role"
) -> None:
    """Register ``function_name(role)``, a SQL table function over ``table``.

    A SQL table function cannot take a table name as an argument, so this one is
    bound to a table when registered; ``ROWS_WITH_ROLE_STATEMENT`` run with
    EXECUTE IMMEDIATE takes the table at call time. ``SELECT * FROM rows_with_role('Engineer')`` returns the same rows as
    ``rows_with_role(spark, table, "Engineer")``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(wanted STRING) "
        "RETURNS TABLE (id BIGINT, name STRING, role STRING) "
        f"RETURN SELECT CAST(id AS BIGINT), CAST(name AS STRING), CAST(role AS STRING) "
        f"FROM {table} WHERE role = wanted"
    )


def employees_by_role(spark: SparkSession, sf_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Register the employees relation by name and call the procedure on it."""
    employees_relation(_docs(spark, sf_dir)).createOrReplaceTempView(EMPLOYEES_VIEW)
    register_rows_with_role(spark, EMPLOYEES_VIEW)
    return rows_with_role(spark, EMPLOYEES_VIEW, role)
