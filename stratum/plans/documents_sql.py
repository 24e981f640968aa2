"""Reference SQL for the document jobs, written independently of the DataFrame code.

DuckDB queries over the raw tables. JSON-valued columns are compared after
parsing, so key order and number notation do not matter.
"""

from __future__ import annotations


def _elements(table: str, key_cols: str, doc: str, path: str, alias: str) -> str:
    """Rows of ``table`` joined to the elements of the JSON array at ``path`` of ``doc``."""
    return f"""
    SELECT {key_cols}, CAST(i AS INTEGER) AS {alias}_idx, json_extract({doc}, '{path}[' || i || ']') AS {alias}
    FROM (SELECT *, CASE WHEN json_valid({doc}) AND json_type({doc}, '{path}') = 'ARRAY'
                         THEN json_array_length({doc}, '{path}') ELSE 0 END AS n_{alias}
          FROM {table}) src, range(CAST(n_{alias} AS BIGINT)) r(i)"""


def _whole(doc: str, path: str) -> str:
    return f"CAST(round(TRY_CAST(json_extract_string({doc}, '{path}') AS DECIMAL(38,6))) AS BIGINT)"


def _bool(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' THEN json_extract_string({doc}, '{path}') = 'true' END"


PROPERTY_LISTING_ROWS_SQL = f"""
SELECT property_id, state_id, l_idx AS idx,
       {_whole('l', '$.listingId')} AS listing_id,
       {_whole('l', '$.price')} AS price,
       strptime(json_extract_string(l, '$.listDate'), '%Y-%m-%dT%H:%M:%SZ') AS list_date,
       {_bool('l', '$.isForSale')} AS is_for_sale,
       {_bool('l', '$.isForRent')} AS is_for_rent
FROM ({_elements('property_detail', 'property_id, state_id', 'primary_listings', '$', 'l')}) x"""

PROPERTY_AGENT_ROWS_SQL = f"""
WITH g AS ({_elements('property_detail', 'property_id', 'agents', '$', 'g')}),
a AS ({_elements('g', 'property_id, g_idx, g', 'g', '$.agents', 'a')})
SELECT property_id, g_idx AS group_idx, json_extract_string(g, '$.type') AS group_type,
       a_idx AS agent_idx, {_whole('a', '$.agentId')} AS agent_id,
       {_bool('a', '$.isMember')} AS is_member, {_whole('a', '$.role')} AS role
FROM a"""

PROPERTY_MEMBER_FLAGS_SQL = f"""
SELECT property_id, bool_or(coalesce(is_member, false) AND coalesce(role IN (1, 3), false)) AS is_member_listing
FROM ({PROPERTY_AGENT_ROWS_SQL}) t GROUP BY property_id"""

STATE_FORSALE_COUNTS_SQL = f"""
SELECT state_id, count(*) AS listings, count(DISTINCT property_id) AS properties
FROM ({_elements('property_detail', 'property_id, state_id', 'primary_listings', '$', 'l')}) x
WHERE json_type(l, '$.isForSale') = 'BOOLEAN' AND json_extract_string(l, '$.isForSale') = 'true'
  AND json_extract(l, '$.isForRent') IS NULL
GROUP BY state_id"""

_EMP = """(SELECT doc_id, json AS j,
        CAST(round(TRY_CAST(json_extract_string(json, '$.id') AS DECIMAL(38,6))) AS BIGINT) AS id,
        json_extract_string(json, '$.full_name') AS name,
        json_extract_string(json, '$.designation') AS designation,
        CAST(round(TRY_CAST(json_extract_string(json, '$.salary') AS DECIMAL(38,6))) AS BIGINT) AS salary
      FROM employee_docs WHERE json_valid(json))"""


def _dmy(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches({text}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') "
        f"THEN TRY_CAST(try_strptime({text}, '%d-%m-%Y') AS DATE) END"
    )


EMPLOYEE_CLOUD_POSITIONS_SQL = f"""
SELECT id, c_idx AS idx, json_extract_string(c, '$') AS cloud
FROM ({_elements(_EMP, 'id', 'j', '$.cloud_experience', 'c')}) x"""

EMPLOYEE_SKILL_DB_ROWS_SQL = f"""
WITH p AS ({_elements(_EMP, 'id, name, designation, salary, j', 'j', '$.programming_skills', 'p')}),
d AS ({_elements('p', 'id, name, designation, salary, p_idx, p', 'j', '$.database_proficiency', 'd')})
SELECT id, name, designation, salary, p_idx AS prog_idx, d_idx AS db_idx, CAST(p AS VARCHAR) AS prog_value,
       json_extract_string(d, '$.technology') AS technology
FROM d"""

EMPLOYEE_JAVA_BEGINNER_DB2_SQL = f"""
WITH p AS ({_elements(_EMP, 'id, name, designation, salary, j', 'j', '$.programming_skills', 'p')}),
d AS ({_elements('p', 'id, name, designation, salary, j, p_idx, p', 'j', '$.database_proficiency', 'd')})
SELECT id, name, {_dmy("json_extract_string(j, '$.joining_date')")} AS join_date,
       {_dmy("json_extract_string(j, '$.dob')")} AS date_of_birth,
       json_extract_string(j, '$.department') AS department, designation, salary,
       json_extract_string(j, '$.city_of_birth') AS city_of_birth,
       json_extract_string(j, '$.country_of_birth') AS country_of_birth,
       json_extract_string(p, '$.language') AS lang, json_extract_string(p, '$.proficiency') AS proficiency,
       json_extract_string(d, '$.technology') AS technology, p_idx AS prog_idx, d_idx AS db_idx
FROM d
WHERE json_extract_string(p, '$.language') = 'Java' AND json_extract_string(p, '$.proficiency') = 'Beginner'
  AND json_extract_string(d, '$.technology') = 'DB2'"""

EMPLOYEE_SKILLS_OUTER_SQL = f"""
WITH e AS {_EMP},
p AS ({_elements('e', 'id, name', 'j', '$.programming_skills', 'p')})
SELECT id, name, p_idx AS idx, json_extract_string(p, '$.language') AS lang,
       json_extract_string(p, '$.proficiency') AS proficiency FROM p
UNION ALL
SELECT id, name, NULL, NULL, NULL FROM e
WHERE NOT (json_type(j, '$.programming_skills') = 'ARRAY' AND json_array_length(j, '$.programming_skills') > 0)
   OR json_type(j, '$.programming_skills') IS NULL"""

EMPLOYEES_BY_ROLE_SQL = f"SELECT id, name, designation AS role FROM {_EMP} e WHERE designation = 'Engineer'"

DEVICE_DOC_PARSE_REPORT_SQL = """
SELECT doc_id, batch_id,
       CASE WHEN json_valid(src) THEN 'ok'
            WHEN json_valid(regexp_replace(src, '([:\\[,]\\s*)0+([0-9])', '\\1\\2', 'g')) THEN 'lenient'
            ELSE 'bad' END AS status,
       CASE WHEN json_valid(regexp_replace(src, '([:\\[,]\\s*)0+([0-9])', '\\1\\2', 'g'))
             AND json_type(regexp_replace(src, '([:\\[,]\\s*)0+([0-9])', '\\1\\2', 'g'), '$.events') = 'ARRAY'
            THEN CAST(json_array_length(regexp_replace(src, '([:\\[,]\\s*)0+([0-9])', '\\1\\2', 'g'), '$.events') AS INTEGER)
       END AS event_count
FROM device_docs"""
