"""Reference SQL for the members jobs, written independently of the DataFrame code.

Each constant is a DuckDB query over the raw tables, registered as views under
their names; tests compare the Spark jobs with these queries.
"""

from __future__ import annotations


def state_sql(version: int, table: str = "member_log", payload: str = "name, fee") -> str:
    """Rows present at ``version``: per id the last record, DELETE before INSERT."""
    return f"""
    SELECT id, {payload} FROM (
      SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY _version DESC, CASE WHEN _action = 'INSERT' THEN 1 ELSE 0 END DESC) AS rn
      FROM {table} WHERE _version <= {version}) t
    WHERE rn = 1 AND _action = 'INSERT'"""


def net_sql(start: int, end: int, payload: tuple[str, ...] = ("name", "fee"), table: str = "member_log") -> str:
    """Net change from ``start`` to ``end`` as DELETE / INSERT rows with is_update."""
    cols = ", ".join(payload)
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in payload)
    old_cols = ", ".join(f"o.{c} AS {c}" for c in payload)
    new_cols = ", ".join(f"n.{c} AS {c}" for c in payload)
    return f"""
    WITH o AS ({state_sql(start, table, cols)}),
         n AS ({state_sql(end, table, cols)}),
         j AS (SELECT coalesce(o.id, n.id) AS id, o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new,
                      {", ".join(f"o.{c} AS o_{c}, n.{c} AS n_{c}" for c in payload)},
                      ({differs}) AS differs
               FROM o FULL OUTER JOIN n ON o.id = n.id)
    SELECT id, {", ".join(f"o_{c} AS {c}" for c in payload)}, 'DELETE' AS action, in_new AS is_update
    FROM j WHERE in_old AND (NOT in_new OR differs)
    UNION ALL
    SELECT id, {", ".join(f"n_{c} AS {c}" for c in payload)}, 'INSERT' AS action, in_old AS is_update
    FROM j WHERE in_new AND (NOT in_old OR differs)"""


MEMBER_CHANGES_NET_SQL = net_sql(30, 60)
MEMBER_SNAPSHOT_DIFF_SQL = net_sql(30, 60)
MEMBER_CHANGES_PINNED_SQL = net_sql(40, 50)

MEMBER_CHANGES_APPEND_ONLY_SQL = """
SELECT DISTINCT i.id, i.name, i.fee, i._version
FROM member_log i
WHERE i._action = 'INSERT' AND i._version > 0 AND i._version <= 60
  AND NOT EXISTS (SELECT 1 FROM member_log d
                  WHERE d._action = 'DELETE' AND d.id = i.id AND d._version = i._version)"""

MEMBERS_PROD_APPLY_INSERTS_SQL = f"""
SELECT id, name, fee FROM ({net_sql(0, 30)}) r1 WHERE action = 'INSERT'
UNION ALL
SELECT id, name, fee FROM ({net_sql(30, 60)}) r2 WHERE action = 'INSERT'"""

MEMBER_FEE_TRIAL_MERGE_SQL = f"""
WITH m AS ({state_sql(60)})
SELECT m.id, m.name,
       CASE WHEN EXISTS (SELECT 1 FROM signups s
                         WHERE s.id = m.id AND date_diff('day', DATE '2018-08-15', s.dt) < -30)
            THEN 90 ELSE m.fee END AS fee
FROM m"""

MEMBER_FEE_RAISE_SQL = f"""
SELECT id, name, CASE WHEN fee > 0 THEN fee + 15 ELSE fee END AS fee
FROM ({MEMBER_FEE_TRIAL_MERGE_SQL}) t"""

MEMBER_DELETE_WHERE_SQL = f"""
SELECT id, name, fee FROM ({state_sql(60)}) m WHERE NOT coalesce(fee > 500, false)"""

MEMBER_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH m AS ({state_sql(60)})
SELECT id, 'id_null' AS rule FROM m WHERE id IS NULL
UNION ALL SELECT id, 'id_digits' FROM m WHERE abs(id) > 99999999
UNION ALL SELECT id, 'name_length' FROM m WHERE length(name) > 255
UNION ALL SELECT id, 'fee_digits' FROM m WHERE abs(fee) > 999"""

FEE_ADD_ONE_FUNCTION_SQL = f"SELECT id, fee + 1 AS fee_plus_one FROM ({state_sql(60)}) m"

MEMBER_SIGNUP_LATERAL_SQL = f"""
SELECT m.id, m.name, m.fee, s.dt FROM ({state_sql(60)}) m JOIN signups s ON s.id = m.id"""
