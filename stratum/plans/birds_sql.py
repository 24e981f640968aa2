"""Reference SQL for the bird sightings jobs, written independently of the DataFrame code."""

from __future__ import annotations

from stratum.plans.members_sql import state_sql


def _sightings_sql(version: int) -> str:
    return f"""
    SELECT d, loc, b_id, c, sum(CASE WHEN _action = 'INSERT' THEN 1 ELSE -1 END) AS copies
    FROM sighting_log WHERE _version <= {version}
    GROUP BY d, loc, b_id, c HAVING sum(CASE WHEN _action = 'INSERT' THEN 1 ELSE -1 END) > 0"""


def _view_counts_sql(version: int) -> str:
    return f"""
    SELECT b.id, b.common AS common_name, b.class AS classification, s.d AS date, s.loc AS location,
           s.c AS count, s.copies
    FROM ({state_sql(version, 'bird_log', 'common, class')}) b
    JOIN ({_sightings_sql(version)}) s ON b.id = s.b_id"""


BIRD_SIGHTINGS_VIEW_SQL = f"""
SELECT id, common_name, classification, date, location, count
FROM ({_view_counts_sql(60)}) v, range(CAST(v.copies AS BIGINT)) r"""

BIRD_SIGHTINGS_CHANGES_SQL = f"""
WITH a AS ({_view_counts_sql(30)}), b AS ({_view_counts_sql(60)}),
j AS (
  SELECT coalesce(a.id, b.id) AS id, coalesce(a.common_name, b.common_name) AS common_name,
         coalesce(a.classification, b.classification) AS classification,
         coalesce(a.date, b.date) AS date, coalesce(a.location, b.location) AS location,
         CASE WHEN a.id IS NOT NULL THEN a.count ELSE b.count END AS count,
         coalesce(b.copies, 0) - coalesce(a.copies, 0) AS diff
  FROM a FULL OUTER JOIN b
    ON a.id = b.id AND a.common_name = b.common_name AND a.classification = b.classification
   AND a.date IS NOT DISTINCT FROM b.date AND a.location IS NOT DISTINCT FROM b.location
   AND a.count IS NOT DISTINCT FROM b.count)
SELECT id, common_name, classification, date, location, count,
       CASE WHEN diff > 0 THEN 'INSERT' ELSE 'DELETE' END AS action, abs(diff) AS copies
FROM j WHERE diff <> 0"""


SIGHTING_SNAPSHOT_DIFF_SQL = f"""
SELECT s.d, s.loc, s.b_id, s.c, CASE WHEN coalesce(n.copies, 0) > coalesce(o.copies, 0) THEN 'INSERT' ELSE 'DELETE' END AS action,
       CAST(abs(coalesce(n.copies, 0) - coalesce(o.copies, 0)) AS BIGINT) AS copies
FROM (SELECT DISTINCT d, loc, b_id, c FROM sighting_log) s
LEFT JOIN ({_sightings_sql(30)}) o ON (s.d, s.loc, s.b_id, coalesce(s.c, -1)) = (o.d, o.loc, o.b_id, coalesce(o.c, -1))
LEFT JOIN ({_sightings_sql(60)}) n ON (s.d, s.loc, s.b_id, coalesce(s.c, -1)) = (n.d, n.loc, n.b_id, coalesce(n.c, -1))
WHERE coalesce(n.copies, 0) <> coalesce(o.copies, 0)"""
