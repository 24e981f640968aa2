"""Reference SQL for the sign-up jobs, written independently of the DataFrame code."""

from __future__ import annotations

SIGNUP_DATE_SHIFTS_SQL = """
SELECT id, dt,
       CAST(dt + INTERVAL 90 DAY AS DATE) AS plus_90_days,
       CAST(dt - INTERVAL 14 MONTH AS DATE) AS minus_1y2m,
       CAST(dt + INTERVAL 6 MONTH AS DATE) AS plus_m_months,
       CAST(date_diff('day', DATE '2018-08-15', dt) AS INTEGER) AS days_from_trial_end
FROM signups WHERE dt IS NOT NULL"""
