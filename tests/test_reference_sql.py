"""Jobs compared with reference SQL written independently and run in DuckDB."""

import os

import pytest

from stratum.plans import (
    birds,
    birds_sql,
    devices,
    documents_sql,
    employees,
    listings,
    members,
    members_sql,
    signups,
    signups_sql,
)
from tests.reference import bag, duck

CASES = {
    "member_changes_net": (members.member_changes_net, members_sql.MEMBER_CHANGES_NET_SQL),
    "member_snapshot_diff": (members.member_snapshot_diff, members_sql.MEMBER_SNAPSHOT_DIFF_SQL),
    "member_changes_pinned": (members.member_changes_pinned, members_sql.MEMBER_CHANGES_PINNED_SQL),
    "member_changes_append_only": (members.member_changes_append_only, members_sql.MEMBER_CHANGES_APPEND_ONLY_SQL),
    "members_prod_apply_inserts": (members.members_prod_apply_inserts, members_sql.MEMBERS_PROD_APPLY_INSERTS_SQL),
    "member_fee_trial_merge": (members.member_fee_trial_merge, members_sql.MEMBER_FEE_TRIAL_MERGE_SQL),
    "member_fee_raise": (members.member_fee_raise, members_sql.MEMBER_FEE_RAISE_SQL),
    "member_delete_where": (members.member_delete_where, members_sql.MEMBER_DELETE_WHERE_SQL),
    "member_constraint_violations": (members.member_constraint_violations, members_sql.MEMBER_CONSTRAINT_VIOLATIONS_SQL),
    "fee_add_one_function": (members.fee_add_one_function, members_sql.FEE_ADD_ONE_FUNCTION_SQL),
    "member_signup_lateral": (members.member_signup_lateral, members_sql.MEMBER_SIGNUP_LATERAL_SQL),
    "signup_date_shifts": (signups.signup_date_shifts, signups_sql.SIGNUP_DATE_SHIFTS_SQL),
    "bird_sightings_view": (birds.bird_sightings_view, birds_sql.BIRD_SIGHTINGS_VIEW_SQL),
    "bird_sightings_changes": (birds.bird_sightings_changes, birds_sql.BIRD_SIGHTINGS_CHANGES_SQL),
    "sighting_snapshot_diff": (birds.sighting_snapshot_diff, birds_sql.SIGHTING_SNAPSHOT_DIFF_SQL),
    "property_listing_rows": (listings.property_listing_rows, documents_sql.PROPERTY_LISTING_ROWS_SQL),
    "property_agent_rows": (listings.property_agent_rows, documents_sql.PROPERTY_AGENT_ROWS_SQL),
    "property_member_flags": (listings.property_member_flags, documents_sql.PROPERTY_MEMBER_FLAGS_SQL),
    "state_forsale_counts": (listings.state_forsale_counts, documents_sql.STATE_FORSALE_COUNTS_SQL),
    "employee_cloud_positions": (employees.employee_cloud_positions, documents_sql.EMPLOYEE_CLOUD_POSITIONS_SQL),
    "employee_skill_db_rows": (employees.employee_skill_db_rows, documents_sql.EMPLOYEE_SKILL_DB_ROWS_SQL),
    "employee_java_beginner_db2": (employees.employee_java_beginner_db2, documents_sql.EMPLOYEE_JAVA_BEGINNER_DB2_SQL),
    "employee_skills_outer": (employees.employee_skills_outer, documents_sql.EMPLOYEE_SKILLS_OUTER_SQL),
    "employees_by_role": (employees.employees_by_role, documents_sql.EMPLOYEES_BY_ROLE_SQL),
    "device_doc_parse_report": (devices.device_doc_parse_report, documents_sql.DEVICE_DOC_PARSE_REPORT_SQL),
}


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, connections, folder, name):
    """Each job at medium scale and on the odd tables (NULLs, repeated rows and keys)."""
    path = os.path.join(data_root, folder)
    if folder not in connections:
        connections[folder] = duck(path)
    job, sql = CASES[name]
    got = bag(tuple(r) for r in job(spark, path).collect())
    want = bag(connections[folder].execute(sql).fetchall())
    skip = _ambiguous_ids(connections[folder], name)
    if skip:
        got = [r for r in got if r[0] not in skip]
        want = [r for r in want if r[0] not in skip]
    assert len(got) == len(want)
    assert got == want


def _ambiguous_ids(con, name):
    """Ids with two records of one version and action but different payloads.

    The jobs let the record stored last win; SQL over a view has no stored order,
    so rows of these ids are left out of the comparison.
    """
    if name.startswith("bird_"):
        table, payload = "bird_log", "common, class"
    elif name.startswith(("member", "fee_")):
        table, payload = "member_log", "name, fee"
    else:
        return set()
    rows = con.execute(
        f"SELECT id FROM {table} GROUP BY id, _version, _action HAVING count(DISTINCT ({payload})) > 1"
    ).fetchall()
    return {r[0] for r in rows}
