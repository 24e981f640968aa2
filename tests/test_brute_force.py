"""Jobs compared with straightforward Python over the medium tables, for results that
SQL cannot state easily: timestamps with offsets, positional reads, recursive paths."""

import datetime
import json
import re
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

from stratum.plans import devices, documents, employees
from stratum.session import read_table

import os

import pytest

LA, NY = ZoneInfo("America/Los_Angeles"), ZoneInfo("America/New_York")


@pytest.fixture(params=["sf0.01", "odd"])
def medium(request, data_root):
    """The medium tables and the odd ones (NULLs, repeated rows and keys)."""
    return os.path.join(data_root, request.param)
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$")


def _parse_ts(text):
    m = TS.match(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    frac9 = (frac or "").ljust(9, "0")
    try:
        wall = datetime.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(frac9[:6]))
    except ValueError:
        return None
    if off is None:
        aware = wall.replace(tzinfo=LA)
    else:
        sign = -1 if off.startswith("-") else 1
        minutes = 0 if off == "Z" else sign * (int(off[1:3]) * 60 + int(off[4:6]))
        aware = wall.replace(tzinfo=datetime.timezone(datetime.timedelta(minutes=minutes)))
    return wall, aware, frac9


def _x1(raw):
    try:
        v = json.loads(raw).get("x1")
    except ValueError:
        return None
    return v if isinstance(v, str) else None


def _whole(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return int(Decimal(str(v).strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except ArithmeticError:
        return None


def _get(doc, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(doc, list) or p >= len(doc):
                return None
        elif not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    return doc


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _dmy(t):
    if not isinstance(t, str) or not re.fullmatch(r"\d{1,2}-\d{1,2}-\d{4}", t):
        return None
    d, m, y = map(int, t.split("-"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def test_subscript_report_matches_python(spark, medium):
    docs = read_table(spark, medium, "employee_docs")
    got = {r.id: r for r in employees.subscript_report(employees.parsed(docs)).collect()}
    for row in docs.collect():
        j = json.loads(row.json)
        r = got[_whole(j.get("id"))]
        assert r.name == j.get("full_name")
        assert r.salary == _whole(j.get("salary"))
        assert r.join_date == _dmy(j.get("joining_date")) and r.date_of_birth == _dmy(j.get("dob"))
        for arr, cnt in (("programming_skills", r.prg_exp_cnt), ("database_proficiency", r.db_exp_cnt), ("cloud_experience", r.cloud_exp_cnt)):
            a = j.get(arr)
            assert cnt == (len(a) if isinstance(a, list) else None)
        for i in (0, 1):
            assert getattr(r, f"prog{i}_language") == _text(_get(j, "programming_skills", i, "language"))
            assert getattr(r, f"prog{i}_years") == _whole(_get(j, "programming_skills", i, "experience", "years"))
            assert getattr(r, f"db{i}_technology") == _text(_get(j, "database_proficiency", i, "technology"))
            assert getattr(r, f"db{i}_version") == _text(_get(j, "database_proficiency", i, "experience", "version"))
            assert getattr(r, f"cloud{i}") == _text(_get(j, "cloud_experience", i))
        cc = _get(j, "certifications", "cloud")
        assert (json.loads(r.cert_cloud) if r.cert_cloud else None) == cc


def test_years_pluck_matches_python(spark, medium):
    docs = read_table(spark, medium, "employee_docs")
    got = {r.id: r for r in employees.years_pluck(employees.parsed(docs)).collect()}
    for row in docs.collect():
        j = json.loads(row.json)
        r = got[_whole(j.get("id"))]
        skills = j.get("programming_skills")
        want = [_whole(_get(s, "experience", "years")) for s in skills] if isinstance(skills, list) else None
        assert r.years == want


def _paths(v, base=""):
    if isinstance(v, dict):
        for k, x in v.items():
            p = (f"{base}.{k}" if base else k) if re.fullmatch(r"[A-Za-z0-9_]+", k) else f"{base}['{k}']"
            yield p, k, None, x
            yield from _paths(x, p)
    elif isinstance(v, list):
        for i, x in enumerate(v):
            p = f"{base}[{i}]"
            yield p, None, i, x
            yield from _paths(x, p)


def _lenient(s):
    try:
        return json.loads(re.sub(r"(?<=[:\[,])(\s*)0+(?=[0-9])", r"\1", s or ""))
    except ValueError:
        return None


def test_document_paths_match_python(spark, medium):
    docs = read_table(spark, medium, "device_docs")
    got = sorted((r.doc_id, r.path, r.key, r.idx, json.loads(r.value)) for r in devices.doc_paths(docs).collect())
    want = []
    for row in docs.collect():
        v = _lenient(row.src)
        if v is not None:
            want += [(row.doc_id, p, k, i, x) for p, k, i, x in _paths(v)]
    assert [g[:4] for g in got] == sorted(w[:4] for w in want)
    assert all(a[4] == b[4] for a, b in zip(got, sorted(want, key=lambda t: t[:4])))


def test_customer_split_keeps_every_event(spark, medium):
    docs = read_table(spark, medium, "customer_docs")
    got = sorted((r.id, r.event_id, json.loads(r.event)["EventID"]) for r in documents.split_events(docs).collect())
    want = []
    for row in docs.collect():
        d = json.loads(row.doc)
        for e in (d.get("CustomerDetails") or {}).get("Events") or []:
            want.append((str(d["ID"]), e["EventID"], e["EventID"]))
    assert got == sorted(want)


def _employee_docs(spark, medium):
    docs = read_table(spark, medium, "employee_docs")
    return docs, [json.loads(r.json) for r in docs.collect()]


def _canon(v):
    return None if v is None else json.dumps(v, sort_keys=True)


def test_skill_cloud_cert_cross_matches_python(spark, medium):
    docs, parsed = _employee_docs(spark, medium)
    got = sorted(
        (r.id, r.prog_idx, r.cloud_idx, r.cert_key, _canon(json.loads(r.cert_value)) if r.cert_value else None, r.cloud_value)
        for r in employees.skill_cloud_cert_rows(employees.parsed(docs)).collect()
    )
    want = []
    for j in parsed:
        skills, clouds, certs = j.get("programming_skills"), j.get("cloud_experience"), j.get("certifications")
        if not isinstance(skills, list) or not isinstance(clouds, list):
            continue
        members = list(certs.items()) if isinstance(certs, dict) and certs else [(None, None)]
        for pi, _ in enumerate(skills):
            for ci, c in enumerate(clouds):
                for k, v in members:
                    want.append((_whole(j.get("id")), pi, ci, k, _canon(v) if k is not None else None, _text(c)))
    assert got == sorted(want)


def _java_members(j):
    java = _get(j, "certifications", "java")
    return java if isinstance(java, dict) else None


def test_certification_path_entries_match_python(spark, medium):
    docs, parsed = _employee_docs(spark, medium)
    got = sorted((r.id, r.key, r.path, _canon(json.loads(r.value))) for r in employees.cert_path_entries(employees.parsed(docs)).collect())
    want = []
    for j in parsed:
        java = _java_members(j)
        for p, k, _, x in _paths(java, "java") if java is not None else []:
            if p.count(".") + p.count("[") == 1:
                want.append((_whole(j.get("id")), k, p, _canon(x)))
    assert got == sorted(want)


def _object_paths(v, base):
    for k, x in v.items():
        p = f"{base}.{k}" if re.fullmatch(r"[A-Za-z0-9_]+", k) else f"{base}['{k}']"
        yield p, k, x
        if isinstance(x, dict):
            yield from _object_paths(x, p)


def test_recursive_object_flatten_matches_python(spark, medium):
    docs, parsed = _employee_docs(spark, medium)
    got = sorted((r.id, r.key, r.path, _canon(json.loads(r.value))) for r in employees.cert_java_recursive(employees.parsed(docs)).collect())
    want = []
    for j in parsed:
        java = _java_members(j)
        if java is not None:
            want += [(_whole(j.get("id")), k, p, _canon(x)) for p, k, x in _object_paths(java, "java")]
    assert got == sorted(want)


def test_distinct_documents_match_python(spark, medium):
    import collections

    docs = read_table(spark, medium, "device_docs")
    got = sorted(map(tuple, devices.distinct_documents(docs).collect()))
    groups = collections.defaultdict(list)
    for r in docs.collect():
        v = _lenient(r.src)
        if v is not None:
            groups[json.dumps(v, sort_keys=True)].append(r)
    want = sorted((min(x.doc_id for x in rs), len(rs), len({x.batch_id for x in rs})) for rs in groups.values())
    assert got == want


def _written_number(src, field):
    m = re.search(r'"' + field + r'"\s*:\s*(-?[0-9.]+|"[^"]*")', src)
    if not m:
        return None
    t = m.group(1)
    return t[1:-1] if t.startswith('"') else t


def test_events_table_matches_python(spark, medium):
    docs = read_table(spark, medium, "device_docs")
    got = sorted(map(tuple, devices.events(docs).collect()), key=str)
    want = []
    for row in docs.collect():
        v = _lenient(row.src)
        if not isinstance(v, dict) or not isinstance(v.get("events"), list):
            continue
        dt = v.get("device_type")
        ver = v.get("version")
        ver_text = ver if isinstance(ver, str) or ver is None else _written_number(row.src, "version")
        for i, e in enumerate(v["events"]):
            e = e if isinstance(e, dict) else {}
            r = e.get("v") if isinstance(e.get("v"), dict) else {}
            want.append((row.doc_id, i, _text(dt), ver_text, _whole(e.get("f")), _text(e.get("rv")), _whole(e.get("t")),
                         *[_whole(r.get(k)) for k in devices.READINGS], _whole(e.get("vd")), _whole(e.get("z"))))
    assert got == sorted(want, key=str)


def test_key_violations_match_python(spark, medium):
    import collections

    docs = read_table(spark, medium, "device_docs")
    events = devices.events(docs).select("device_type", "rv").collect()
    counts = collections.Counter((r.device_type, r.rv) for r in events)
    want = sorted(
        ((k[0], k[1], "null_key" if None in k else "duplicate", n) for k, n in counts.items() if None in k or n > 1),
        key=str,
    )
    got = sorted(map(tuple, devices.key_violations(devices.events(docs), devices.EVENT_KEY).collect()), key=str)
    assert got == want


def test_certification_entries_match_python(spark, medium):
    docs, parsed = _employee_docs(spark, medium)
    got = sorted((r.id, r.key, r.idx, _canon(json.loads(r.value))) for r in employees.certification_entries(employees.parsed(docs)).collect())
    want = []
    for j in parsed:
        c = j.get("certifications")
        if isinstance(c, dict):
            want += [(_whole(j.get("id")), k, None, _canon(x)) for k, x in c.items()]
    assert got == sorted(want)


def test_cities_export_round_trips(spark, medium):
    groups = read_table(spark, medium, "city_groups")
    got = sorted(map(tuple, documents.cities_flatten_unload(spark, medium).collect()), key=str)
    want = []
    for r in groups.collect():
        if r.country is None or not r.country.city:
            continue
        want += [(r.continent, r.country.name, c) for c in r.country.city]
    assert got == sorted(want, key=str)


def test_landing_export_round_trips(spark, medium):
    raw = [json.loads(r.raw) for r in read_table(spark, medium, "staging_docs").collect()]
    for compression in ("gzip", "none"):
        back = [json.loads(r.doc) for r in documents.landing_json_export(spark, medium, compression).collect()]
        key = lambda d: json.dumps(d, sort_keys=True)
        assert sorted(map(key, back)) == sorted(map(key, raw))
