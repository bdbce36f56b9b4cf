"""Counter extraction from landed responses and all-or-nothing runs.

The response bodies below are made up for the test; some are deliberately
broken (truncated, HTML, quoted or nested counters)."""

import datetime as dt

import pytest

from adoptlens import schemas
from adoptlens.sources.payloads import rejected_responses, snapshot_readings, validate_payloads

AT = dt.datetime(2024, 1, 3, 8, 0, 0)

CASES = [
    ('{"pull_count": 3000000000, "other": 1}', "pull_count", 3000000000),
    ('{"watchers": 12, "stars": 99}', "watchers", 12),
    ('{"message": "try later"}', "watchers", None),
    ('{"watchers": null}', "watchers", None),
    ('{"watchers": "7"}', "watchers", None),
    ("<html>", "watchers", None),
    ("", "watchers", None),
    (None, "watchers", None),
    ('{"watchers": 7.0}', "watchers", None),
    ('{"watchers": 7e2}', "watchers", None),
    ('{"watchers": true}', "watchers", None),
    ('{"repo": {"watchers": 7}}', "watchers", None),
    ('{"watchers": 7, "description": "cut', "watchers", None),
    ('{"watchers": 99999999999999999999}', "watchers", None),
    ("{'watchers': 7}", "watchers", None),
    ('{"watchers": 7} trailing', "watchers", None),
    ('[{"watchers": 7}]', "watchers", None),
    ('  {"watchers": -3}  ', "watchers", -3),
    ('\n\t{"watchers": 4}\r\n', "watchers", 4),
]


@pytest.mark.parametrize("body,field,expected", CASES)
def test_counter_validity(spark, body, field, expected):
    df = spark.createDataFrame([(1, 1, AT, "e", body)], schemas.PULL_PAYLOADS)
    row = validate_payloads(df, field).first()
    assert row["value"] == expected
    assert row["valid"] == (expected is not None)


def test_runs_are_all_or_nothing(spark):
    rows = [
        (1, 10, AT, "r0", '{"watchers": 12, "stargazers_count": 99}'),
        (2, 10, AT, "r1", '{"watchers": 5}'),
        (3, 11, AT, "r0", '{"watchers": 13}'),
        (4, 11, AT, "r1", '{"message": "API rate limit exceeded"}'),
    ]
    df = spark.createDataFrame(rows, schemas.STAR_PAYLOADS)
    got = sorted(tuple(r) for r in snapshot_readings(df, "project", "watchers", "stars").collect())
    assert got == [(AT, "r0", 12), (AT, "r1", 5)]
    bad = rejected_responses(df, "project", "watchers", "star").collect()
    assert [(r["response_id"], r["run_id"]) for r in bad] == [(4, 11)]


def python_counter(body, field):
    """The counter as a strict JSON parser sees it, or None when invalid."""
    import json
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    value = doc.get(field)
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -2 ** 63 <= value < 2 ** 63 else None


def test_counter_matches_a_strict_parser_on_generated_bodies(spark):
    """Bodies are made up for the test: JSON objects with the counter as an
    integer, a float, a string, a boolean, null, nested or missing, plus
    truncated, wrapped and non-JSON variants."""
    import json
    import random
    rng = random.Random(11)
    values = [0, -0, 7, -12, 2 ** 31, 2 ** 63 - 1, -2 ** 63, 2 ** 63, 10 ** 20, 1.5, 2.0,
              "7", True, False, None, [], {}, {"pull_count": 3}]
    bodies = []
    for _ in range(300):
        doc = {k: rng.choice(["x", 1, {"y": [1, 2]}, "é\n"]) for k in rng.sample(
            ["name", "stars", "description", "count"], rng.randint(0, 3))}
        if rng.random() < 0.8:
            doc["pull_count"] = rng.choice(values)
        text = json.dumps(doc, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.1:
            text = text.replace("2.0", "2e0")
        r = rng.random()
        if r < 0.1:
            text = text[: rng.randint(0, len(text))]
        elif r < 0.15:
            text = f"[{text}]"
        elif r < 0.2:
            text = rng.choice(["", "<html><body>busy</body></html>", "null", '"text"', "12"])
        elif r < 0.25:
            text = f" \n{text}\t "
        bodies.append(text)
    df = spark.createDataFrame([(i, 1, AT, "e", b) for i, b in enumerate(bodies)],
                               schemas.PULL_PAYLOADS)
    got = {r["response_id"]: r["value"] for r in validate_payloads(df, "pull_count").collect()}
    for i, b in enumerate(bodies):
        assert got[i] == python_counter(b, "pull_count"), b


def test_run_verdicts_report_rejected_runs(spark):
    from adoptlens.sources.payloads import run_verdicts
    rows = [(1, 10, AT, "r0", '{"watchers": 1}'), (2, 11, AT, "r0", '<html>'),
            (3, 11, AT, "r1", '{"watchers": 2}')]
    df = spark.createDataFrame(rows, schemas.STAR_PAYLOADS)
    got = sorted(tuple(r) for r in run_verdicts(df, "watchers").collect())
    assert got == [(10, AT, 1, 0, True), (11, AT, 2, 1, False)]


def test_a_landed_run_shares_one_instant(spark):
    from adoptlens.sources.payloads import stamp_run
    responses = spark.createDataFrame([(1, "a", '{"pull_count": 1}'), (2, "b", '{"pull_count": 2}')],
                                      "response_id bigint, image string, body string")
    landed = stamp_run(responses, run_id=7, at_epoch=1704268800)
    rows = landed.collect()
    assert {r["fetched_at"] for r in rows} == {dt.datetime(2024, 1, 3, 8, 0, 0)}
    assert {r["run_id"] for r in rows} == {7}
    now = stamp_run(responses, run_id=8)
    assert len({r["fetched_at"] for r in now.collect()}) == 1
    assert now.first()["fetched_at"].microsecond == 0
