"""Landed files with awkward names, column orders and values. All of them are made up."""

import json
from wordtide.sources.submissions import land_submissions, scan_submissions


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_records_of_the_wrong_kind_are_rejected(spark, tmp_path):
    good = [{"post_id": 1, "title": "a", "score": -3, "created_utc": 5, "is_video": False, "fetched_at": "2026-04-01T00:00:00.000000Z"}, {"post_id": 2, "more": [1]}]
    bad = [json.dumps(one) for one in ({"title": 5}, {"title": {"a": 1}}, {"score": "7"}, {"score": 1.5}, {"is_video": "true"}, {"fetched_at": "soon"}, [1], "text")] + ['{"title": "cut']
    write(tmp_path / "in.json", "\n".join([*map(json.dumps, good), "", *bad]))
    land_submissions(spark, f"{tmp_path}/in.json", f"{tmp_path}/rows", f"{tmp_path}/rejects")
    rows = {row["post_id"]: row for row in spark.read.parquet(f"{tmp_path}/rows").collect()}
    assert set(rows) == {1, 2} and rows[1]["title"] == "a" and rows[1]["created_utc"] == 5.0 and rows[1]["fetched_at"].year == 2026
    assert sorted(row["value"] for row in spark.read.text(f"{tmp_path}/rejects").collect()) == sorted(bad)
    assert scan_submissions(spark, f"{tmp_path}/in.json")[0].columns == spark.read.parquet(f"{tmp_path}/rows").columns


def test_landed_lines_are_parsed_once(spark, tmp_path):
    write(tmp_path / "in.json", '{"post_id": 1}\n')
    for frame in scan_submissions(spark, f"{tmp_path}/in.json"):
        plan = frame._jdf.queryExecution().optimizedPlan().toString().lower()
        assert sum("parsejson" in step or "parse_json" in step for step in plan.splitlines()) == 1
        assert not any("filter" in step and "json" in step for step in plan.splitlines())
