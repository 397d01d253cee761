"""Pages and responses count only when they hold what they claim. All texts here are made up for the tests."""

from __future__ import annotations

import json

from siterank.sources.api_feed import business_rows, response_quarantine
from siterank.sources.page_feed import extract_report, restaurant_items


def _listing(*ids: int) -> str:
    items = [{"restaurantId": i, "name": f"r{i}"} for i in ids]
    return json.dumps({"windowVariables": {"__INITIAL_STATE__": {"multiSearch": {"restaurants": items}}}})


def test_only_json_script_elements_of_a_page_count(spark):
    html = "".join([
        f'<script type="application/json">{_listing(1, 2)}</script>',
        f"<script id=x type=application/json>{_listing(3)}</script>",
        f'<script data-type="application/json">{_listing(4)}</script>',
        f'<!-- <script type="application/json">{_listing(5)}</script> -->',
        f'<script type="application/json">{_listing(6)} and more</script>',
        f'<script type="application/json">{_listing(7)}{_listing(8)}</script>',
        f'<script>var a = "<!--";</script><script type="application/json"> {_listing(9)}\n</script>',
        '<script type="application/json"></script>',
    ])
    pages = spark.createDataFrame([(1, 1, 1, 200, html)], "page_id long, cluster_id int, probe_seq long, status int, html string")
    found = {(r["script_ordinal"], r["position"], r["name"]) for r in restaurant_items(pages).collect()}
    assert found == {(0, 0, "r1"), (0, 1, "r2"), (1, 0, "r3"), (4, 0, "r9")}
    report = extract_report(pages).first()
    assert (report["scripts"], report["used_scripts"], report["items"], report["kept_items"]) == (6, 3, 4, 4)


def test_a_response_body_is_one_json_object(spark):
    body = '{"businesses": [{"id": "a"}]}'
    bodies = [body, f" {body}\n", f"{body} tail", f"{body},{body}", f"{body}]", "", None]
    rows = [(i, 1, i, 200, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "response_id long, cluster_id int, probe_seq long, status int, body string")
    assert {r["response_id"] for r in business_rows(responses).collect()} == {0, 1}
    reasons = {r["response_id"]: r["reason"] for r in response_quarantine(responses).collect()}
    assert reasons == {2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "null_body"}


def test_an_item_that_is_a_text_is_dropped(spark):
    item = {"restaurantId": 1, "name": "r1", "features": {"zebra": True, "apple": True, "middle": False, "bar": True}}
    texts = [json.dumps(item), " \n" + json.dumps(item), "{}", "plain"]
    script = json.dumps({"windowVariables": {"__INITIAL_STATE__": {"multiSearch": {"restaurants": [texts[0], item, *texts[1:], 7, None]}}}})
    pages = spark.createDataFrame([(1, 1, 1, 200, f'<script type="application/json">{s}</script>') for s in (script, script.replace('"{', '"\\u007b'))],
                                  "page_id long, cluster_id int, probe_seq long, status int, html string")
    assert [(r["position"], r["name"], r["features"]) for r in restaurant_items(pages).collect()] == [(1, "r1", ["zebra", "apple", "bar"])] * 2
    assert [(r["items"], r["kept_items"]) for r in extract_report(pages).collect()] == [(7, 1)] * 2
