"""Payloads with fields that the schema doesn't know. All payloads are made up for the tests."""

import datetime as dt
import json

from feedwatch.operators.extra_fields import dispatch_extra_fields


def test_unknown_fields_of_any_kind_come_through(spark):
    lines = ['{"to":"a@example.com","subject":"s","meta":{"distributor_id":"D1"},"z":{"b":[1,null,{"é":true}],"a":1.5},"cc":null,"B":null}',
             '{"to":"","subject":"s","n":12}', '{"to":"a@example.com","subject":"s"}', "not json"]
    found = {r.value: r for r in dispatch_extra_fields(spark.createDataFrame([(t,) for t in lines], "value string"), "r", dt.datetime(2024, 1, 2))
             .selectExpr("concat_ws('|', distributor_id, status) as value", "sent", "extra").collect()}
    whole = found["D1|simulated"]
    assert whole.extra == '{"B":null,"z":{"a":1.5,"b":[1,null,{"é":true}]}}'
    assert json.loads(whole.sent) == {k: v for k, v in json.loads(lines[0]).items() if k != "meta"}
    assert found["???|simulated"].extra == "{}"
    assert (found["???|error: missing recipient"].extra, found["???|error: missing recipient"].sent) == ('{"n":12}', None)
    assert found["???|error: not a JSON object"].extra == '{"unreadable":"not json"}'
