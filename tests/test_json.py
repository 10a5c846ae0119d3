"""JSON texts with something behind the value; all texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from shredlake.functions import json as J

WHOLE = ['{"a":1}', '[{"a":1}]', "[]", "5", '"x"', "null"]
BROKEN = ['{"a":1} junk', '{"a":1}{"b":2}', '[{"a":1}] x', '[{"a":1}][{"b":2}]', "[1],[2]", "1],[2", '{"a":1}],[{"b":2}', "1,2", '{"a":1}}', '{"a":1},"x":{}', "", '{"a":', '{"a":1,"a":2}']


def test_only_whole_values_are_parsed(spark):
    texts = spark.createDataFrame([(t,) for t in [*WHOLE, *BROKEN, ' {"a":1}\n', None]], "text string")
    got = {r["text"]: (r["value"], r["items"]) for r in texts.select("text", F.to_json(J.parse("text")).alias("value"), F.to_json(J.parse_array("text")).alias("items")).collect()}
    assert got.pop(' {"a":1}\n') == ('{"a":1}', None)
    assert got == {**{t: (t, t if t.startswith("[") else None) for t in WHOLE}, **dict.fromkeys([*BROKEN, None], (None, None))}
