"""Schema profiles against walking the documents in plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from shredlake.plans.schema_profile import collection_schema_profile, profile_documents
from shredlake.sources.tables import read_table


def walk(value, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from walk(inner, f'{path}."{key}"')
    elif isinstance(value, list):
        for inner in value:
            yield from walk(inner, path + "[]")


def expected(texts):
    occurrences, documents = Counter(), defaultdict(set)
    for key, text in texts.items():
        try:
            found = list(walk(json.loads(text)))
        except ValueError:
            found = [("$", "invalid")]
        occurrences.update(found)
        for at in found:
            documents[at].add(key)
    return sorted((*at, len(documents[at]), n) for at, n in occurrences.items())


def test_made_documents(spark):
    texts = ['{"a": 1, "A ": [1.5, "x", null, {"a": [[]]}], "é": {"a": true}}', '{"a": null}', '[{"a": 1e3}, {"a": "1"}]', "5", '"x"', "null", '{"a": ', "{} {}", "", "[]", "[" * 7 + "]" * 7]
    rows = dict(enumerate(texts))
    table = spark.createDataFrame(list(rows.items()), "id long, doc string")
    assert sorted(map(tuple, profile_documents(table, "id", "doc").collect())) == expected(rows)
    assert profile_documents(table.limit(0), "id", "doc").count() == 0


def test_delivered_documents(spark, tiny):
    rows = {r["doc_row_id"]: r["doc"] for r in read_table(spark, tiny, "customer_docs").collect()}
    assert sorted(map(tuple, collection_schema_profile(spark, tiny).collect())) == expected(rows)
