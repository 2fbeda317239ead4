"""Attribute texts, compared with Python's own reading of literals."""

import ast

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.plans.categories import attribute_values
from reviewmart.schemas import BUSINESS

# Attribute texts made up for this test, with the rows that they give.
CASES = {
    "True": [(None, "True")], " u'free' ": [(None, "free")], "None": [(None, None)], "'None'": [(None, "None")], "''": [(None, "")],
    "'it's'": [(None, "'it's'")], '"it\'s"': [(None, "it's")], "2": [(None, "2")], "": [(None, "")], "' a '": [(None, " a ")],
    "U'x'": [(None, "U'x'")], "{}": [], "{ }": [],
    "{'garage': False, 'lot': True}": [("garage", "False"), ("lot", "True")],
    "{'a, b': u'c: {d}', \"e\": None}": [("a, b", "c: {d}"), ("e", None)],
    "{'a': 1, u'b': 2, 'a': 3}": [("b", "2"), ("a", "3")],
    "  {'a':'x'}": [("a", "x")], "{1: 'one', 'two words': some text}": [("1", "one"), ("two words", "some text")],
    "{'a': {'b': 1}}": [(None, "{'a': {'b': 1}}")], "{'a': 'b\\'c'}": [(None, "{'a': 'b\\'c'}")],
    "{'a': 1": [(None, "{'a': 1")], "{'a' 1}": [(None, "{'a' 1}")], "{'a': [1, 2]}": [(None, "{'a': [1, 2]}")],
    "{'a': 1,, 'b': 2}": [(None, "{'a': 1,, 'b': 2}")], "{'a': 'x' 'y'}": [(None, "{'a': 'x' 'y'}")],
}


def values(spark, texts):
    rows = [{"business_id": str(i), "attributes": {"key": text}} for i, text in enumerate(texts)]
    found = [[] for _ in texts]
    for row in attribute_values(spark.createDataFrame(rows, BUSINESS)).collect():
        assert row.attribute == "key"
        found[int(row.business_id)].append((row.option, row.value))
    return found


def test_known_texts(spark):
    found = dict(zip([*CASES, None], values(spark, [*CASES, None]), strict=True))
    assert found == {**CASES, None: [(None, None)]}


@pytest.fixture(scope="module")
def session(spark):
    return spark


TEXT = st.text(st.sampled_from("ab :,{}[]()1\"ü"), max_size=6)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.dictionaries(TEXT, st.one_of(TEXT, st.booleans(), st.none(), st.integers(0, 99))), min_size=30, max_size=30))
def test_dictionaries_as_python_writes_them(session, given_dictionaries):
    texts = [repr(d) for d in given_dictionaries]
    assert [ast.literal_eval(t) for t in texts] == given_dictionaries
    want = [[(k, None if v is None else str(v)) for k, v in d.items()] for d in given_dictionaries]
    assert values(session, texts) == want


def test_businesses_without_attributes_give_no_rows(spark):
    rows = [{"business_id": "a"}, {"business_id": "b", "attributes": {}}]
    assert attribute_values(spark.createDataFrame(rows, BUSINESS)).count() == 0
