import json
from collections import Counter, defaultdict

import pytest
from tidewater.operators.groups import linked_groups


def json_kind(value) -> str:
    return {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}[type(value)]


def item_fields(item, prefix=""):
    for name, value in item.items() if isinstance(item, dict) else ():
        yield prefix + name, json_kind(value)
        yield from item_fields(value, prefix + name + ".")


def plain_field_report(rows):
    """The report over ``(list name, item)`` pairs."""
    items, counts, nulls, kinds = Counter(), Counter(), Counter(), defaultdict(set)
    for name, item in rows:
        items[name] += 1
        found = set(item_fields(item))
        counts.update({(name, field) for field, _ in found})
        for field, kind in found:
            nulls[name, field] += kind == "null"
            kinds[name, field] |= {kind} - {"null"}
    return [(*key, items[key[0]], n, nulls[key], ",".join(sorted(kinds[key])) or None) for key, n in counts.items()]


def test_long_chains_form_one_group(spark):
    # Members 0 to 299 in a chain with shuffled names, and one apart.
    names = [f"{k * 7919 % 1000:03d}" for k in range(300)]
    ties = [(names[k], k) for k in range(300)] + [(names[k + 1], k) for k in range(299)] + [("alone", -1), ("untied", None)]
    found = {r.m: r.group for r in linked_groups(spark.createDataFrame(ties, "m string, t int"), "m", "t").collect()}
    assert found == {n: min(names) for n in names} | {"alone": "alone"}
