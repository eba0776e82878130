"""Projections, predicates and schema contracts.

Rules and conditions stay Catalyst expressions, so adjacent filters merge and predicates on
plain columns reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import functools
from pathlib import Path
from collections.abc import Callable, Iterable, Mapping, Sequence

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.time import as_date_literal, as_timestamp_literal
from tidewater.sources.files import as_schema


def load_rules(rules) -> list[str]:
    """SQL predicates from a YAML list, a list of strings, or ``None`` (no rules).

    The YAML is given as text, or as a ``pathlib.Path`` or a ``.yaml``/``.yml`` name of a file.
    """
    if rules is None:
        return []
    if isinstance(rules, Path) or (isinstance(rules, str) and "\n" not in rules and rules.endswith((".yaml", ".yml"))):
        rules = Path(rules).read_text(encoding="utf-8")
    if isinstance(rules, str):
        rules = yaml.safe_load(rules)
        if rules is None:
            return []
    if isinstance(rules, str) or not isinstance(rules, Sequence):
        raise ValueError("rules must be a YAML list of SQL predicates")
    out = []
    for rule in rules:
        if not isinstance(rule, str) or not rule.strip():
            raise ValueError(f"rule is not a SQL predicate: {rule!r}")
        out.append(rule)
    return out


def rule_filter(df: DataFrame, rules) -> DataFrame:
    """Keep rows for which every SQL predicate is TRUE; FALSE or NULL drops a row.

    An empty rule list keeps every row. Rules are trusted configuration (SQL text).
    """
    for rule in load_rules(rules):
        df = df.filter(F.expr(rule))
    return df


def select_contract(df: DataFrame, spec: Sequence[tuple]) -> DataFrame:
    """Project ``df`` onto a declared shape in one ``select``.

    ``spec`` items are ``(output_name, source)`` or ``(output_name, source, type)``, where
    ``source`` is a column name, a ``Column`` or ``None`` for a declared field the source lacks
    (a typed NULL). Columns not named are dropped.
    """
    cols = []
    for item in spec:
        name, source = item[0], item[1]
        dtype = item[2] if len(item) > 2 else None
        if source is None:
            if dtype is None:
                raise ValueError(f"{name}: a missing field needs a declared type")
            col = F.lit(None).cast(dtype)
        else:
            col = F.col(source) if isinstance(source, str) else source
            if dtype is not None:
                col = col.cast(dtype)
        cols.append(col.alias(name))
    return df.select(*cols)


def add_null_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add each missing ``name: type`` field as a typed NULL (never an untyped ``void``)."""
    present = set(df.columns)
    return df.withColumns({n: F.lit(None).cast(t) for n, t in fields.items() if n not in present})


def filter_and_drop(df: DataFrame, *predicates: Column, drop: Iterable[str] = ()) -> DataFrame:
    """Apply each predicate (NULL drops the row), then drop helper columns."""
    for p in predicates:
        df = df.filter(p)
    drop = list(drop)
    return df.drop(*drop) if drop else df


def normalize_case(df: DataFrame, lower: Iterable[str] = (), upper: Iterable[str] = ()) -> DataFrame:
    """Lower-case some text columns and upper-case others (Unicode rules; white space and NULL
    unchanged). Applying it twice changes nothing."""
    return df.withColumns({**{c: F.lower(F.col(c)) for c in lower}, **{c: F.upper(F.col(c)) for c in upper}})


def case_labels(cases: Sequence[tuple[Column, object]], default=None) -> Column:
    """A label from the first TRUE condition; rows matching none get ``default`` (NULL if unset)."""
    if not cases:
        raise ValueError("at least one case is needed")
    expr = None
    for cond, label in cases:
        value = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default)) if default is not None else expr


def service_status(df: DataFrame, as_of, out: str = "service_status") -> DataFrame:
    """Label fleet rows 'In Service' when delivered, or past their delivery date with a
    registration or an operator; otherwise NULL.

    * delivered: ``prod_status = 'Delivered'`` (case matters)
    * past due: ``deliveryDate_actual < as_of``
    * registered: the current registration holds a character other than a line break
    * operated: the original or current operator is not empty text (NULL is unknown)
    """
    delivered = F.col("prod_status") == "Delivered"
    past_due = F.col("deliveryDate_actual") < as_date_literal(as_of)
    registered = F.col("currentRegistration").rlike(".")
    operated = (F.col("originalOperator") != "") | (F.col("currentOperator") != "")
    return df.withColumn(out, F.when(delivered | (past_due & (registered | operated)), F.lit("In Service")))


def add_context(df: DataFrame, site_name: str | Column, as_of) -> DataFrame:
    """Stamp every row with ``summary_date`` (the fixed ``as_of`` instant) and ``site_name``."""
    site = site_name if isinstance(site_name, Column) else F.lit(site_name)
    return df.withColumns({"summary_date": as_timestamp_literal(as_of), "site_name": site})


def schema_report(actual: StructType, declared: StructType) -> list[dict]:
    """Field-by-field comparison of two schemas by exact name.

    One entry per name in either schema: both types (lower-case simple names, ``None`` where
    absent), whether they are equal, and whether the 1-based positions agree.
    """
    act = {f.name: (i + 1, f) for i, f in enumerate(actual.fields)}
    dec = {f.name: (i + 1, f) for i, f in enumerate(declared.fields)}
    names = [f.name for f in declared.fields] + [f.name for f in actual.fields if f.name not in dec]
    report = []
    for name in names:
        a, d = act.get(name), dec.get(name)
        report.append({
            "field_name": name,
            "declared_type": d[1].dataType.simpleString() if d else None,
            "stored_type": a[1].dataType.simpleString() if a else None,
            "same_type": bool(a and d and a[1].dataType == d[1].dataType),
            "same_position": bool(a and d and a[0] == d[0]),
            "same_nullable": bool(a and d and a[1].nullable == d[1].nullable),
        })
    return report


def check_schema(df: DataFrame, declared, strict: bool = True) -> DataFrame:
    """Return ``df`` if its schema matches ``declared``; raise ``ValueError`` otherwise.

    Strict mode compares the whole schema in order, nullability included. Otherwise the
    schemas are compared as unordered sets of ``(name, type, nullable)``. No job runs.
    """
    declared = as_schema(declared)
    actual = df.schema
    if strict:
        ok = actual == declared
    else:
        def as_set(s: StructType):
            return {(f.name, f.dataType.simpleString(), f.nullable) for f in s.fields}
        ok = as_set(actual) == as_set(declared)
    if not ok:
        raise ValueError(f"schema mismatch: expected {declared.simpleString()}, got {actual.simpleString()}")
    return df


def validate_schema(declared, strict: bool = True) -> Callable:
    """Decorator: the wrapped transform must return a DataFrame of exactly ``declared`` (a DDL
    string, a ``StructType`` or field tuples); a mismatch raises ``ValueError``."""
    def wrap(fn):
        @functools.wraps(fn)
        def inner(*args, **kwargs):
            return check_schema(fn(*args, **kwargs), declared, strict)
        return inner
    return wrap
