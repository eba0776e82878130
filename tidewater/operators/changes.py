"""Change capture on a history dimension (type 2 slowly changing dimension).

A dimension row is a version ``(key, tracked values, effective, expiration)`` valid over
``[effective, expiration)``; a NULL expiration marks the current version. Updates carry the
key, new tracked values, an effective date and a batch number.

Merging returns a new DataFrame; callers write it to a new folder rather than over the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BATCH_COLUMNS = ("opened_batch", "closed_batch")


@dataclass(frozen=True)
class Scd2Spec:
    """Column roles of a history dimension and its updates."""

    key: str
    tracked: tuple[str, ...]
    effective: str
    expiration: str
    batch: str = "batch_id"

    @property
    def dim_columns(self) -> list[str]:
        return [self.key, *self.tracked, self.effective, self.expiration]


def _value_text(cols: Sequence[str]) -> Column:
    """Tracked values as one comparable text: NULL fields are left out, so NULL equals NULL and
    differs from every value, and text is compared exactly."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def current_versions(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """One current version per key: ``key, tracked..., effective``.

    Exact duplicate rows count once. Should a key hold several different open rows, the one
    with the latest effective date is current. A key has at most a few open rows, so a
    ``row_number`` window per key (one shuffle, one sort) picks it.
    """
    open_rows = dim.filter(F.col(spec.expiration).isNull()).select(spec.key, *spec.tracked, spec.effective)
    latest = Window.partitionBy(spec.key).orderBy(F.col(spec.effective).desc(), _value_text(spec.tracked).desc())
    return (open_rows.withColumn("__n", F.row_number().over(latest))
                     .filter(F.col("__n") == 1).drop("__n"))


def scd2_changes(dim: DataFrame, updates: DataFrame, spec: Scd2Spec, current_prefix: str = "current_") -> DataFrame:
    """Update rows (repeats kept) whose tracked values differ NULL-safely from their key's
    current version; keys without a current version are left out.

    Output: the update's columns plus ``current_<tracked>`` and ``current_<effective>``.
    """
    cur = current_versions(dim, spec).select(
        spec.key, *[F.col(c).alias(f"{current_prefix}{c}") for c in spec.tracked],
        F.col(spec.effective).alias(f"{current_prefix}{spec.effective}"))
    joined = updates.join(cur, spec.key, "inner")
    differs = None
    for c in spec.tracked:
        d = ~F.col(c).eqNullSafe(F.col(f"{current_prefix}{c}"))
        differs = d if differs is None else differs | d
    return joined.filter(differs)


def scd2_stage(dim: DataFrame, updates: DataFrame, spec: Scd2Spec, merge_key: str = "merge_key") -> DataFrame:
    """Stage updates for a merge: every update under its key, then every changed update again
    under a NULL merge key so that a merge inserts it as a new version."""
    cols = updates.columns
    keyed = updates.select(F.col(spec.key).alias(merge_key), *cols)
    changed = scd2_changes(dim, updates, spec).select(F.lit(None).cast(updates.schema[spec.key].dataType)
                                                      .alias(merge_key), *cols)
    return keyed.unionByName(changed)


def update_conflicts(updates: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Groups ``(batch, key, effective)`` whose updates carry two or more distinct tracked
    values (NULL counting as a value): ``distinct_values`` and ``update_rows``."""
    return (updates.groupBy(spec.batch, spec.key, spec.effective)
                   .agg(F.count_distinct(_value_text(spec.tracked)).cast("int").alias("distinct_values"),
                        F.count(F.lit(1)).alias("update_rows"))
                   .filter(F.col("distinct_values") >= 2))


def clean_updates(updates: DataFrame, spec: Scd2Spec) -> tuple[DataFrame, DataFrame]:
    """Split updates into applicable ones and conflicts.

    Exact repeats within a batch collapse to one; a ``(batch, key, effective)`` group holding
    different tracked values is a conflict and none of its rows applies. Returns
    ``(applicable, conflict_groups)``. Each task keeps only a group's distinct values before the shuffle.
    """
    group = [spec.batch, spec.key, spec.effective]
    values = updates.groupBy(*group).agg(F.collect_set(F.struct(*spec.tracked)).alias("_values"))
    applicable = values.filter(F.size("_values") == 1).select(*group, *[F.get("_values", F.lit(0))[c].alias(c) for c in spec.tracked])
    return applicable, values.filter(F.size("_values") > 1).select(*group)


def scd2_apply(dim: DataFrame, updates: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Apply update batches to the dimension as type 2 changes; one row per resulting version.

    A stored open version that a later version of its key follows is first closed where that one
    starts. Closed versions never change. Batches apply in batch order and, within a batch, by
    effective date. An update is skipped when it is dated no later than its key's latest
    effective date or before any expiration of its key, or when its tracked values equal those of the open
    version (NULL equals NULL). Otherwise the open version, if there is one, is closed at the update's
    date and a new open version starts. Conflicting updates (see :func:`clean_updates`) do not apply,
    and exact duplicate dimension rows count once.
    """
    return scd2_trace(dim, updates, spec).select(*spec.dim_columns)


def scd2_trace(dim: DataFrame, updates: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Like :func:`scd2_apply`, with ``opened_batch`` and ``closed_batch``, the batches that
    opened and closed each version, and ``live``.

    If ``dim`` has the two batch columns, they are carried on; they are NULL for what was opened or
    closed without an update. ``live`` versions are all that further updates of their key depend on:
    those with its latest effective date or its latest expiration.

    Versions and updates are gathered per key, repeats removed before the shuffle, and the updates are
    folded over the versions inside Spark. A key has one version per effective date and at most one
    update per batch and date, so its arrays are bounded however many rows repeat. The
    dimension is shuffled once.
    """
    applicable, _ = clean_updates(updates, spec)
    date, batch = dim.schema[spec.effective].dataType, updates.schema[spec.batch].dataType
    values = F.struct(*[F.col(c).alias(c) for c in spec.tracked]).alias("v")
    traced = [(F.col(c) if c in dim.columns else F.lit(None)).cast(batch).alias(c) for c in BATCH_COLUMNS]
    version = F.struct(F.col(spec.effective).alias("e"), _value_text(spec.tracked).alias("t"), F.col(spec.expiration).alias("x"), values, *traced)
    update = F.struct(F.col(spec.batch).alias("b"), F.col(spec.effective).cast(date).alias("e"), _value_text(spec.tracked).alias("t"), values)
    stored = dim.groupBy(spec.key).agg(F.array_sort(F.collect_set(version)).alias("_stored"))
    sequence = applicable.groupBy(spec.key).agg(F.array_sort(F.collect_list(update)).alias("_updates"))
    keyed = stored.join(sequence, spec.key, "full_outer")

    def version_of(source: Column, expiration: Column, opened: Column, closed: Column) -> Column:
        end = expiration.cast(dim.schema[spec.expiration].dataType)
        return F.struct(source["e"].alias("e"), end.alias("x"), source["t"].alias("t"), source["v"].alias("v"),
                        opened.alias(BATCH_COLUMNS[0]), closed.alias(BATCH_COLUMNS[1]))

    def ended(v: Column, place: Column) -> Column:
        later = F.get(F.filter("_stored", lambda w: w["e"] > v["e"]), F.lit(0))["e"]
        not_last = F.when(place < F.size("_stored") - 1, v["e"])  # of versions from the same date, one stays open
        return version_of(v, F.when(v["x"].isNull(), F.coalesce(later, not_last)).otherwise(v["x"]), v[BATCH_COLUMNS[0]], v[BATCH_COLUMNS[1]])

    mended = keyed.select(spec.key, F.transform("_stored", ended).alias("_stored"), F.coalesce("_updates", F.array()).alias("_updates"))
    last = F.try_element_at("_stored", F.lit(-1))
    start = F.struct(last["e"].alias("e"), F.array_max("_stored.x").cast(date).alias("x"), last["t"].alias("t"),
                     (last["e"].isNotNull() & last["x"].isNull()).alias("open"), F.slice("_updates", 1, 0).alias("taken"))

    def step(state: Column, u: Column) -> Column:
        late_enough = F.coalesce(u["e"] > state["e"], F.lit(True)) & F.coalesce(u["e"] >= state["x"], F.lit(True))
        changed = ~F.coalesce(state["open"] & (u["t"] == state["t"]), F.lit(False))
        after = F.struct(u["e"].alias("e"), u["e"].alias("x"), u["t"].alias("t"), F.lit(True).alias("open"),
                         F.concat(state["taken"], F.array(u)).alias("taken"))
        return F.when(late_enough & changed, after).otherwise(state)

    folded = mended.select(spec.key, "_stored", F.aggregate("_updates", start, step)["taken"].alias("_taken"))
    following = lambda place: F.get("_taken", place)
    closed = F.transform("_stored", lambda v: F.when(v["x"].isNull(), version_of(
        v, following(F.lit(0))["e"], v[BATCH_COLUMNS[0]], following(F.lit(0))["b"])).otherwise(v))
    opened = F.transform("_taken", lambda u, k: version_of(u, following(k + 1)["e"], u["b"], following(k + 1)["b"]))
    history = folded.select(spec.key, F.concat(F.coalesce(closed, F.slice(opened, 1, 0)), opened).alias("_all"))
    highest = history.select(spec.key, "_all", F.array_max("_all.e").alias("_latest"), F.array_max("_all.x").alias("_end"))
    # Every key has a version. The outer form keeps Spark from testing that by computing the fold once more.
    rows = highest.select(spec.key, "_latest", "_end", F.inline_outer("_all"))
    live = (F.col("e") == F.col("_latest")) | F.coalesce(F.col("x") == F.col("_end"), F.lit(False))
    return rows.select(spec.key, *[F.col(f"v.{c}").alias(c) for c in spec.tracked], F.col("e").alias(spec.effective),
                       F.col("x").alias(spec.expiration), *BATCH_COLUMNS, live.alias("live"))


def history_integrity(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Per key, the ways a stored history breaks the type 2 rules; keys without a problem are
    left out.

    ``duplicate_rows``: exact copies beyond the first; ``open_versions``: distinct open rows
    (a healthy key has one); ``overlaps``: consecutive distinct versions (by effective date)
    whose earlier one is open or ends after the next one starts; ``inverted``: versions whose
    expiration is not after their effective date. Copies are counted with a partially aggregated
    group-by; the overlap check is a ``lead`` window over each key's distinct versions.
    """
    cols = spec.dim_columns
    copies = dim.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    order = Window.partitionBy(spec.key).orderBy(F.col(spec.effective).asc(),
                                                  F.col(spec.expiration).asc_nulls_last(),
                                                  _value_text(spec.tracked).asc())
    nxt = F.lead(spec.effective).over(order)
    flagged = copies.select(
        spec.key, "__copies",
        F.col(spec.expiration).isNull().alias("__open"),
        (nxt.isNotNull() & (F.col(spec.expiration).isNull() | (F.col(spec.expiration) > nxt))).alias("__overlap"),
        (F.col(spec.expiration) <= F.col(spec.effective)).alias("__inverted"))
    per_key = flagged.groupBy(spec.key).agg(
        F.sum(F.col("__copies") - 1).cast("bigint").alias("duplicate_rows"),
        F.count(F.when(F.col("__open"), 1)).alias("open_versions"),
        F.count(F.when(F.col("__overlap"), 1)).alias("overlaps"),
        F.count(F.when(F.col("__inverted"), 1)).alias("inverted"))
    return per_key.filter((F.col("duplicate_rows") > 0) | (F.col("open_versions") != 1)
                          | (F.col("overlaps") > 0) | (F.col("inverted") > 0))


def versions_as_of(dim: DataFrame, spec: Scd2Spec, as_of: Column) -> DataFrame:
    """The version of each key valid on ``as_of``: ``effective <= as_of < expiration`` (an open
    version has no end). Keys without such a version are left out."""
    return dim.filter((F.col(spec.effective) <= as_of)
                      & (F.col(spec.expiration).isNull() | (as_of < F.col(spec.expiration))))


def merge_rows(target: DataFrame, source: DataFrame, on: str, update_when: Callable[[Column, Column], Column],
               columns: Sequence[str], action: str = "action") -> DataFrame:
    """Upsert ``source`` into ``target`` by key ``on`` (one row per key on each side).

    A matched target row takes the source values when ``update_when(t, s)`` is TRUE (``t`` and
    ``s`` are struct columns of each side); unmatched source rows are inserted; all other
    target rows are kept. Returns one row per key with ``columns`` and an ``action`` of
    'updated', 'inserted' or 'kept'. Planned as one full outer join on the key.
    """
    t = target.select(F.col(on).alias("__k"), F.struct(*[F.col(c) for c in columns]).alias("t"))
    s = source.select(F.col(on).alias("__k"), F.struct(*[F.col(c) for c in columns]).alias("s"))
    j = t.join(s, "__k", "full_outer")
    matched = F.col("t").isNotNull() & F.col("s").isNotNull()
    upd = matched & F.coalesce(update_when(F.col("t"), F.col("s")), F.lit(False))
    act = (F.when(F.col("t").isNull(), F.lit("inserted"))
            .when(upd, F.lit("updated"))
            .otherwise(F.lit("kept")))
    chosen = F.when(F.col("t").isNull() | upd, F.col("s")).otherwise(F.col("t"))
    return j.select(chosen.alias("__row"), act.alias(action)).select(
        *[F.col(f"__row.{c}").alias(c) for c in columns], action)
