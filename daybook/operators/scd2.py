"""Apply snapshots to a slowly changing dimension (SCD) Type 2 history.

A history has one row per version: the key, the attributes of the row that opened the version,
``valid_from``, ``valid_to`` and ``is_current``. A snapshot row opens a version if its key is new,
or if a tracked value differs from the current version (compared null-safely) and the row is not
older than that version. Other rows and missing keys leave the history unchanged.

The history must have one current version per key, an invariant these functions preserve. Pass an
unvalidated history through :func:`daybook.operators.versions.repair_history` first. Keys and
change times must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from daybook.columns import SNAPSHOT_DATE, IS_CURRENT, VALID_FROM, VALID_TO

ACTION = "_action"


def is_closed() -> Column:
    """Return whether a version is not current; never null. Snapshots never modify such versions."""
    return ~col(IS_CURRENT).eqNullSafe(True)


def split_current(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the history into current and closed versions."""
    return history.filter(~is_closed()), history.filter(is_closed())


def differs(old: Column, new: Column, columns: Sequence[str]) -> Column:
    """Return whether two structs differ in any of the given fields; never null."""
    result = lit(False)
    for name in columns:
        result |= ~old[name].eqNullSafe(new[name])
    return result


def apply_snapshot(
    history: DataFrame,
    snapshot_df: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    change_time: str,
) -> DataFrame:
    """Merge a snapshot with one row per key and return the full history. This is idempotent."""
    return apply_snapshot_with_actions(
        history, snapshot_df, key, tracked, change_time
    ).drop(ACTION)


def apply_snapshot_with_actions(
    history: DataFrame,
    snapshot_df: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    change_time: str,
) -> DataFrame:
    """Merge a snapshot like :func:`apply_snapshot`, adding an ``_action`` for each version.

    The action is ``opened``, ``closed``, ``carried`` (still current) or ``past`` (already closed).
    A single join matches current versions to the snapshot; closed ones are not shuffled.
    """
    current_df, closed_df = split_current(history)
    old, new = col("old"), col("new")
    joined_df = _pack_versions(current_df, history, key, VALID_FROM, "old").join(
        _pack_versions(snapshot_df, history, key, change_time, "new"), list(key), "full"
    )
    opens_version = new.isNotNull() & (old.isNull() | _supersedes(old, new, tracked))

    def build_outcome(version: Column, valid_to: Column, action: Column) -> Column:
        return struct(
            version.alias("version"), valid_to.alias(VALID_TO), action.alias(ACTION)
        )

    outcomes = array(
        build_outcome(
            old,
            when(opens_version, new[VALID_FROM]),
            when(opens_version, "closed").otherwise("carried"),
        ),
        build_outcome(when(opens_version, new), lit(None), lit("opened")),
    )
    versions_df = joined_df.select(*key, inline(outcomes)).filter(isnotnull("version"))
    return closed_df.withColumn(ACTION, lit("past")).unionByName(
        _unpack_versions(versions_df)
    )


def replay_snapshots(
    history: DataFrame,
    snapshots_df: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    change_time: str,
) -> DataFrame:
    """Merge multiple daily snapshots into the history in one pass, as if applied in date order.

    Whether a row opens a version depends on which earlier rows did, so each key's rows are folded
    in order. The arrays stay short: a key has at most one row per day, and rows unchanged from the
    previous snapshot are filtered out because they cannot open a version.
    """
    current_df, closed_df = split_current(history)
    combined_df = _pack_versions(
        snapshots_df, history, key, change_time, "version", SNAPSHOT_DATE
    ).unionByName(
        _pack_versions(current_df, history, key, VALID_FROM, "version"),
        allowMissingColumns=True,
    )
    previous_version = lag("version").over(
        Window.partitionBy(*key).orderBy(SNAPSHOT_DATE)
    )
    has_changed = differs(col("before"), col("version"), [*tracked, VALID_FROM])
    candidates_df = (
        combined_df.withColumn("before", previous_version)
        .filter(has_changed)
        .groupBy(*key)
        .agg(
            sort_array(collect_list(struct(SNAPSHOT_DATE, "version")))["version"].alias(
                "rows"
            )
        )
    )

    def append_if_supersedes(acc: Column, candidate: Column) -> Column:
        opens_version = _supersedes(element_at(acc, -1), candidate, tracked)
        return when(opens_version, array_append(acc, candidate)).otherwise(acc)

    versions_df = candidates_df.select(
        *key,
        aggregate("rows", F.slice("rows", 1, 1), append_if_supersedes).alias("rows"),
    )
    version_intervals = transform(
        "rows",
        lambda version, index: struct(
            version.alias("version"), get("rows", index + 1)[VALID_FROM].alias(VALID_TO)
        ),
    )
    return closed_df.unionByName(
        _unpack_versions(versions_df.select(*key, inline(version_intervals)))
    )


def detect_changes(
    history: DataFrame,
    snapshot_df: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    change_time: str,
    untracked: Sequence[str] = (),
) -> DataFrame:
    """Compare a snapshot to the history and classify each key, with old and new tracked values.

    ``outcome`` is ``new``, ``absent``, ``stale`` (a change dated before the current version, which
    the history ignores), ``changed``, ``untracked`` (only untracked columns differ) or
    ``unchanged``. If several versions are flagged as current, the latest is used.
    """
    old, new = col("old"), col("new")
    current_df, _ = split_current(history)
    existing_df = current_df.groupBy(*key).agg(
        F.max(struct(VALID_FROM, *tracked, *untracked)).alias("old")
    )
    incoming_df = snapshot_df.select(
        *key, struct(change_time, *tracked, *untracked).alias("new")
    )
    outcome = (
        when(old.isNull(), "new")
        .when(new.isNull(), "absent")
        .when(
            differs(old, new, tracked) & (new[change_time] < old[VALID_FROM]), "stale"
        )
        .when(differs(old, new, tracked), "changed")
        .when(differs(old, new, untracked), "untracked")
        .otherwise("unchanged")
    )
    return existing_df.join(incoming_df, list(key), "full").select(
        *key,
        outcome.alias("outcome"),
        *(old[name].alias(f"old_{name}") for name in tracked),
        *(new[name].alias(f"new_{name}") for name in tracked),
        new[change_time].alias(change_time),
    )


def _supersedes(old: Column, new: Column, tracked: Sequence[str]) -> Column:
    return differs(old, new, tracked) & (new[VALID_FROM] >= old[VALID_FROM])


def _pack_versions(
    df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    start_column: str,
    struct_name: str,
    *extra_columns: str,
) -> DataFrame:
    """Select the key, ``extra_columns`` and a struct of the history's attributes and start time."""
    validity_columns = (VALID_FROM, VALID_TO, IS_CURRENT)
    attributes = [
        column for column in history.columns if column not in (*key, *validity_columns)
    ]
    version = struct(*attributes, col(start_column).alias(VALID_FROM))
    return df.select(*key, *extra_columns, version.alias(struct_name))


def _unpack_versions(versions_df: DataFrame) -> DataFrame:
    other_columns = [column for column in versions_df.columns if column != "version"]
    return versions_df.select(
        *other_columns, "version.*", isnull(VALID_TO).alias(IS_CURRENT)
    )
