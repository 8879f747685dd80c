"""Continue a detection run when more events arrive, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.operators.detector import score, state_after
from surgescope.operators.review import output_changes

#: What a run saves of every window it scores.
SAVED = "key string, window_start_ms long, window_count long, n long, mean double, mean_sq double, prediction long, is_anomaly boolean, is_alert boolean"
_COLUMNS = [part.split()[0] for part in SAVED.split(", ")]


def arrived_keys(arrived: DataFrame, state: DataFrame) -> DataFrame:
    """The keys of ``arrived`` counts with their first window there, ``since_ms``, and their saved state, null for new keys."""
    return arrived.groupBy("key").agg(F.min("window_start_ms").alias("since_ms")).join(state, "key", "left")


def late_keys(keys: DataFrame) -> DataFrame:
    """``(key, since_ms, last_window_start_ms)`` of the :func:`arrived_keys` that reach back to windows already scored."""
    return keys.where("since_ms <= last_window_start_ms").select("key", "since_ms", "last_window_start_ms")


def _split(rows: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` up to the last window that earlier runs scored for their key, and those after it."""
    known = rows.join(late.select("key", "last_window_start_ms"), "key", "left")
    reached = F.coalesce(F.col("window_start_ms") <= F.col("last_window_start_ms"), F.lit(False))
    return known.where(reached).select(*rows.columns), known.where(~reached).select(*rows.columns)


def latest_windows(saved: DataFrame, late: DataFrame) -> DataFrame:
    """The newest version of the saved windows of ``late`` keys from ``since_ms`` on.

    ``saved`` holds the columns of ``SAVED`` and ``run_day_ms``. Its files from
    runs that ended before the first late event are not read.
    """
    newest = F.max_by(F.struct(*_COLUMNS[2:]), "run_day_ms").alias("window")
    reached = saved.where(F.col("window_start_ms") >= late.agg(F.min("since_ms")).scalar())
    touched = reached.join(late, "key").where("window_start_ms >= since_ms")
    return touched.groupBy("key", "window_start_ms").agg(newest).select("key", "window_start_ms", "window.*")


def state_before(saved: DataFrame, late: DataFrame) -> DataFrame:
    """The state of ``late`` keys before ``since_ms``, from the newest version of their last window before it."""
    earlier = saved.join(late.select("key", "since_ms"), "key").where("window_start_ms < since_ms")
    # One row for each key and run first, so that only these are compared by version.
    by_run = state_after(earlier, "key", "run_day_ms")
    names = [name for name in by_run.columns if name not in ("key", "run_day_ms")]
    last = F.max_by(F.struct(*names), F.struct("last_window_start_ms", "run_day_ms")).alias("state")
    return by_run.groupBy("key").agg(last).select("key", "state.*")


def rescore(arrived: DataFrame, keys: DataFrame, late: DataFrame, latest: DataFrame, before: DataFrame) -> DataFrame:
    """Score the windows that ``arrived`` counts add to or change, and all later ones of their keys.

    Each key continues from its state before the first of them, so the cost
    follows what is new and how late it is, not the length of the history.
    ``latest`` and ``before`` are the windows and states of ``late`` keys; the
    other ``keys`` go on from their saved state.
    """
    behind, ahead = _split(arrived, late)
    counts = latest.select(*arrived.columns).unionByName(behind)
    merged = counts.groupBy("key", "window_start_ms").agg(F.sum("window_count").alias("window_count"))
    on_time = keys.where("since_ms > last_window_start_ms").select(*before.columns)
    return score(merged.unionByName(ahead), initial_state=before.unionByName(on_time), columns=_COLUMNS)


def changes(latest: DataFrame, fresh: DataFrame, late: DataFrame) -> DataFrame:
    """``(series, key, window_start_ms, change, value)`` for every output of ``fresh`` windows that is not as in ``latest``.

    ``change`` is ``added``, ``changed`` or ``withdrawn``; a withdrawn output has no value.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("key", "window_start_ms", F.struct("window_count", "prediction", "is_alert").alias(name))

    published = side(latest, "published")
    behind, ahead = _split(side(fresh, "restated"), late)
    both = behind.join(published, ["key", "window_start_ms"], "left")
    new = ahead.withColumn("published", F.lit(None).cast(published.schema["published"].dataType))
    change = F.when(F.col("published_value").isNull(), "added").when(F.col("restated_value").isNull(), "withdrawn").otherwise("changed")
    return output_changes(both.unionByName(new)).select(
        "series", "key", "window_start_ms", change.alias("change"), F.col("restated_value").alias("value")
    )
