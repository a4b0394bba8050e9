"""An exact random-walk Kalman filter over series of any length.

The filter looks sequential, but a stretch of observations can be summed up in five numbers, and
the summaries of adjacent stretches combine associatively (Särkkä and García-Fernández, "Temporal
Parallelization of Bayesian Smoothers", 2021). With ``x`` the unknown state at a stretch's start,
the state at its end has mean ``gain * x + shift`` and variance ``spread``, and the stretch observes
``x`` with precision ``precision`` and precision-weighted value ``evidence``.

Tasks scan each hour on its own, a second scan runs over one summary per hour, and a join combines
every row with all the hours before its own.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.columns import alias_columns
from rigline.functions.times import HOUR, SECOND, from_micros, micros, time_bin
from rigline.operators.keyed import attach, last_per_key
from rigline.sources.scratch import stage

_SUMMARY_FIELDS = ("first", "last", "gain", "shift", "spread", "precision", "evidence")


def random_walk_filter(
    rows: DataFrame, key: Sequence[str], drift_per_second: float, time: str = "ts"
) -> DataFrame:
    """Replace ``precision`` and ``evidence`` by the filter's ``estimate`` and its ``variance``.

    There is one row per key and time. ``precision`` is the sum of its observations' inverse
    variances, and ``evidence`` the sum of their values weighted by those. Between times the
    estimate's variance grows by ``drift_per_second``.
    """
    drift = drift_per_second / SECOND
    hour = ["_hour", *key]
    singles = rows.withColumns(
        {
            "_hour": time_bin(time, HOUR),
            **dict.fromkeys(("first", "last"), micros(time)),
            "gain": F.lit(1.0),
            **dict.fromkeys(("shift", "spread"), F.lit(0.0)),
        }
    )
    in_hour = stage(_prefix_scan(singles.drop(time), hour, drift)).withColumn(
        time, from_micros("last")
    )
    hours = last_per_key(in_hour.select(*hour, *_SUMMARY_FIELDS), hour, ["last"])
    before = F.lag(F.struct(*_SUMMARY_FIELDS)).over(
        Window.partitionBy(*key).orderBy("_hour")
    )
    earlier_hours = _prefix_scan(hours, key, drift).select(
        *hour, before.alias("_before")
    )

    own = {name: F.col(name) for name in _SUMMARY_FIELDS}
    joined = _combine_summaries(
        {name: F.col("_before")[name] for name in _SUMMARY_FIELDS}, own, drift
    )
    whole = {name: F.coalesce(joined[name], own[name]) for name in _SUMMARY_FIELDS}
    kept = [name for name in rows.columns if name not in _SUMMARY_FIELDS]
    return (
        attach(in_hour, earlier_hours, hour)
        .select(*kept, *alias_columns(whole))
        .select(
            *kept,
            F.expr("gain * evidence / precision + shift AS estimate"),
            F.expr("gain * gain / precision + spread AS variance"),
        )
    )


def _combine_summaries(earlier: Mapping, later: Mapping, drift: float) -> dict:
    """The summary of two adjacent stretches. It works on arrays and on columns alike."""
    spread = earlier["spread"] + (later["first"] - earlier["last"]) * drift
    damping = 1 / (1 + spread * later["precision"])
    forward = later["gain"] * damping
    backward = earlier["gain"] * damping
    surprise = later["evidence"] - later["precision"] * earlier["shift"]
    return {
        "first": earlier["first"],
        "last": later["last"],
        "gain": forward * earlier["gain"],
        "shift": forward * (earlier["shift"] + spread * later["evidence"])
        + later["shift"],
        "spread": forward * later["gain"] * spread + later["spread"],
        "precision": backward * earlier["gain"] * later["precision"]
        + earlier["precision"],
        "evidence": backward * surprise + earlier["evidence"],
    }


def _prefix_scan(summaries: DataFrame, key: Sequence[str], drift: float) -> DataFrame:
    """Extend each summary back to the start of its key."""
    place = F.row_number().over(Window.partitionBy(*key).orderBy("first")) - 1
    numbered = summaries.withColumn("_place", place).sortWithinPartitions(*key, "first")
    return numbered.mapInArrow(partial(_prefix_scan_batches, drift), summaries.schema)


def _prefix_scan_batches(
    drift: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Double every row's reach until it meets its key's start, for all keys of a batch at once."""
    carried = None
    for batch in batches:
        columns = dict(zip(batch.column_names, batch.columns))
        place = np.array(columns.pop("_place"))
        index = np.arange(len(batch))
        fields = {name: np.array(columns[name]) for name in _SUMMARY_FIELDS}
        reach = 1
        while len(rows := index[np.minimum(place, index) >= reach]):
            _extend_summaries(fields, rows, _take_rows(fields, rows - reach), drift)
            reach *= 2
        if place[0] > 0:
            _extend_summaries(fields, index[place > index], carried, drift)
        carried = _take_rows(fields, -1)
        yield pa.record_batch(columns | fields)


def _take_rows(fields: Mapping[str, np.ndarray], rows: np.ndarray | int) -> dict:
    return {name: values[rows] for name, values in fields.items()}


def _extend_summaries(
    fields: Mapping, rows: np.ndarray, earlier: Mapping, drift: float
) -> None:
    for name, values in _combine_summaries(
        earlier, _take_rows(fields, rows), drift
    ).items():
        fields[name][rows] = values
