"""Alerts for new lowest fares, over a stream of snapshots.

A series is one route and flight date.  Spark keeps a single number per series in its checkpointed state
store: the lowest fare that has arrived so far.  A snapshot with a lower fare raises an alert.

Snapshots must land in order of ``landed_at``.  Within a micro-batch each series is put into that order, so
it doesn't matter how the stream is cut into batches.  State, offsets and the alerts' file log are committed
together, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farelens.operators.search_fares import SERIES, search_fares

ALERTS = "source_path string, origin string, destination string, flight_date date, price double, previous_low double"


def new_lows(series: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The arriving searches of one series whose fare is below all before it; ``state`` holds the lowest fare so far."""
    arrived = pd.concat(list(rows)).sort_values(["landed_at", "source_path"])
    low = state.get[0] if state.exists else np.inf
    lows = np.minimum.accumulate(np.append(low, arrived["fare"]))
    if lows[-1] < low:
        state.update((float(lows[-1]),))
    arrived = arrived.assign(previous_low=lows[:-1]).rename(columns={"fare": "price"})
    lower = (arrived["price"] < arrived["previous_low"]) & np.isfinite(arrived["previous_low"])
    yield arrived.loc[lower, ["source_path", *SERIES, "price", "previous_low"]]


def fare_alerts(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot of the stream whose fare is below all earlier ones of its series.

    Snapshots without a fare or a readable flight date raise no alert and change nothing.  The first fare of a
    series raises none, nor does an equal one.  A missing origin or destination is a value like any other.
    """
    priced = search_fares(snapshots, "landed_at").where("fare is not null and flight_date is not null")
    return priced.drop("searched_at").groupBy(*SERIES).applyInPandasWithState(
        new_lows, ALERTS, "fare double", "append", GroupStateTimeout.NoTimeout)


def start_fare_alerts(snapshots: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the stream; alerts are appended to the Parquet table ``output``.

    ``trigger`` is as for ``DataStreamWriter.trigger``; by default all that has landed is processed.
    """
    return (fare_alerts(snapshots).writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def run_fare_alerts(spark: SparkSession, landed: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Process everything landed since the last run and read all alerts."""
    start_fare_alerts(landed, output, checkpoint).awaitTermination()
    return spark.read.schema(ALERTS).parquet(output)
