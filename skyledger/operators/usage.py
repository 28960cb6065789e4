"""How the dashboard is used: filters picked together, changes within sessions and the wait for stored answers."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import deal_ranges, latest
from .selection import SELECTION_LISTS, normalized_requests

CONTROLS = [*SELECTION_LISTS.values(), "min_route_volume"]


def filter_changes_per_session(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per dashboard control, how often users changed it from one request of a session to the next.

    Selections are compared as applied, so reordering or repeating a list's items is no change.
    Every control has a row, also without any change. One session may hold most requests, so sessions
    are dealt over many tasks.
    """
    asked = normalized_requests(requests).join(sessions.where("session_id IS NOT NULL"), "request_id")
    order = ["requested_at", "request_id"]
    moves = latest(deal_ranges(asked, ["session_id"], order), order, F.struct(*CONTROLS), "before", before=True)
    controls = [
        F.struct(F.lit(c).alias("control"), (~F.col(c).eqNullSafe(F.col("before")[c])).alias("changed"), F.col(c).isNull().alias("empty"))
        for c in CONTROLS
    ]
    moves = moves.where("before IS NOT NULL").select("session_id", "user_id", F.inline(F.array(*controls)))
    changed = F.col("changed")
    counted = moves.groupBy("control").agg(
        F.count_if(changed).alias("changes"),
        F.count_if(changed & F.col("empty")).alias("cleared"),
        F.count_distinct(F.when(changed, F.col("session_id"))).alias("sessions"),
        F.count_distinct(F.when(changed, F.col("user_id"))).alias("users"),
        (F.count_if(changed) / F.count(F.lit(1))).alias("change_share"),
    )
    every = requests.sparkSession.createDataFrame([(c,) for c in CONTROLS], "control string")
    return every.join(counted, "control", "left").fillna(0, ["changes", "cleared", "sessions", "users"])


def request_answer_latency(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per micro-batch, the requests it answered first, its repeated answers and the wait in seconds.

    ``answers`` is the log of the request stream. Requests without an answer are counted in a row
    without a batch; answers to unknown requests are left out.
    """
    asked = requests.select("request_id", "requested_at")
    # One row per request and batch first: a request answered over and over stays small.
    written = answers.groupBy("request_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("answered_at", "answer_id")).alias("first")
    )
    earliest = F.min("first").over(Window.partitionBy("request_id"))
    written = asked.join(written.withColumn("is_first", F.col("first") == earliest), "request_id", "left")
    seconds = (F.unix_micros("first.answered_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    unanswered = F.col("n").isNull()
    return written.groupBy("batch_id").agg(
        F.count_if(unanswered | F.col("is_first")).alias("requests"),
        F.coalesce(F.sum(F.col("n") - F.col("is_first").cast("long")), F.lit(0)).alias("repeats"),
        F.avg(F.when(F.col("is_first"), seconds)).alias("avg_latency"),
        F.max(F.when(F.col("is_first"), seconds)).alias("max_latency"),
    )


def filters_used_together(requests: DataFrame, min_share: float = 0.01, min_requests: int = 3) -> DataFrame:
    """Sets of two or more filter values that many requests contain together.

    ``share`` is the part of all requests that contain the set, ``lift`` how many times more often its values meet
    than if users picked each on its own. Found by frequent-pattern growth, which never lists rare sets.
    """
    def picked(name: str) -> Column:
        values = F.coalesce(F.col(name).cast("array<string>"), F.array().cast("array<string>"))
        return F.transform(values, lambda value: F.concat(F.lit(f"{name}="), value))

    baskets = normalized_requests(requests).select(F.concat(*map(picked, SELECTION_LISTS.values())).alias("items"))
    total = requests.count()
    least = max(min_requests, math.ceil(round(min_share * total, 6)))
    schema = "filters array<string>, requests long, share double, lift double"
    if total < least:
        return requests.sparkSession.createDataFrame([], schema)
    # Half a request less than the least number, so that rounding can't lose a set.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    found = found.select(F.array_sort("items").alias("filters"), F.col("freq").alias("requests")).where(F.col("requests") >= least)
    found = found.withColumn("share", F.col("requests") / total)
    single = found.where(F.size("filters") == 1).select(F.col("filters")[0].alias("value"), F.col("share").alias("own_share"))
    values = found.where(F.size("filters") > 1).withColumn("value", F.explode("filters")).join(single, "value")
    return values.groupBy("filters", "requests", "share").agg(F.product("own_share").alias("apart")).select(
        "filters", "requests", "share", (F.col("share") / F.col("apart")).alias("lift")
    )
