"""Condition monitoring on bucket means: digital states, outliers and sensors that move together.

Input of every function are the bucket means of series (KEY, ``round_ts``,
``avg_value``) without buckets that hold no value; see
:func:`plcgrid.plans.pipeline.valued_buckets`. Sums of squares and products are
kept as whole numbers, so results don't depend on row order, and adding a
constant to a series changes neither its outliers nor its correlations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.functions.columns import KEY, epoch_seconds, round_half_up

# The parts of a series key that tell the sensors of one controller apart.
SENSOR = ("sub_system_name", "reading_type", "reading_attribute")


def digital_state_intervals(buckets: DataFrame) -> DataFrame:
    """Intervals of unchanged state per series, each lasting until the next one starts.

    The last interval of a series ends at its last bucket, so it may last 0
    seconds. All windows share the partitioning of the bucket rows.
    """
    series = Window.partitionBy(*KEY)
    in_time = series.orderBy("round_ts")
    before = F.lag("avg_value").over(in_time)
    starts = buckets.select(
        *KEY,
        F.col("round_ts").alias("started_at"),
        F.col("avg_value").alias("state"),
        (before.isNull() | (before != F.col("avg_value"))).alias("_starts"),
        F.row_number().over(in_time).alias("_n"),
        F.max("round_ts").over(series).alias("_last"),
        F.count(F.lit(1)).over(series).alias("_all"),
    ).where("_starts")
    by_start = series.orderBy("started_at")
    ended_at = F.coalesce(F.lead("started_at").over(by_start), F.col("_last"))
    following = F.coalesce(F.lead("_n").over(by_start).cast("long"), F.col("_all") + 1)
    return starts.select(
        *KEY, "started_at", ended_at.alias("ended_at"), "state", (following - F.col("_n")).alias("buckets")
    ).withColumn("seconds", epoch_seconds("ended_at") - epoch_seconds("started_at"))


def _whole(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def _covariance_sum(n: Column, xy: Column, x: Column, y: Column) -> Column:
    # n times the sum of (x - mean x) * (y - mean y), from whole sums.
    return (_whole(n) * xy - _whole(x) * _whole(y)).cast("double")


def sensor_outliers(buckets: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Buckets whose mean lies more than ``threshold`` standard deviations from the series' own mean.

    ``series_stddev`` is the sample standard deviation over the series'
    buckets. Series with one bucket or equal values throughout have no outliers.
    """
    series = Window.partitionBy(*KEY)
    x = F.col("avg_value").cast("long")
    summed = buckets.select(
        *KEY,
        "round_ts",
        "avg_value",
        F.count(F.lit(1)).over(series).alias("_n"),
        F.sum(x).over(series).alias("_x"),
        F.sum(_whole(x * x)).over(series).alias("_xx"),
    ).where("_n > 1")
    n = F.col("_n")
    spread = _covariance_sum(n, F.col("_xx"), F.col("_x"), F.col("_x"))
    distance = (n * x - F.col("_x")).cast("double") / n
    return (
        summed.withColumn("series_mean", F.col("_x") / n)
        .withColumn("series_stddev", F.sqrt(spread / (n * (n - 1))))
        .withColumn("_distance", distance)
        .where((F.col("series_stddev") > 0) & (F.abs("_distance") > F.lit(float(threshold)) * F.col("series_stddev")))
        .withColumn("score", F.col("_distance") / F.col("series_stddev"))
        .select(*KEY, "round_ts", "avg_value", "series_mean", "series_stddev", "score")
    )


def sensor_correlation(buckets: DataFrame, min_buckets: int = 30) -> DataFrame:
    """Pearson correlation of every two sensors of a controller over the buckets both have.

    Pairs with fewer than ``min_buckets`` shared buckets are left out; the
    correlation is null if either sensor never changes in them. Sensors are
    matched per controller and bucket, so a join key holds at most one row for
    each sensor of a controller, and pairs are summed up before they are shuffled.
    """
    where = ("site_name", "plc_name")
    points = buckets.where(F.col("site_name").isNotNull() & F.col("plc_name").isNotNull())
    side = lambda sensor, value: points.select(
        *where, "round_ts", F.struct(*SENSOR).alias(sensor), F.col("avg_value").cast("long").alias(value)
    )
    x, y = F.col("x"), F.col("y")
    sums = (
        side("a", "x")
        .join(side("b", "y"), [*where, "round_ts"])
        .where(F.col("a") < F.col("b"))
        .groupBy(*where, "a", "b")
        .agg(
            F.count(F.lit(1)).alias("buckets"),
            F.sum(x).alias("sx"),
            F.sum(y).alias("sy"),
            F.sum(_whole(x * x)).alias("sxx"),
            F.sum(_whole(y * y)).alias("syy"),
            F.sum(_whole(x * y)).alias("sxy"),
        )
        .where(F.col("buckets") >= min_buckets)
    )
    spread = lambda products, one, other: _covariance_sum(F.col("buckets"), F.col(products), F.col(one), F.col(other))
    scale = F.sqrt(spread("sxx", "sx", "sx")) * F.sqrt(spread("syy", "sy", "sy"))
    correlation = F.when(scale > 0, round_half_up(spread("sxy", "sx", "sy") / scale, 4))
    return sums.select(
        *where,
        *[F.col(f"a.{c}").alias(f"{c}_a") for c in SENSOR],
        *[F.col(f"b.{c}").alias(f"{c}_b") for c in SENSOR],
        "buckets",
        correlation.alias("correlation"),
    )


def alarm_sequences(buckets: DataFrame, limit_seconds: int = 900) -> DataFrame:
    """Trips: a sensor's outlier, then a digital input going to 0, then one going to 1, within ``limit_seconds``.

    An input's first state is no event, as nothing changed. Alarms are tried in
    time order, and none that falls into an earlier sequence starts another.
    Both next events of every alarm come from running minima over the
    controller's events, which are few. Only alarms whose sequences overlap
    are then gone through one by one; they are at most one per bucket of time.
    """
    where = ("site_name", "plc_name")
    events_of = lambda rows, at, kind: rows.select(*where, epoch_seconds(at).alias("t"), F.lit(kind).alias("kind"))
    alarms = events_of(sensor_outliers(buckets).where("reading_type != 'D1'"), "round_ts", "alarm").distinct()
    series = Window.partitionBy(*KEY)
    changes = digital_state_intervals(buckets.where("reading_type = 'D1'")).withColumn("_first", F.min("started_at").over(series))
    changes = changes.where("started_at > _first")
    events = alarms
    for state, kind in ((0, "off"), (1, "on")):
        events = events.unionByName(events_of(changes.where(F.col("state") == state), "started_at", kind))
    events = events.where(F.col("site_name").isNotNull() & F.col("plc_name").isNotNull())

    # In falling time, the frame holds everything strictly later.
    later = Window.partitionBy(*where).orderBy(-F.col("t")).rangeBetween(Window.unboundedPreceding, -1)
    following = events.withColumn("on", F.min(F.when(F.col("kind") == "on", F.col("t"))).over(later))
    trip = F.min(F.when(F.col("kind") == "off", F.struct(F.col("t").alias("off"), "on"))).over(later)
    trips = following.withColumn("trip", trip).where("kind = 'alarm'").select(*where, "t", "trip.off", "trip.on")
    trips = trips.where(F.col("on") - F.col("t") <= limit_seconds)

    in_time = Window.partitionBy(*where).orderBy("t")
    ended = F.max("on").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.sum(F.when(F.col("t") <= F.col("_ended"), 0).otherwise(1)).over(in_time)
    overlapping = trips.withColumn("_ended", ended).withColumn("_group", apart).groupBy(*where, "_group")
    found = overlapping.agg(F.array_sort(F.collect_list(F.struct("t", "off", "on"))).alias("trips"))
    none = F.slice("trips", 1, 0)
    free = lambda taken, x: (F.size(taken) == 0) | (x["t"] > F.get(taken, F.size(taken) - 1)["on"])
    taken = F.aggregate("trips", none, lambda taken, x: F.when(free(taken, x), F.array_append(taken, x)).otherwise(taken))
    moment = lambda name: F.timestamp_seconds(F.col(f"x.{name}"))
    return found.select(*where, F.explode(taken).alias("x")).select(
        *where,
        moment("t").alias("alarm_at"),
        moment("off").alias("off_at"),
        moment("on").alias("on_at"),
        (F.col("x.on") - F.col("x.t")).alias("seconds"),
    )
