"""Trips, level shifts, chart points, quantiles, activity and streamed means against plain restatements on invented rows."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from plcgrid.operators import activity, condition, quantiles
from plcgrid.operators.readings import READINGS_DDL
from plcgrid.plans import queries

from .compare import diff
from .test_condition_and_landings import at, buckets_of, rows_of, time_text

TEMP, LAMP = ("S", "P1", "Eng", "I", "Temp"), ("S", "P1", "Lamp", "D1", None)


# --- trips ------------------------------------------------------------------------


def test_trips_do_not_overlap(spark):
    temp = [10, 11] * 150
    for alarm in (20, 21, 40, 60, 120, 200):
        temp[alarm] = 999
    lamp = [1] * 300
    lamp[30:35] = [0] * 5  # off at 30, on at 35: the trip of alarm 20; alarm 21 belongs to it
    lamp[45:55] = [0] * 10  # alarm 40
    lamp[60:62] = [0] * 2  # an off at the alarm itself doesn't count
    lamp[130] = 0  # the first off after alarms 60 and 120
    found = condition.alarm_sequences(buckets_of(spark, {TEMP: temp, LAMP: lamp}), 300)
    want = [(at(5 * a), at(5 * b), at(5 * c), 5 * (c - a)) for a, b, c in [(20, 30, 35), (40, 45, 55), (120, 130, 131)]]
    assert rows_of(found, "alarm_at", "off_at", "on_at", "seconds") == sorted(want, key=repr)


def test_random_trips_equal_a_plain_scan(spark):
    rng = random.Random(2)
    series = {}
    for plc in range(12):
        values = [rng.choice([10, 11]) for _ in range(400)]
        for i in rng.sample(range(400), 12):
            values[i] = 500
        series["S", f"P{plc}", "Eng", "I", "Temp"] = values
        for name in ("a", "b"):
            series["S", f"P{plc}", "Lamp", "D1", name] = [int(rng.random() < 0.9) for _ in range(400)]
    want = []
    for plc in range(12):
        inputs = [series["S", f"P{plc}", "Lamp", "D1", name] for name in ("a", "b")]
        changed = {s: sorted({i for v in inputs for i in range(1, 400) if v[i] == s != v[i - 1]}) for s in (0, 1)}
        last = -1
        for alarm in (i for i, v in enumerate(series["S", f"P{plc}", "Eng", "I", "Temp"]) if v == 500):
            off = next((i for i in changed[0] if i > alarm), 999)
            on = next((i for i in changed[1] if i > off), None)
            if alarm > last and on is not None and 5 * (on - alarm) <= 60:
                want.append((f"P{plc}", at(5 * alarm), at(5 * off), at(5 * on)))
                last = on
    found = condition.alarm_sequences(buckets_of(spark, series), 60)
    assert len(want) > 20
    assert rows_of(found, "plc_name", "alarm_at", "off_at", "on_at") == sorted(want, key=repr)


# --- level shifts -------------------------------------------------------------------


def _cut_plainly(values: list[int], least: int, gain: Fraction) -> list[int]:
    def spread(run):
        return sum(Fraction(v) ** 2 for v in run) - Fraction(sum(run)) ** 2 / len(run)

    n, best = len(values), None
    if len(set(values)) == 1:
        return []
    for k in range(n // least):
        for cut in combinations(range(least, n - least + 1), k):
            runs = list(zip((0, *cut), (*cut, n)))
            if all(b - a >= least for a, b in runs):
                cost = sum(spread(values[a:b]) for a, b in runs) + gain * k * spread(values)
                best = min(best or (cost, k, cut), (cost, k, cut))
    return list(best[2]) if best else []


# --- chart points -------------------------------------------------------------------


def _chart_plainly(t: list[int], v: list[int], n: int) -> list[int]:
    size = len(v)
    if size <= n:
        return list(range(size))
    kept = {0, size - 1, v.index(min(v)), v.index(max(v))}
    rest = [i for i in range(size) if i not in kept]
    each, more = divmod(len(rest), n - 4)
    groups, a = [], 0
    for g in range(n - 4):
        b = a + each + (g < more)
        groups.append(rest[a:b])
        a = b
    before = 0
    for g, group in enumerate(groups):
        after = groups[g + 1] if g + 1 < len(groups) else [size - 1]
        x, y = Fraction(sum(t[i] for i in after), len(after)), Fraction(sum(v[i] for i in after), len(after))
        area = lambda i: abs((t[before] - x) * (v[i] - v[before]) - (t[before] - t[i]) * (y - v[before]))
        before = max(group, key=lambda i: (area(i), -i))
        kept.add(before)
    return sorted(kept)


# --- quantiles ----------------------------------------------------------------------


def _within_one_percent(values: list[int], share: float, found: int) -> bool:
    n = len(values)
    return found in values and sum(v < found for v in values) <= (share + 0.01) * n and sum(v <= found for v in values) >= (share - 0.01) * n


def test_a_summary_does_not_grow_with_its_readings(spark):
    rows = spark.range(400_000).select(F.lit("S.P.U_I_T").alias("name"), F.lit(time_text(0)).alias("time"), (F.col("id") * 7919 % 400_009).cast("string").alias("value"))
    summary = quantiles.hourly_summaries(rows).selectExpr("readings", "octet_length(sketch) AS size").first()
    assert summary.readings == 400_000 and summary.size < 64_000


# --- activity -----------------------------------------------------------------------


def test_periods_end_after_more_than_the_silence(spark):
    times = {"S.P1.U_I_a": [0, 599, 1199, 1800], "S.P1.U_I_b": [600], "S.P2.U_I": [0, 0, 700], "S..U_I": [5], "S": [9]}
    raw = spark.createDataFrame([(name, time_text(t), "1") for name, ts in times.items() for t in ts], READINGS_DDL)
    found = activity.running_periods(raw, 600)
    assert rows_of(found, "plc_name", "started_at", "ended_at", "seconds", "readings", "series") == sorted(
        [("P1", at(0), at(1199), 1199, 4, 2), ("P1", at(1800), at(1800), 0, 1, 1), ("P2", at(0), at(0), 0, 2, 1), ("P2", at(700), at(700), 0, 1, 1), ("", at(5), at(5), 0, 1, 1)],
        key=repr,
    )


def test_a_state_holds_until_the_next_one(spark):
    raw = [("S.P1.Lamp_D1", 0, "1"), ("S.P1.Lamp_D1", 400, "0"), ("S.P1.Zoo_D1_x", 400, "5"), ("S.P1.Zoo_D1_x", 410, "99999999999"), ("S.P2.Lamp_D1", 0, "8")]
    raw += [("S.P1.U_I_T", t, "2.5") for t in (-5, 0, 399, 400, 7000, 7000)] + [("S..U_I_T", 9, "1")]
    found = activity.state_at_reading(spark.createDataFrame([(n, time_text(t), v) for n, t, v in raw], READINGS_DDL))
    none, first, last = (None, None, None, None), (1, at(0), "Lamp", None), (5, at(400), "Zoo", "x")
    want = [(at(-5), *none), (at(0), *first), (at(399), *first), (at(400), *last), (at(7000), *last), (at(7000), *last), (at(9), *none)]
    assert rows_of(found, "reading_date", "state", "state_at", "state_sub_system_name", "state_attribute") == sorted(want, key=repr)


# --- streamed bucket means ------------------------------------------------------------

# Landings of readings made up for the test; the newest time after landing 2 is second 100.
LANDINGS = [
    ("1", "S.P.U_I", time_text(50), "10"),
    ("1", "S.P.U_I", time_text(3), "1"),
    ("2", "S.P.U_I", time_text(100), "4"),
    ("2", "S.P.U_I", time_text(24), "3"),  # 50 - 20 = 30: its bucket ended at 25
    ("2", "S.P.U_I", time_text(30), "3"),
    ("3", "S.P.U_I", time_text(79), "5"),  # 100 - 20 = 80: its bucket ended at 80
    ("3", "S.P.U_I", time_text(80), "99999999999"),
    ("3", "S.P.U_I_x", time_text(101), "5"),
    ("3", "S.P.U_Q", time_text(900), "5"),
    ("3", None, time_text(900), "5"),
]
