"""Test the generic operators against naive Python reference implementations."""

import math
import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from depotwatch.functions.clock import MINUTE, SECOND, bucket
from depotwatch.functions.integers import floor_div
from depotwatch.functions.moments import WIDE_DECIMAL, Moments
from depotwatch.operators import timeline
from depotwatch.operators.clipping import sigma_clip
from depotwatch.operators.components import connected_components
from depotwatch.operators.medians import (
    compute_medians,
    compute_percentiles,
    with_peer_median,
)
from depotwatch.operators.numbering import with_row_number
from depotwatch.operators.overlap import group_similar_sets
from depotwatch.operators.skew import find_skewed_keys
from depotwatch.operators.spans import aggregate_spans, count_overlapping
from depotwatch.operators.throttle import throttle
from depotwatch.scratch import Scratch
from tests.support import at, collect_multiset, collect_rows


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.mark.parametrize("width", [None, MINUTE], ids=["whole", "sliced"])
def test_timeline_scan(spark, draw, width):
    rows = [
        (key, position * 7 * SECOND, draw.choice([None, None, draw.randint(-9, 9)]))
        for key, size in (("long", 120), ("short", 2))
        for position in draw.sample(range(-200, 200), size)
    ]
    expected = []
    for key, position, value in rows:
        positions = [pos for k, pos, _ in rows if k == key]
        non_null = sorted((pos, v) for k, pos, v in rows if k == key and v is not None)
        preceding = [v for pos, v in non_null if pos < position]
        neighbours = (
            max((pos for pos in positions if pos < position), default=None),
            min((pos for pos in positions if pos > position), default=None),
        )
        running_aggs = (
            next(reversed(preceding), None),
            sum(preceding),
            max(preceding, default=None),
        )
        expected.append(
            (
                key,
                position,
                value,
                *neighbours,
                *running_aggs,
                sum(v for _, v in non_null) if non_null else None,
            )
        )

    aggs = {
        name: getattr(timeline, name)("position") for name in ("previous", "following")
    }
    aggs |= {
        name: getattr(timeline, name)("value")
        for name in ("last_known", "sum_before", "max_before", "total")
    }
    df = spark.createDataFrame(rows, "key STRING, position BIGINT, value INT")
    key_timeline = timeline.Timeline(
        ["key"], "position", floor_div(F.col("position"), width) if width else None
    )
    assert collect_multiset(key_timeline.scan(df, **aggs)) == Counter(expected)


@pytest.mark.parametrize("width", [None, MINUTE], ids=["whole", "sliced"])
def test_trailing_sums_of_max_value_per_timestamp(spark, draw, width):
    rows = [
        (key, draw.randrange(-40, 40) * 10, draw.randint(-9, 9))
        for key in ["long"] * 150 + ["short"]
    ]
    max_values = {(key, time): value for key, time, value in sorted(rows)}
    expected = [
        (
            key,
            at(time),
            value,
            sum(
                max_values.get((key, earlier), 0) for earlier in range(time - 150, time)
            ),
        )
        for (key, time), value in max_values.items()
    ]
    df = spark.createDataFrame(
        [(k, at(time), v) for k, time, v in rows],
        "key STRING, time TIMESTAMP, value INT",
    )
    key_timeline = timeline.Timeline(
        ["key"], "time", bucket("time", width) if width else None
    )
    result = key_timeline.trailing_sums(
        key_timeline.greatest(df, "value"), 150 * SECOND, total=F.col("value")
    )
    assert sorted(collect_rows(result)) == expected


def test_skew_detection_flags_large_groups_or_all_groups_when_too_many(spark):
    df = spark.range(5000).select(F.greatest("id", F.lit(100)).alias("key"))
    assert collect_multiset(df.filter(find_skewed_keys(df, ["key"], limit=100))) == {
        (100,): 101
    }
    assert find_skewed_keys(df, ["key"], limit=101) is None
    duplicated_df = df.union(df.filter("key > 200"))
    assert duplicated_df.filter(
        ~find_skewed_keys(duplicated_df, ["key"], limit=1)
    ).isEmpty()


def test_large_group_is_skewed_only_if_it_would_cause_a_straggler(spark):
    uniform_df = spark.range(2_000_000).selectExpr("id % 10 AS key")
    assert find_skewed_keys(uniform_df, ["key"]) is None
    skewed_df = uniform_df.selectExpr("greatest(key, 2) AS key")
    assert collect_rows(
        skewed_df.filter(find_skewed_keys(skewed_df, ["key"])).distinct()
    ) == [(2,)]


def test_medians(spark, either_grouping, draw):
    groups = {
        size: [draw.randint(-4, 4) * MINUTE // 3 for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 30, 31)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = compute_medians(
        spark.createDataFrame(rows, "key INT, value BIGINT"), ["key"], "value"
    )
    assert sorted(collect_rows(result)) == [
        (key, key, statistics.median(values)) for key, values in groups.items()
    ]


def test_percentiles(spark, either_grouping, draw):
    extremes = [-(2**31), 2**31 - 1]
    groups = {
        size: sorted(draw.choices([*extremes, *range(40)], k=size))
        for size in (1, 2, 20, 100, 101)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = compute_percentiles(
        spark.createDataFrame(rows, "key INT, value INT"),
        ["key"],
        "value",
        [1, 50, 95, 100],
    )
    assert sorted(collect_rows(result)) == [
        (
            size,
            size,
            *(
                values[math.ceil(Fraction(size * percent, 100)) - 1]
                for percent in (1, 50, 95, 100)
            ),
        )
        for size, values in groups.items()
    ]


def test_peer_medians(spark, either_grouping, draw):
    rows = [
        (size, member, draw.randint(0, 9) / 2)
        for size in range(1, 12)
        for member in range(size)
    ]
    expected = []
    for key, member, value in rows:
        peers = [v for k, m, v in rows if k == key and m != member]
        expected.append(
            (
                key,
                member,
                value,
                len(peers),
                statistics.median(peers) if peers else None,
            )
        )
    result = with_peer_median(
        spark.createDataFrame(rows, "key INT, member INT, own DOUBLE"), ["key"], "own"
    )
    assert sorted(collect_rows(result)) == expected


def test_row_number_splits_ties_across_partitions(spark, split_groups, draw):
    values = [draw.randint(0, 9) for _ in range(20)] + [5] * 200
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = with_row_number(
            spark.createDataFrame(values, "int"), [F.desc("value")], "place"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collect_rows(numbered) == list(
        enumerate(sorted(values, reverse=True), start=1)
    )
    assert max(collect_multiset(numbered, F.spark_partition_id()).values()) < 200


def test_aggregate_spans_for_all_intervals(spark, either_grouping, draw):
    events = [(draw.randrange(-2, 42) * 20, draw.randint(1, 99)) for _ in range(80)]
    spans = list(
        enumerate((start * 40, end * 40) for start, end in combinations(range(20), 2))
    )
    result = aggregate_spans(
        spark.createDataFrame(
            [(span_id, "k", at(start), at(end)) for span_id, (start, end) in spans],
            "id INT, key STRING, span_start TIMESTAMP, span_end TIMESTAMP",
        ),
        spark.createDataFrame(
            [("k", at(time), value, value) for time, value in events],
            "key STRING, event_time TIMESTAMP, total INT, peak INT",
        ),
        "key",
        "id",
        sums=["total"],
        maxima=["peak"],
    )
    span_values = {
        span_id: [value for time, value in events if start <= time < end]
        for span_id, (start, end) in spans
    }
    expected = [
        (span_id, sum(values) or None, max(values, default=None))
        for span_id, values in span_values.items()
    ]
    assert sorted(collect_rows(result)) == expected


def test_count_overlapping_for_all_periods(spark, either_grouping, draw):
    spans = [
        (draw.randrange(12) * 40, draw.choice([None, *range(0, 480, 40)]))
        for _ in range(60)
    ]
    periods = [
        (first * 40, last * 40) for first in range(-1, 13) for last in range(first, 13)
    ]
    result = count_overlapping(
        spark.createDataFrame(
            [("k", *map(at, period)) for period in periods],
            "key STRING, a TIMESTAMP, b TIMESTAMP",
        ),
        spark.createDataFrame(
            [
                ("k", at(start), None if end is None else at(end))
                for start, end in spans
            ],
            "key STRING, span_start TIMESTAMP, span_end TIMESTAMP",
        ),
        "key",
        "a",
        "b",
        "spans",
    )
    covered_seconds = [
        set(range(start, 1000 if end is None else end)) for start, end in spans
    ]
    assert sorted(collect_rows(result)) == [
        (
            "k",
            at(first),
            at(last),
            sum(
                not span.isdisjoint(range(first, last + 1)) for span in covered_seconds
            ),
        )
        for first, last in periods
    ]


def test_throttle(spark, either_grouping, scratch, draw):
    series = {
        "dense": sorted(draw.sample(range(1500), 700)),
        "bursts": sorted(draw.sample(range(0, 9000, 10), 200)),
        "on the minute": list(range(0, 600, 60)),
        "on the half": list(range(0, 600, 30)),
        "once": [5],
    }
    expected = []
    for key, times in series.items():
        cooldown_end = 0
        for time in times:
            if time >= cooldown_end:
                cooldown_end = time + 60
                expected.append(
                    (key, at(time), sum(time < other < cooldown_end for other in times))
                )
    rows = [(key, at(time)) for key, times in series.items() for time in times]
    events = spark.createDataFrame(rows, "key STRING, event_time TIMESTAMP")
    assert collect_multiset(throttle(events, ["key"], MINUTE, scratch)) == Counter(
        expected
    )


def is_outlier(counts, value):
    n, total, sum_squares = (
        sum(count * x**power for x, count in counts.items()) for power in range(3)
    )
    return (n * value - total) ** 2 > 9 * (n * sum_squares - total * total)


def test_outlier_detection_is_exact_at_any_scale(spark):
    # A value making up 10% of the readings is exactly three standard deviations from the mean,
    # so adding or removing one baseline reading moves it to either side of the threshold.
    cases = [
        ({baseline: 9 * scale + delta, candidate: scale}, candidate)
        for baseline, candidate in (
            (70, 71),
            (-5, -90),
            (2**31 - 2, 2**31 - 1),
            (-(2**31), 2**31 - 1),
        )
        for scale in (1, 1000, 10**13)
        for delta in (-1, 0, 1)
    ]
    rows = [
        (
            *(
                str(sum(count * x**power for x, count in counts.items()))
                for power in range(3)
            ),
            value,
        )
        for counts, value in cases
    ]
    moments = Moments(
        F.col("n").cast("long"),
        F.col("s").cast(WIDE_DECIMAL),
        F.col("q").cast(WIDE_DECIMAL),
    )
    df = spark.createDataFrame(rows, "n STRING, s STRING, q STRING, value INT")
    assert collect_rows(df, moments.is_outlier(F.col("value"), 3)) == [
        (is_outlier(*case),) for case in cases
    ]


def test_sigma_clipping_iterates_until_convergence(spark, either_grouping):
    groups = {
        "peeled": [0, 1, 2, 3] * 10 + [30**power for power in range(1, 5)],
        "borderline": [70] * 9 + [80],
        "constant": [5] * 20 + [900],
        "single": [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = sigma_clip(
        spark.createDataFrame(rows, "key STRING, reading INT"), ["key"], "reading", 3
    )
    actual = {key: stats for key, *stats in collect_rows(result)}
    for key, values in groups.items():
        inliers = values
        while (
            clipped := [
                value for value in inliers if not is_outlier(Counter(inliers), value)
            ]
        ) != inliers:
            inliers = clipped
        expected = [
            len(inliers),
            len(values) - len(inliers),
            statistics.mean(inliers),
            statistics.pstdev(inliers),
        ]
        assert actual[key] == pytest.approx(expected)


def test_group_similar_sets(spark, either_grouping, scratch, draw):
    sets = [
        (draw.choice("xy"), i, 1 + i % 3, draw.sample(range(70), i % 17))
        for i in range(90)
    ]
    sets += [
        ("long", 90 + i, 1, list(range(3000 * i, 3000 * i + 4499 + i)))
        for i in range(4)
    ]
    links, components = Counter(), {set_id: {set_id} for _, set_id, _, _ in sets}
    for (left_scope, left, left_weight, left_items), (
        right_scope,
        right,
        right_weight,
        right_items,
    ) in combinations(sets, 2):
        if (
            left_scope == right_scope
            and (overlap := len({*left_items} & {*right_items})) >= 3
            and 5 * overlap >= len({*left_items, *right_items})
        ):
            links.update({left: right_weight, right: left_weight})
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    df = spark.createDataFrame(
        sets, "scope STRING, id INT, weight INT, items ARRAY<INT>"
    )
    result = group_similar_sets(df, 3, Fraction(1, 5), scratch)
    expected = [
        (set_id, min(members), links[set_id]) for set_id, members in components.items()
    ]
    assert sorted(collect_rows(result, "id", "component", "links")) == expected


def test_connected_components_of_long_chains_cliques_and_loops(spark, scratch, draw):
    chains = [list(range(100)), draw.sample(range(100, 200), 100)]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges += [*combinations(range(200, 206), 2), (301, 300), (300, 301), (400, 400)]
    result = connected_components(
        spark.createDataFrame(edges, "left INT, right INT"), scratch
    )
    assert sorted(collect_rows(result)) == [
        (node, node // 100 * 100) for node in [*range(206), 301] if node % 100
    ]
