import random

import pytest

from brewatlas.operators import sliding, updates
from brewatlas.plans.checkins import active_cities_estimate
from brewatlas.plans.shared_sql import HISTORY_CTES
from tests import brute_force
from tests.support import frame, collect_rows

CHECKINS_SCHEMA = "city_id bigint, timestamp_ms bigint"
UPDATES_SCHEMA = "log_offset bigint, city_id bigint, count bigint"


def generate_skewed_checkins():
    """Generate check-ins around time 0 for sparse and dense cities, with a third of all rows on one city and timestamp."""
    rng = random.Random(12)
    return [
        (city, rng.randrange(-300, 300)) for city in (1, 2, 2, 2, 3) for _ in range(60)
    ] + [(2, 40)] * 150


def generate_update_log():
    rng = random.Random(13)
    offsets = sorted(rng.sample(range(-200, 900), 400)) + [2**62]
    return [
        (
            offset,
            min(rng.randrange(9), rng.randrange(30)),
            rng.choice([0, 1, 1, 2, 3, 9]),
        )
        for offset in offsets
    ]


@pytest.mark.parametrize("window_ms", [1, 10, 1000])
def test_count_log_matches_brute_force(spark, as_if_large, window_ms):
    steps_df = sliding.compute_count_steps(
        sliding.aggregate_arrivals(
            frame(spark, generate_skewed_checkins(), CHECKINS_SCHEMA)
        ),
        window_ms,
    )
    assert collect_rows(sliding.explode_steps(steps_df)) == sorted(
        brute_force.build_count_log(generate_skewed_checkins(), window_ms)
    )


def test_active_periods_are_merged_across_blocks(spark, any_size):
    periods = []
    for city, at_ms in sorted(generate_skewed_checkins()):
        if periods and periods[-1][0] == city and at_ms <= periods[-1][2]:
            periods[-1] = (city, periods[-1][1], at_ms + 10, periods[-1][3] + 1)
        else:
            periods.append((city, at_ms, at_ms + 10, 1))
    assert (
        collect_rows(
            sliding.find_active_periods(
                frame(spark, generate_skewed_checkins(), CHECKINS_SCHEMA), 10
            )
        )
        == periods
    )


def test_counts_timestamps_at_bigint_limits(spark):
    arrivals_df = sliding.aggregate_arrivals(
        frame(spark, [(1, 2**63 - 1), (1, 2**63 - 2), (1, -(2**63))], CHECKINS_SCHEMA)
    )
    increments_df = (
        sliding.compute_count_steps(arrivals_df, 10)
        .filter("delta > 0")
        .select("at_ms", "count")
    )
    assert collect_rows(increments_df) == [
        (-(2**63), 1),
        (2**63 - 2, 1),
        (2**63 - 1, 2),
    ]


def test_map_state_matches_sequential_replay(spark, any_size):
    log = [(-999, 99, 5), *generate_update_log()]
    latest_counts = {}
    expected = []
    for offset, city, count in log:
        latest_counts[city] = count
        expected.append(
            (
                offset,
                city,
                count,
                max(latest_counts.values()),
                sum(value > 0 for value in latest_counts.values()),
            )
        )
    assert (
        collect_rows(updates.with_map_state(frame(spark, log[::-1], UPDATES_SCHEMA)))
        == expected
    )


def test_audit_detects_count_changes_across_blocks(spark, any_size):
    expected = []
    for city, city_log in brute_force.group_by_key(
        (city, offset, count) for offset, city, count in generate_update_log()
    ).items():
        deltas = [
            count - prev_count
            for (_, count), (_, prev_count) in zip(city_log, [(None, 0), *city_log])
        ]
        delta_counts = [deltas.count(1), deltas.count(-1), deltas.count(0)]
        first_bad_offset = next(
            (offset for (offset, _), delta in zip(city_log, deltas) if abs(delta) != 1),
            None,
        )
        expected.append(
            (
                city,
                len(city_log),
                *delta_counts,
                len(city_log) - sum(delta_counts),
                first_bad_offset,
                city_log[-1][1],
            )
        )
    assert collect_rows(
        updates.audit_count_changes(frame(spark, generate_update_log(), UPDATES_SCHEMA))
    ) == sorted(expected)


def test_active_cities_estimate_is_within_tolerance(spark, data_dir, database):
    cities_by_period = brute_force.group_by_key(
        ((period, at_ms - at_ms % period_ms), city)
        for at_ms, city in database.sql(
            f"WITH {HISTORY_CTES} SELECT timestamp_ms, city_id FROM counted"
        ).fetchall()
        for period, period_ms in (("hour", 3_600_000), ("day", 86_400_000))
    )
    estimates = collect_rows(active_cities_estimate(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*period, len(cities)) for period, cities in cities_by_period.items()
    )
    for period, start_ms, _, approx_count in estimates:
        assert approx_count == pytest.approx(
            len(set(cities_by_period[period, start_ms])), rel=0.03
        )
