"""Bucket integer values, such as epoch milliseconds or log offsets, into fixed-length periods."""

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def period_index(value: str, length: int | str) -> str:
    """Floor-divide `value` by `length`. The result is exact for every bigint."""
    return f"({value} div {length} - if({value} % {length} < 0, 1, 0))"


def period_start(value: str, length: int | str) -> str:
    """Round `value` down to a multiple of `length`."""
    return f"try_subtract({value}, pmod({value}, {length}))"
