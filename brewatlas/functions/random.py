"""Deterministic random numbers derived from a row key and a seed, stable across retries and repartitioning."""


def uniform(key: str, seed: int, stream: int = 0) -> str:
    """Return a uniform value in [0, 1). Different `stream` values give independent draws for the same key and seed."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {stream}, {key}), 11) / {2**53}D)"
