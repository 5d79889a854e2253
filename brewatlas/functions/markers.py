"""Expressions for the size and label of a city's marker on the live map."""

# Marker radius in pixels at the lowest count, and the additional radius at the highest count.
BASE_RADIUS = 7
RADIUS_RANGE = 6


def marker_scale(count: str, max_count: str) -> str:
    """Normalize a positive count to the range 0 to 1 on a logarithmic scale."""
    return f"if({max_count} > 1, ln({count}) / ln({max_count}), 0D)"


def marker_radius(scale: str) -> str:
    return f"({BASE_RADIUS} + {RADIUS_RANGE} * {scale})"


def marker_label(name: str, count: str) -> str:
    return f"concat({name}, ': ', string({count}))"
