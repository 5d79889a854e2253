"""Expressions for reading and matching the tags of map elements."""

from collections.abc import Iterable

from brewatlas.functions.text import quoted

# Tag rules. `key=value` matches that exact tag and a bare key matches any value. The misspelled key and the literal
# asterisk are kept for backward compatibility, because earlier counts depend on them.
BREWERY_RULES = (
    "craft=brewery",
    "buliding=brewery",
    "industrial=brewery",
    "microbrewery=yes",
    "brewery=*",
)
BUILDING_RULE = "building=brewery"
WORKS_AND_SHOP_RULES = ("man_made=works", "shop=alcohol", "shop=beverages")
ANY_BREWERY_RULE = "brewery"

# BREWERY_RULES with the misspelled key corrected.
CORRECTED_RULES = (
    "craft=brewery",
    BUILDING_RULE,
    "industrial=brewery",
    "microbrewery=yes",
    "brewery=*",
)

CITY_LEVEL = 8
PROVINCE_LEVEL = 4
ALL_LEVELS = tuple(range(2, 11))

NAME = "tags['name']"
RAW_CITY_TAG = "tags['addr:city']"
CITY_TAG = f"nullif({RAW_CITY_TAG}, '')"

# Digits only, with leading zeros and surrounding spaces allowed. Anything else, such as '8;9', gives null.
ADMIN_LEVEL = (
    r"try_cast(regexp_extract(tags['admin_level'], '\\A *([0-9]+) *\\z') AS int)"
)


def matches(rule: str) -> str:
    """Return a null-safe predicate that checks whether the element matches the rule."""
    key, has_value, value = rule.partition("=")
    return (
        f"(tags[{quoted(key)}] <=> {quoted(value)})"
        if has_value
        else f"(tags[{quoted(key)}] IS NOT NULL)"
    )


def matches_any_rule(rules: Iterable[str]) -> str:
    """Check whether the element matches any rule. Short-circuits on empty tags, since most elements have none."""
    return f"(size(tags) > 0 AND ({' OR '.join(map(matches, rules)) or 'false'}))"
