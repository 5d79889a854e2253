"""Helpers that prevent repeated evaluation of expensive expressions."""


def once(**columns: str) -> str:
    """Build a select expression that evaluates each new column once per row.

    Predicate pushdown inlines a projected column's expression into every filter on it. That repeats the work and can
    make the generated code too large to compile. A single-row generator prevents the inlining. Use only one per select.
    """
    return f"stack(1, {', '.join(columns.values())}) AS ({', '.join(columns)})"


def let(result: str, **bindings: str) -> str:
    """Evaluate `result` with named bindings, each of which is computed once and may reference earlier ones.

    An expression inside a lambda would otherwise be re-evaluated for every array element.
    """
    for name, expr in reversed(bindings.items()):
        result = f"transform(array({expr}), {name} -> {result})[0]"
    return result
