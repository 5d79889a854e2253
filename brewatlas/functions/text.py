"""String expression helpers."""


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_text(text: str) -> str:
    """Trim and lowercase text so that comparisons ignore case and surrounding spaces."""
    return f"lower(trim({text}))"
