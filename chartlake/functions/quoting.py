"""Spark SQL quoting helpers for catalog statements that cannot be parameterized."""


def quote_name(name: str) -> str:
    """Quote and escape a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote and escape a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
