"""Quoting and escaping for Spark SQL identifiers and string literals."""

from __future__ import annotations


def identifier(*parts: str) -> str:
    """Quote a possibly qualified name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
