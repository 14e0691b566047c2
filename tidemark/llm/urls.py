"""Spark SQL expressions that extract a URL's host and path. They accept any input, with or without a scheme."""

from __future__ import annotations

# Scheme, user, host (group 1), port, path (group 2).
_URL_PATTERN = r"r'^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)'"


def extract_host(url: str) -> str:
    """Return SQL for the lowercase host without user info, port or surrounding dots. Empty if there is no host."""
    return f"coalesce(trim(BOTH '.' FROM lower(regexp_extract({url}, {_URL_PATTERN}, 1))), '')"


def extract_path_segments(url: str) -> str:
    """Return SQL for the non-empty path segments, percent-decoded and lowercased."""
    path = f"coalesce(regexp_extract({url}, {_URL_PATTERN}, 2), '')"
    return (
        f"array_remove(split(lower(coalesce(try_url_decode({path}), {path})), '/'), '')"
    )
