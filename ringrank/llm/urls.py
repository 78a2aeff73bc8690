"""SQL expression builders for parsing URLs and extracting a page's alias URLs from its HTML."""

from __future__ import annotations

import string

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = (
    r"(?i)<link\s(?=[^<>]*(?<![\w-])rel\s*=\s*[\x22\x27]?canonical\b)[^<>]*>"
)
_REFRESH_TAG = (
    r"(?i)<meta\s(?=[^<>]*(?<![\w-])http-equiv\s*=\s*[\x22\x27]?refresh\b)[^<>]*>"
)
_TARGET_URL = r"(?i)[\s;,](?:href|url)\s*=\s*[\x22\x27]?\s*([^\s\x22\x27>]+)"


def extract_host(url: str) -> str:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = f"coalesce(regexp_extract({url}, r'{_HOST_AND_PATH}', 1), '')"
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def path(url: str) -> str:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if there is no ``://``."""
    return f"coalesce(regexp_extract({url}, r'{_HOST_AND_PATH}', 2), '')"


def normalize_url(url: str) -> str:
    """Normalize a URL by dropping its scheme, default port and fragment. Null if it has no host."""
    host = f"nullif(regexp_replace({extract_host(url)}, ':(80|443)$', ''), '')"
    query = rf"regexp_extract({url}, r'://[^?#]*([^#]*)', 1)"
    return f"concat({host}, coalesce(nullif({path(url)}, ''), '/'), {query})"


def extract_alias_urls(html: str) -> str:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects.

    Tags inside comments and scripts are ignored.
    """
    cleaned_html = f"regexp_replace({html}, r'{_COMMENT_OR_SCRIPT}', '')"
    tags = f"regexp_extract_all({cleaned_html}, r'{_CANONICAL_TAG}|{_REFRESH_TAG}', 0)"
    target = f"replace(regexp_extract(tag, r'{_TARGET_URL}', 1), '&amp;', '&')"
    return f"array_remove(transform({tags}, tag -> {target}), '')"


def resolve(base: str, link: str) -> str:
    """Resolve ``link`` against the ``base`` URL to produce an absolute URL."""
    link_path = f"regexp_extract({link}, '^[^?#]*', 0)"
    base_dir = f"coalesce(nullif(regexp_extract({path(base)}, '(?s)^.*/', 0), ''), '/')"
    merged_path = f"concat(if(startswith({link}, '/'), '', {base_dir}), {link_path})"
    segments = (
        rf"split(substr(regexp_replace({merged_path}, r'(/\.\.?)$', '$1/'), 2), '/')"
    )
    resolved_path = f"""aggregate({segments}, '', (so_far, step) -> CASE step
        WHEN '.' THEN so_far
        WHEN '..' THEN regexp_replace(so_far, '/[^/]*$', '')
        ELSE concat(so_far, '/', step) END)"""
    query_and_fragment = f"substr({link}, length({link_path}) + 1)"
    return f"""CASE
        WHEN {link} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN {link}
        WHEN startswith({link}, '//') THEN concat('https:', {link})
        WHEN startswith({link}, '#') OR {link} = '' THEN {base}
        WHEN startswith({link}, '?')
            THEN concat('https://', {extract_host(base)}, {path(base)}, {link})
        ELSE concat('https://', {extract_host(base)}, {resolved_path}, {query_and_fragment}) END"""
