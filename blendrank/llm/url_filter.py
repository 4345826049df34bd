"""Allow or block pages by URL, using one wildcard automaton per rule type. Requires no shuffle.

Site rules match the raw host and path. Wildcard rules match the :func:`canonical_url`, such as
``.news.example.org/a?b=1``, so they cannot be bypassed with an equivalent form of the same URL. The leading dot lets
``*.example.org/**`` match a domain and all its subdomains.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from posixpath import normpath
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, get_args
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract, translate

from blendrank.llm.wildcards import Automaton, Glob, escape

Verdict = Literal["allow", "block"]

_HOST_PATH_QUERY = "://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on a host or its subdomains by path prefix. ``path`` must start with a slash."""

    verdict: Verdict
    host: str
    path: str = "/"

    def __post_init__(self):
        if not self.path.startswith("/"):
            raise ValueError(f"the path {self.path!r} does not start with a slash")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> Glob:
        return Glob(f"*.{escape(self.host.encode().lower().decode() + self.path)}**")


@dataclass(frozen=True)
class WildcardRule:
    """Matches canonical URLs against a case-insensitive :mod:`blendrank.llm.wildcards` pattern."""

    verdict: Verdict
    pattern: str

    @property
    def glob(self) -> Glob:
        return Glob(self.pattern, ignore_case=True)


def read_rules(file: str | Traversable) -> tuple[WildcardRule, ...]:
    """Parse a rules file with one verdict and pattern per line, skipping blank lines and ``#`` comments."""
    lines = (
        (Path(file) if isinstance(file, str) else file)
        .read_text(encoding="utf-8")
        .splitlines()
    )
    entries = [
        line.split(maxsplit=1)
        for line in map(str.strip, lines)
        if line and not line.startswith("#")
    ]
    if malformed := [
        entry
        for entry in entries
        if len(entry) < 2 or entry[0] not in get_args(Verdict)
    ]:
        raise ValueError(
            f"{' '.join(malformed[0])!r} is not 'allow' or 'block' and a pattern"
        )
    return tuple(WildcardRule(*entry) for entry in entries)


BLOCKLIST = read_rules(files(__package__) / "blocklist.txt")


def canonical_url(authority: bytes, path: bytes, query: bytes) -> bytes:
    """Normalize a URL to the form ``.<host><path>?<query>``.

    User info, the port and leading or trailing dots are stripped from the host. Dot segments and redundant slashes are
    removed from the path, which defaults to ``/``. Percent-encoding is decoded, but ``?`` in the path and ``/`` or
    ``?`` elsewhere are re-encoded, so a pattern for one component never matches in another.
    """

    def decode_component(component: bytes) -> bytes:
        return unquote_to_bytes(component).replace(b"?", b"%3F")

    host = re.sub(rb":\d*\Z", b"", authority.rpartition(b"@")[2])
    host, query = (
        decode_component(part).replace(b"/", b"%2F")
        for part in (host, query.removeprefix(b"?"))
    )
    return b".%b%b?%b" % (
        host.strip(b".").lower(),
        normpath(b"/" + decode_component(path).lstrip(b"/")),
        query,
    )


def classify_urls(
    pages: DataFrame,
    sites: Sequence[SiteRule] = (),
    wildcards: Sequence[WildcardRule] = BLOCKLIST,
    default: Verdict = "allow",
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched site ``rule``, ``verdict`` and matched ``pattern``.

    The longest matching site rule takes precedence, with ties broken by rule order. If none matches, the first matching
    wildcard rule applies, then ``default``. The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``,
    so it includes any port. A null URL, or one without ``://``, has an empty host and path. URLs are never truncated,
    duplicate rows and null IDs are classified normally, other columns are ignored, and empty input gives empty output.
    """
    sites = sorted(sites, key=lambda rule: -len(rule.name))
    site_matcher, wildcard_matcher = (
        Automaton([rule.glob for rule in rules]) for rules in (sites, wildcards)
    )
    outcomes = pa.array(
        [
            (None, default, None),
            *((rule.name, rule.verdict, None) for rule in sites),
            *((None, rule.verdict, rule.pattern) for rule in wildcards),
        ],
        pa.struct(dict.fromkeys(["rule", "verdict", "pattern"], pa.string())),
    )

    @arrow_udf("rule STRING, verdict STRING, pattern STRING")
    def match_rules(hosts: pa.Array, paths: pa.Array, queries: pa.Array) -> pa.Array:
        urls = list(zip(hosts.to_pylist(), paths.to_pylist(), queries.to_pylist()))
        site_idx = site_matcher.first_match(
            pa.array([b"." + host + path for host, path, _ in urls], pa.binary())
        )
        wildcard_idx = wildcard_matcher.first_match(
            pa.array([canonical_url(*url) for url in urls], pa.binary())
        )
        return outcomes.take(
            np.where(
                (site_idx >= 0) | (wildcard_idx < 0),
                site_idx,
                len(sites) + wildcard_idx,
            )
            + 1
        )

    host, path, query = (
        regexp_extract(coalesce("url", lit("")), _HOST_PATH_QUERY, group)
        for group in (1, 2, 3)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), query.alias("query")
    )
    labeled = parsed.withColumn(
        "outcome",
        match_rules(*(parsed[c].cast("binary") for c in ("host", "path", "query"))),
    )
    return labeled.select("page_id", "host", "path", "outcome.*")
