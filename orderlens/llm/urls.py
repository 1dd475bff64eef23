"""Column expressions for parsing URLs."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    translate,
    when,
)

from orderlens.llm.corpus import null_to_empty

# Common two-label public suffixes, used when no full list is given. Any other host's suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"\A(?:[0-9.]+|\[.*\])\z"


def extract_host(url: Column | str) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty without ``://``."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``. Empty without ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _bare(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return regexp_replace(host, r"(?s)\A.*@|\.?(?::[0-9]*)?\z", "")


def read_suffix_list(spark: SparkSession, path: str) -> frozenset[str]:
    """Read the rules of a Public Suffix List file, returning internationalized ones in both Unicode and Punycode."""
    lines = (
        row.value.removeprefix("\ufeff").lower().split()
        for row in spark.read.text(path).collect()
    )
    rules = {words[0] for words in lines if words and not words[0].startswith("//")}
    if not rules:
        raise ValueError(f"No public suffixes in {path}")
    return frozenset(rules | set(map(_to_punycode, rules)))


def _to_punycode(rule: str) -> str:
    labels = rule.removeprefix("!").split(".")
    encoded = (
        label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
        for label in labels
    )
    return "!" * rule.startswith("!") + ".".join(encoded)


def _extract_trailing_labels(
    host: Column, extra_labels: int, long_suffixes: Collection[str]
) -> Column:
    """Return the public suffix plus ``extra_labels`` preceding labels.

    Exception rules (``!www.ck``) take precedence, followed by the longest match (``co.uk``, ``*.ck``).
    Rules of the same type and length are passed to Spark as one string, because sending thousands of
    individual literals takes seconds.
    """
    rule_groups = defaultdict(list)
    for rule in long_suffixes:
        if "." in rule:
            rule_groups[
                rule.startswith("!"), rule.count(".") + 1, rule.startswith("*.")
            ].append(rule.lstrip("!*."))
    hostname, candidates = _bare(host), []
    for (is_exception, num_labels, is_wildcard), suffixes in sorted(
        rule_groups.items(), reverse=True
    ):
        is_listed = array_contains(
            split(lit(" ".join(suffixes)), " "),
            substring_index(hostname, ".", is_wildcard - num_labels),
        )
        is_match = (size(split(hostname, r"\.")) >= num_labels) & is_listed
        candidates.append(
            when(
                is_match,
                substring_index(
                    hostname, ".", is_exception - num_labels - extra_labels
                ),
            )
        )
    return coalesce(*candidates, substring_index(hostname, ".", -1 - extra_labels))


def extract_public_suffix(
    host: Column, long_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Return the public suffix, such as ``org`` or ``co.uk``, or an empty string for an IP address."""
    return when(_bare(host).rlike(_IP_ADDRESS_PATTERN), "").otherwise(
        _extract_trailing_labels(host, 0, long_suffixes)
    )


def extract_registered_domain(
    host: Column, long_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Return the registered domain (the public suffix plus one label), or the address itself for an IP address."""
    return when(_bare(host).rlike(_IP_ADDRESS_PATTERN), _bare(host)).otherwise(
        _extract_trailing_labels(host, 1, long_suffixes)
    )
