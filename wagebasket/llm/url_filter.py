"""Allow or block URLs by longest-match lookup in a broadcast trie of rules."""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pandas_udf,
    regexp_extract,
    struct,
    translate,
)

from wagebasket.llm.columns import text_or_empty
from wagebasket.llm.frames import (
    join_lookup_columns,
    unique_column_name,
    with_struct_fields,
)
from wagebasket.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARS = 16 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Trie nodes are keyed by host label or path segment. These sentinels cannot collide with either.
_PATHS, _ENDINGS = 0, 1


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``, without a shuffle.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to the next ``?`` or ``#``. The matching rule with the
    longest combined host and path takes precedence; ties prefer the longer host, then a block
    rule. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null or empty URL, or one without ``://``, has an empty host and path. Rows are classified
    independently, regardless of URL length, row count or other columns.

    Each trie holds up to about ``MAX_RULE_CHARS`` characters of rules to bound the broadcast size.
    Larger rule sets are split into tries that are applied in turn, and the best match is joined
    back to the input.
    """
    tries = _build_tries(rules)
    first_tries = list(itertools.islice(tries, 2))
    host, path = (
        regexp_extract(text_or_empty(url_column), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    keys = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    match_column = unique_column_name(pages)
    broadcast = pages.sparkSession.sparkContext.broadcast
    if len(first_tries) == 1:
        matched = pages.withColumn(
            match_column, _find_best_match(broadcast(first_tries[0]), *keys.values())
        )
    else:
        distinct_urls = materialize(pages.select(*keys.values()).toDF(*keys).distinct())
        trie_matches = []
        for trie in map(broadcast, itertools.chain(first_tries, tries)):
            candidates = with_struct_fields(
                distinct_urls, struct(_find_best_match(trie, *keys).alias("best"))
            )
            trie_matches.append(materialize(candidates.where("best.rule IS NOT NULL")))
            trie.unpersist()
        best_matches = (
            reduce(DataFrame.union, trie_matches)
            .groupBy(*keys)
            .agg(F.max("best").alias(match_column))
        )
        matched = join_lookup_columns(pages, best_matches, keys, "left")
    verdict = coalesce(f"{match_column}.verdict", lit(default))
    fields = keys | {"rule": col(f"{match_column}.rule"), "verdict": verdict}
    output_struct = struct(*(field.alias(name) for name, field in fields.items()))
    return with_struct_fields(matched, output_struct).drop(match_column)


def _find_best_match(trie: Broadcast, host: Column | str, path: Column | str) -> Column:
    @pandas_udf(
        "chars long, host_chars long, blocks boolean, rule string, verdict string"
    )
    def match_urls(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        root = trie.value
        no_match = (0, 0, False, None, None)
        rows = [
            max(_iter_matching_rules(root, *url), default=no_match)
            for url in zip(hosts, paths)
        ]
        return pd.DataFrame(rows)

    return match_urls(host, path)


def _build_tries(rules: Iterable[UrlRule]) -> Iterator[dict]:
    """Yield tries keyed by reversed host labels, full path segments, then a final segment prefix.

    Each rule is stored as a tuple that sorts by precedence and ends with its name and verdict.
    """
    root, n_chars = {}, 0
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"A rule needs a host and {ALLOW} or {BLOCK}: {verdict} {host}{path}"
            )
        if n_chars >= MAX_RULE_CHARS:
            yield root
            root, n_chars = {}, 0
        n_chars += len(host) + len(path)
        host = host.translate(_LOWER_CASE)
        *segments, prefix = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(prefix),
        ):
            node = node.setdefault(key, {})
        rule = (len(host + path), len(host), verdict == BLOCK, host + path, verdict)
        node[prefix] = max(rule, node.get(prefix, rule))
    yield root


def _iter_matching_rules(node: dict, host: str, path: str) -> Iterator[tuple]:
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if _PATHS in node:
            yield from _iter_path_matches(node[_PATHS], path)


def _iter_path_matches(node: dict, path: str) -> Iterator[tuple]:
    for segment in path.split("/"):
        for prefix_length, rules in node.get(_ENDINGS, {}).items():
            if rule := rules.get(segment[:prefix_length]):
                yield rule
        if (node := node.get(segment)) is None:
            return
