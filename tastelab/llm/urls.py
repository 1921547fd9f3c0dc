"""Match URLs against allowlists and blocklists of any size using hashed host and path keys.

Each URL is expanded into the (host suffix, path prefix) lookup keys that a rule could match. These
are joined to the rules' four-byte hash prefixes, a table small enough to broadcast even for very
long lists. The few remaining candidates are verified against the full SHA-256 digest, and the rule
with the highest precedence is applied.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from tastelab.llm.tables import materialise, text_or_empty
from tastelab.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's ASCII-lowercased host and its path; both are empty if ``://`` is missing."""
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the URL's. The longest rule takes precedence; ties prefer the longer host, then block
    over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Null URLs and null rule paths are treated as empty. Rules with a null host or verdict are
    ignored. Duplicate rows are preserved, and existing columns with the four names are overwritten.
    """
    hashed_rules = materialise(_hash_rules(rules))
    n_labels, path_lengths = hashed_rules.agg(
        *map(collect_set, ("n_labels", "path_length"))
    ).first()
    n_labels = n_labels or [1]
    path_lengths = path_lengths or [0]

    rows = pages.drop("host", "path", "rule", "verdict")
    rows = rows.select(
        struct("*").alias("row"), *parse_host_and_path(text_or_empty("url"))
    )
    # Truncate to the longest host and path of any rule so equivalent URLs are evaluated only once.
    host = substring_index("host", ".", -max(n_labels)).alias("host")
    path = left("path", lit(max(path_lengths))).alias("path")
    rows = rows.withColumn("site", _build_lookup_key(host, path))
    sites = materialise(rows.select("site", host, path).distinct())

    lookup_keys = _expand_lookup_keys(sites, n_labels, path_lengths)
    candidates = lookup_join(
        lookup_keys,
        materialise(hashed_rules.select("prefix").distinct()),
        "prefix",
        "semi",
    )
    matches = lookup_join(
        materialise(candidates), hashed_rules.select("digest", "precedence"), "digest"
    )
    best_matches = materialise(
        matches.groupBy("site").agg(F.max("precedence").alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    annotated = lookup_join(rows, best_matches, "site", "left")
    return annotated.select("row.*", "host", "path", "winner.rule", verdict)


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate and hash rules by host and path, adding a sortable ``precedence`` struct."""
    rules = rules.dropna(subset=["host", "verdict"])
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"), text_or_empty("path"), "verdict"
    )
    rule = concat("host", "path")
    is_block = col("verdict") == BLOCK
    precedence = struct(
        F.length(rule), F.length("host"), is_block, rule.alias("rule"), "verdict"
    )
    deduplicated = rules.groupBy("host", "path").agg(
        F.max(precedence).alias("precedence")
    )
    return deduplicated.select(
        *_hashes(col("host"), col("path")),
        size(split("host", r"\.")).alias("n_labels"),
        F.length("path").alias("path_length"),
        "precedence",
    )


def _expand_lookup_keys(
    sites: DataFrame, n_labels: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash each site's (host suffix, path prefix) pairs, limited to the lengths used by rules."""
    suffixes = transform(
        lit(n_labels), lambda n: call_function("substring_index", "host", lit("."), -n)
    )
    prefixes = transform(lit(path_lengths), lambda length: left("path", length))
    lookup_keys = sites.withColumn("host", explode(array_distinct(suffixes)))
    lookup_keys = lookup_keys.withColumn("path", explode(array_distinct(prefixes)))
    return lookup_keys.select("site", *_hashes(col("host"), col("path")))


def _hashes(host: Column, path: Column) -> tuple[Column, Column]:
    digest = sha2(_build_lookup_key(host, path), 256)
    prefix = conv(left(digest, lit(2 * PREFIX_BYTES)), 16, 10).cast("long")
    return prefix.alias("prefix"), digest.alias("digest")


def _build_lookup_key(host: Column, path: Column) -> Column:
    """Concatenate a URL's host and path with a delimiter that cannot appear in either."""
    return concat(host, lit("?"), path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
