"""Allow or block URLs by rules and a canonical URL blocklist, using only DataFrame functions.

Rules and blocklisted URLs are combined into one lookup table, and each input URL generates a few
candidate join keys. A blocked Bloom filter drops nearly all non-matching keys before the shuffle,
and an exact hash join removes the remaining false positives.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.bloom import MAX_BLOCKS, BloomFilter
from slopewise.llm.frames import restore_columns, stash_columns, text_or_empty
from slopewise.sources.workspace import stage_to_parquet

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters used only for traffic attribution.
TRACKING_PARAM_PATTERN = r"(?i)\A(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"


def filter_urls(
    df: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    url_column: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` columns for each URL.

    A rule (host, path, verdict) matches URLs on its host or any subdomain by path prefix. The
    longest host + path takes precedence; ties go to a block rule, then to the longer host. If no
    rule matches, a URL is blocked when its canonical form matches that of a `url` in `blocklist`.

    A URL that is null or has no "://" has an empty host and path, and is allowed. Rules without a
    host or a known verdict are ignored, and a null path is treated as empty. Rules and blocklist
    entries are deduplicated. All rows are preserved, and input columns with the same names as
    output columns are overwritten.
    """
    rules = _filter_valid_rules(rules)
    lookup = rules.select(
        _rule_key("host", "path").alias("key"), _rule_priority().alias("rule")
    )
    if blocklist is not None:
        blocklisted = blocklist.select(
            canonical_url(text_or_empty("url")).alias("key")
        ).dropna()
        lookup = lookup.unionByName(blocklisted, allowMissingColumns=True)
    lookup = stage_to_parquet(
        lookup.groupBy("key").agg(F.max("rule").alias("rule")), "url-entries"
    )

    url = text_or_empty(url_column)
    url_parts = {
        "url": url,
        "host": _extract_host(url),
        "path": _extract_url_part(url, 2),
    }
    parsed = stash_columns(df, **url_parts, canonical_url=canonical_url(url))
    keys = parsed.select("url", F.explode_outer(_candidate_keys(rules)).alias("key"))
    matches = (
        BloomFilter(lookup, "key", max_blocks)
        .possible_hits(keys)
        .join(lookup.hint("shuffle_hash"), "key")
        .groupBy("url")
        .agg(F.max("rule").alias("best"), F.bool_or(F.isnull("rule")).alias("listed"))
    )
    best_rule = F.col("best")
    blocklisted = F.coalesce("listed", F.lit(False))
    return restore_columns(
        parsed.join(stage_to_parquet(matches, "url-hits"), "url", "left"),
        df,
        "host",
        "path",
        rule=best_rule.text,
        verdict=F.when(F.coalesce(best_rule.blocks, blocklisted), BLOCK).otherwise(
            ALLOW
        ),
        canonical_url=F.col("canonical_url"),
        listed=blocklisted,
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, leading "www.", duplicate and trailing slashes,
    tracking parameters and fragment. Lowercases the host and sorts the query parameters.
    """
    host = F.regexp_replace(
        _extract_host(url), r"\A(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = F.regexp_replace(_extract_url_part(url, 2), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = _ascii_lower(F.col("host")).alias("host")
    path = text_or_empty("path").alias("path")
    return valid_rules.select(host, path, "verdict")


def _rule_priority() -> Column:
    """Build a sortable struct whose maximum is the highest-priority rule."""
    text = F.concat("host", "path")
    return F.struct(
        F.length(text).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        text.alias("text"),
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's join keys: its canonical form and its (host suffix, path prefix) pairs.

    Only the (label count, path length) combinations that occur in a rule are generated. There are
    few distinct combinations, regardless of the number of rules.
    """
    shape = F.array(F.size(F.split("host", r"\.")), F.length("path"))
    shapes = sorted(rules.select(F.collect_set(shape)).first()[0])
    keys = (
        _rule_key(
            F.substring_index("host", ".", -n_labels),
            F.left("path", F.lit(path_length)),
        )
        for n_labels, path_length in shapes
    )
    return F.array_distinct(F.array("canonical_url", *keys))


def _rule_key(host: Column | str, path: Column | str) -> Column:
    """Build a rule's join key. No host, path or canonical URL contains "#", so it cannot collide."""
    return F.concat(host, F.lit("#"), path)


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(url, URL_PARTS, group_index)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
