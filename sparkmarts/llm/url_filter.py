"""Judging URLs: by explicit rules where one fits, and else by boosted trees on lexical features.

Features, rules and trees are all built-in expressions, so no row passes through Python.

The *host* is what follows the first "://" up to "/", "?" or "#", with A-Z lower-cased. The *path*
follows it up to "?" or "#". Both are empty if the URL is null or has no "://".
"""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.boosting import BoostedTrees, train_boosted_trees
from sparkmarts.llm.expressions import let
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import materialize

# Words that, as part of a host's name, speak for gambling, adult content, spam or tracking.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A suffix's rate of blocked URLs is drawn towards 0 as if this many more had been allowed. That
# keeps a rare suffix from giving away the label of its own row.
_SUFFIX_PRIOR = 50
_SUFFIX_FEATURES = ("suffix_popularity", "suffix_blocked_share")


@dataclass(frozen=True)
class UrlModel:
    """The trees, and a stored table of what the labels say about each host suffix."""

    trees: BoostedTrees
    suffixes: DataFrame


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Weak labels for want of checked ones: each `url`, `blocked` if its host has one of `words`.

    The trees never see the words. They learn the shape of such URLs, and so find others too.
    """
    whole_word = f"(?<![a-z])({'|'.join(map(re.escape, words)) or '(?!)'})(?![a-z])"
    return pages.select(
        "url", _extract_host(_url_or_empty()).rlike(whole_word).alias("blocked")
    )


def train_url_model(labelled: DataFrame, trees: int = 12, depth: int = 3) -> UrlModel:
    """Learn from every row with a `url` and a boolean `blocked`; a null in either is skipped."""
    known = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL")
    rows = _with_features(known, "blocked")
    popularity = F.expr("int(4 * log2(1 + count(*)))")
    blocked_share = F.expr(f"255 * count_if(blocked) div (count(*) + {_SUFFIX_PRIOR})")
    statistics = rows.groupBy("suffix").agg(popularity, blocked_share)
    suffixes = materialize(statistics.toDF("suffix", *_SUFFIX_FEATURES))
    rows = lookup_join(rows, suffixes, ["suffix"], "left")
    features = [*_lexical_features(), *_SUFFIX_FEATURES]
    return UrlModel(
        train_boosted_trees(rows, features, "blocked", trees, depth), suffixes
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """For each row its `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_score`.

    `rules` map a host and path, like "example.org/shop/", to "allow" or "block". A rule fits its
    host and all subdomains if the URL's path starts with its own. The longest that fits decides,
    or the first by name in a tie. Where none does, `rule` is null, and a score above `threshold`
    blocks. A null url is judged as an empty one, and other columns are ignored.
    """
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError("A rule needs a host and a path, and says 'allow' or 'block'")

    def if_it_fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        is_below = F.concat(F.lit("."), "host").endswith(f".{host}")
        fits = is_below & F.col("path").startswith(slash + path)
        return F.when(fits, F.array(F.lit(rule), F.lit(rules[rule])))

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    decisive = F.coalesce(
        *map(if_it_fits, longest_first), F.lit(None).cast("array<string>")
    )
    rows = lookup_join(
        _with_features(pages, "page_id"), model.suffixes, ["suffix"], "left"
    )
    scored = rows.withColumn("block_score", model.trees.probability())
    predicted = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        decisive[0].alias("rule"),
        F.coalesce(decisive[1], predicted).alias("verdict"),
        "block_score",
    )


def _with_features(rows: DataFrame, carried: str) -> DataFrame:
    parts = rows.select(
        carried,
        _url_or_empty().alias("url"),
        _extract_host(_url_or_empty()).alias("host"),
        F.regexp_extract(_url_or_empty(), _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.regexp_extract(_url_or_empty(), r"^[^?#]*\?([^#]*)", 1).alias("query"),
    )
    suffix = F.substring_index(F.substring_index("host", ".", -1), ":", 1)
    return parts.withColumns({"suffix": suffix, **_lexical_features()})


def _lexical_features() -> dict[str, Column]:
    """Whole numbers, mostly below 256, from the columns `url`, `host`, `path` and `query`."""
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def percent_digits(text: Column) -> Column:
        return F.floor(
            100 * count(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))
        )

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count(host, "[^.]+"),
        "path_depth": count(path, "[^/]+"),
        "host_hyphens": count(host, "-"),
        "url_digits": percent_digits(url),
        "host_digits": percent_digits(host),
        "url_entropy": F.floor(32 * _entropy(url)),
        "host_entropy": F.floor(32 * _entropy(host)),
        "parameters": count(query, "[^&;]+"),
        "query_length": F.length(query),
        "escapes": count(url, "%"),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)$", 1)),
    }


def _entropy(text: Column) -> Column:
    """Shannon's entropy of the characters, in bits."""

    def of(own: Column) -> Column:
        def add(bits: Column, character: Column) -> Column:
            share = 1 - F.length(F.replace(own, character)) / F.length(own)
            return bits - let(share, lambda p: p * F.log2(p))

        characters = F.array_distinct(F.regexp_extract_all(own, F.lit("(?s)."), 0))
        return F.aggregate(characters, F.lit(0.0), add)

    return let(text, of)


def _url_or_empty() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def _extract_host(url: Column) -> Column:
    spelled = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return F.translate(spelled, string.ascii_uppercase, string.ascii_lowercase)
