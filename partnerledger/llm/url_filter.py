"""Allow or block URLs by pattern rules, without evaluating every rule against every URL.

Each rule is indexed by its literal token that occurs in the fewest URLs. A URL's tokens are used to look up
a few candidate rules, and only their regular expressions are evaluated. The lookup is a join, so neither
the rules nor the URLs have to fit in memory.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.texts import null_to_empty
from partnerledger.operators.joins import lookup_join, semi_join
from partnerledger.sources.scratch import materialize

HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")

# Fallback index token for rules with no complete token, such as ``*casino*``. Added to all URLs only if needed.
ANY_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its highest-priority matching ``rule`` and the ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict`` (allow or block). A rule is a host and a path
    prefix, like ``example.com/de/``, and also matches the host's subdomains. ``*`` is a wildcard and a
    trailing ``$`` anchors the end of the path. Host matching is ASCII case-insensitive.
    The longest matching rule wins; ties go to block, then to the lexicographically last rule.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. Each input row gives one output row, even with duplicate pages
    or rules. Rules that are null, empty or have an invalid verdict are ignored. URLs are never truncated,
    either input may be empty, and existing columns with the four output names are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(null_to_empty("url"), HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    host_path = F.concat("host", "path")
    tokens = F.array_distinct(F.regexp_extract_all(host_path, F.lit(r"\P{Punct}+"), 0))
    urls = materialize(parsed.select("host", "path").distinct())
    index = index_rules(rules, urls.withColumn("token", F.explode(tokens)))
    if not index.filter(F.col("token") == ANY_TOKEN).isEmpty():
        tokens = F.array_append(tokens, ANY_TOKEN)
    candidates = lookup_join(
        urls.withColumn("token", F.explode(tokens)), index, "token"
    )
    best_match = F.max(F.struct(F.length("rule"), "verdict", "rule"))
    matched = (
        candidates.filter(F.regexp_like(host_path, "regex"))
        .groupBy("host", "path")
        .agg(best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict"))
    )
    return lookup_join(parsed, matched, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its rarest ``token`` in ``url_tokens``; ties go to the longest token."""
    compiled = materialize(_compile_rules(rules))
    frequencies = (
        semi_join(url_tokens.select("token"), compiled.select("token").distinct())
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    with_counts = lookup_join(compiled, frequencies, "token", "left")
    return materialize(
        with_counts.groupBy("rule", "verdict", "regex").agg(
            F.min(sort_key)["token"].alias("token")
        )
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile rules to regexes, with one row per rule and complete token that every matching URL must contain.

    Tokens next to a wildcard or an unanchored end are excluded.
    """
    is_anchored = F.col("rule").endswith("$")
    pattern = F.regexp_replace("rule", r"\$\z", "")
    host = F.coalesce(
        F.nullif(_ascii_lower(F.substring_index(pattern, "/", 1)), F.lit("")),
        F.lit("*"),
    )
    path = F.regexp_extract(pattern, r"(?s)/.*", 0)
    suffix = F.when(is_anchored, r"\z").when(path == "", r"(?:/|\z)").otherwise("")
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        _wildcard_to_regex(path, ".*"),
        suffix,
    )
    glob = F.concat(host, path, F.when(is_anchored | (path == ""), "").otherwise("*"))
    literals = F.filter(
        F.regexp_extract_all(glob, F.lit(r"[\P{Punct}*]+"), 0),
        lambda token: ~token.contains("*"),
    )
    tokens = F.when(F.size(literals) > 0, literals).otherwise(F.array(F.lit(ANY_TOKEN)))
    valid_rules = rules.filter((F.col("rule") != "") & F.col("verdict").isin(*VERDICTS))
    return valid_rules.select(
        "rule", "verdict", regex.alias("regex"), F.explode(tokens).alias("token")
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
