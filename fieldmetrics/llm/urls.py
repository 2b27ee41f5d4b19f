"""URL allowlist and blocklist filtering using only built-in Spark functions.

Each rule compiles to a regex and the literal tokens (runs of ASCII letters and digits) that any matching URL must
contain. Rules are indexed by the token that appears in the fewest URLs. Joining on a URL's tokens yields a few
candidate rules, and only their regexes are evaluated. A rule with no complete token is indexed by the empty token,
which every URL has.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from fieldmetrics.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_ANY_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^A-Za-z0-9]|\A|\z)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _whole_tokens(pattern: Column) -> Column:
    """Extract the tokens not adjacent to a wildcard, which must appear as complete tokens in any matching URL."""
    return array_distinct(
        regexp_extract_all(
            _ascii_lower(pattern), lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
        )
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site ``rules`` (rule, verdict) such as ``example.org/news/``. Null and empty rules are skipped.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. Paths are case-sensitive.
    """
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    return rules.filter(col("rule") != "").select(
        lit(True).alias("is_site"),
        "rule",
        "verdict",
        concat(
            lit(_ANY_SUBDOMAIN),
            _escape_regex(host),
            lit(r"(?![^/?])"),
            _escape_regex(path),
        ).alias("regex"),
        _whole_tokens(concat(host, lit("/"), path, lit("*"))).alias("tokens"),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern ``rules`` (rule, verdict) that match anywhere in the host, path and query, ignoring ASCII case.

    ``*`` matches any text, and ``^`` matches the start, the end or any character other than an ASCII letter or digit.
    A leading ``||`` anchors the rule to the start of the host or one of its labels. Null and empty rules are skipped.
    """
    is_anchored = col("rule").startswith("||")
    body = regexp_replace("rule", r"\A\|\|", "")
    regex = replace(
        replace(_escape_regex(body), lit(r"\*"), lit(".*")), lit(r"\^"), lit(_SEPARATOR)
    )
    return rules.filter(col("rule") != "").select(
        lit(False).alias("is_site"),
        "rule",
        "verdict",
        concat(
            lit("(?is)"), when(is_anchored, _ANY_SUBDOMAIN).otherwise(""), regex
        ).alias("regex"),
        _whole_tokens(
            concat(when(is_anchored, "").otherwise("*"), body, lit("*"))
        ).alias("tokens"),
    )


def url_parts(url: Column) -> list[Column]:
    """Extract ``host`` (ASCII-lowercased), ``path`` and ``query``; all empty if the URL is null or has no ``://``."""
    text = coalesce(url.cast("string"), lit(""))
    host, path, query = (
        regexp_extract(text, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")]


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct compiled rule by its least frequent ``token`` in ``url_tokens``; ties go to the longest."""
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).fillna(
        "", ["token"]
    )
    token_counts = url_tokens.groupBy("token").count()
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    by_rule = rule_tokens.join(token_counts, "token", "left").groupBy(
        "is_site", "rule", "verdict", "regex"
    )
    return by_rule.agg(min_by("token", sort_key).alias("token"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path`` and ``verdict`` from the compiled ``rules`` (``default`` if unmatched).

    Site rules take precedence over patterns, then longer rules, then ``block``. The selected rule is returned in
    ``rule`` for site rules and in ``pattern`` otherwise. A null URL, or one without ``://``, has an empty host and
    path. URLs are never truncated. Rows are deduplicated by id and URL, and other columns are ignored. Empty input
    returns no rows, and with no rules every page gets the default.
    """
    url = col(url_column)
    pages = pages.select(col(id_column).alias("id"), url.alias("url"), *url_parts(url))
    pages = pages.withColumn("address", concat("host", "path", "query"))
    tokens = array_distinct(
        split(concat(lit("/"), _ascii_lower(col("address"))), "[^a-z0-9]+")
    )
    url_tokens = pages.withColumn("token", explode(tokens))

    candidates = join_lookup(
        url_tokens, index_rules(rules, url_tokens), ["token"], ["id", "url"], "left"
    )
    precedence = struct(
        "is_site", length("rule"), col("verdict") == BLOCK, "rule", "verdict"
    )
    evaluated = candidates.withColumn(
        "fit", when(regexp_like("address", "regex"), precedence)
    )
    best_matches = (
        evaluated.filter("fit IS NOT NULL OR token = ''")
        .groupBy("id", "url")
        .agg(F.max("fit").alias("fit"))
    )
    host, path, _ = url_parts(col("url"))
    return best_matches.select(
        col("id").alias(id_column),
        host,
        path,
        when(col("fit.is_site"), col("fit.rule")).alias("rule"),
        coalesce("fit.verdict", lit(default)).alias("verdict"),
        when(~col("fit.is_site"), col("fit.rule")).alias("pattern"),
    )
