"""Allow or block URLs using pattern rules, at a per-URL cost that does not grow with the number of rules.

Each rule is indexed by its literal token that occurs in the fewest URLs. A URL's tokens are used to look up a small
set of candidate rules, and only their regular expressions are evaluated.

A small index is broadcast, so pages are matched without being shuffled. A larger index stays a DataFrame and is
joined to the tokens of the distinct URLs, with skewed tokens such as `com` spread across many tasks.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    struct,
)

from tieout.functions.columns import col
from tieout.llm.text import ascii_lower, map_texts, null_to_empty
from tieout.plans.lookup import lookup_join
from tieout.plans.scratch import materialize, materialize_and_measure, small_table
from tieout.plans.tiled_join import tiled_join
from tieout.settings import BROADCAST_BYTES, get_setting

Action = Literal["allow", "block"]

ACTIONS = ("block", "allow")
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
TOKEN = re.compile("[A-Za-z0-9]+")
# A pattern token is only guaranteed to be a whole URL token if it has no wildcard on either side.
LITERAL_TOKEN = re.compile("(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])")
CATCH_ALL_TOKEN = ""
RULE_SCHEMA = "action string, host string, path string"
# Estimated memory per rule in a task's index: fixed overhead, plus the pattern stored as name, token and regex.
BYTES_PER_RULE = 400
BYTES_PER_CHARACTER = 4


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`.

    `*` matches any sequence of characters within the host or the path, and a trailing `$` anchors the end of the path.
    Hosts are compared in lowercase; paths are case-sensitive.
    """

    action: Action
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"A rule must allow or block, not {self.action!r}")
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"A rule needs a host, and a path that is empty or starts with a slash: {self}"
            )

    @property
    def name(self) -> str:
        """The lowercased host concatenated with the path."""
        return self.host.encode().lower().decode() + self.path

    @property
    def regex(self) -> str:
        """The regex to match against a URL's concatenated host and path. It behaves the same in Python and Java."""
        host = "[^/]*".join(
            map(re.escape, self.name.removesuffix(self.path).split("*"))
        )
        first, *rest = map(re.escape, self.path.removesuffix("$").split("*"))
        end_anchor = "(?!.)" if self.path.endswith("$") else ""
        # Atomic groups pin each middle part to its first occurrence, avoiding catastrophic backtracking on wildcards.
        path = (
            first
            + "".join(f"(?>.*?{part})" for part in rest[:-1])
            + "".join(f".*{part}" for part in rest[-1:])
        )
        return rf"(?s)\A(?:[^/]*\.)?{host}(?![^/]){path}{end_anchor}"

    @property
    def tokens(self) -> set[str]:
        """Tokens that every matching URL must contain."""
        return set(LITERAL_TOKEN.findall(self.name + "*" if self.path else self.name))


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule] | DataFrame,
    default: Action = "allow",
    url_col: str = "url",
) -> DataFrame:
    """Add the URL's `host` and `path`, the name of the matching `rule` and its `verdict` to `pages`.

    The longest matching rule takes precedence, and block rules win ties. If none matches, `rule` is null and the
    verdict is `default`. A URL that is null or has no `://` has an empty host and path. Rows are evaluated
    independently. `rules` may be a DataFrame of any size with the fields of `UrlRule`, where a null path is treated as
    empty. Rules are deduplicated, and any that fails `UrlRule` validation raises an error.
    """
    if default not in ACTIONS:
        raise ValueError(f"The default must be allow or block, not {default!r}")
    host, path = split_url(col(url_col))
    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    rows = pages.select(
        struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    rows = rows.withColumn("address", concat("host", "path"))
    rules = _collect_rules_if_small(pages.sparkSession, rules)
    evaluated = (
        _match_rules_by_join(rows, rules)
        if isinstance(rules, DataFrame)
        else _match_rules_by_broadcast(rows, rules)
    )

    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("decision.rule"),
    }
    added_cols["verdict"] = coalesce("decision.action", lit(default))
    input_cols = {
        name.lower() if name.lower() in added_cols else name: F.col("page")[name]
        for name in pages.columns
    }
    return evaluated.select(
        *(value.alias(name) for name, value in (input_cols | added_cols).items())
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host, including any port or user info, and the path, excluding query and fragment."""
    host, path = (
        regexp_extract(null_to_empty(url), HOST_AND_PATH, group) for group in (1, 2)
    )
    return ascii_lower(host), path


def index_rules(
    ranked_rules: Sequence[UrlRule], url_counts: Mapping[str, int]
) -> dict[str, list[tuple]]:
    """Index each rule's rank, regex, name and action under its rarest token, by URL count and then by rule count."""
    rule_counts = Counter(token for rule in ranked_rules for token in rule.tokens)
    index = defaultdict(list)
    for rank, rule in enumerate(ranked_rules):
        rarest = min(
            rule.tokens,
            key=lambda token: (url_counts.get(token, 0), rule_counts[token], token),
            default=None,
        )
        index[rarest or CATCH_ALL_TOKEN].append(
            (rank, rule.regex, rule.name, rule.action)
        )
    return dict(index)


def _collect_rules_if_small(
    spark: SparkSession, rules: Iterable[UrlRule] | DataFrame
) -> set[UrlRule] | DataFrame:
    """Return the distinct rules as a set if their index is small enough to broadcast, otherwise as a DataFrame."""

    def can_broadcast(n_rules: int, n_characters: int) -> bool:
        return (
            BYTES_PER_RULE * n_rules + BYTES_PER_CHARACTER * n_characters
            <= get_setting(spark, BROADCAST_BYTES)
        )

    if not isinstance(rules, DataFrame):
        rule_set = set(rules)
        is_small = can_broadcast(
            len(rule_set), sum(len(rule.name) for rule in rule_set)
        )
        return (
            rule_set
            if is_small
            else small_table(spark, map(astuple, rule_set), RULE_SCHEMA)
        )
    rules_df, size_metrics = materialize_and_measure(
        rules.select(
            *(
                null_to_empty(F.col(name)).alias(name)
                for name in ("action", "host", "path")
            )
        ).distinct(),
        n_rules=count("*"),
        n_characters=expr("nvl(sum(length(host) + length(path)), 0)"),
    )
    return (
        {UrlRule(*row) for row in rules_df.collect()}
        if can_broadcast(**size_metrics)
        else rules_df
    )


def _extract_url_tokens() -> Column:
    return array_distinct(regexp_extract_all("address", lit(TOKEN.pattern), 0))


def _match_rules_by_broadcast(rows: DataFrame, rules: set[UrlRule]) -> DataFrame:
    """Add `decision` using a broadcast index. Only rule tokens are counted, so the rules bound the collected size."""
    spark = rows.sparkSession
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), ACTIONS.index(rule.action), rule.name)
    )
    rule_tokens = small_table(
        spark, {(token,) for rule in rules for token in rule.tokens}, "token string"
    )
    url_tokens = rows.select(explode(_extract_url_tokens()).alias("token")).join(
        broadcast(rule_tokens), "token", "semi"
    )
    index = index_rules(
        ranked_rules, dict(url_tokens.groupBy("token").count().collect())
    )
    match_batch = partial(_match_addresses, spark.sparkContext.broadcast(index))
    return rows.withColumn(
        "decision",
        map_texts(match_batch, F.col("address"), "rule string, action string"),
    )


def _match_rules_by_join(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `decision` by joining to the rule index, evaluating each distinct address once."""
    addresses = materialize(rows.groupBy("address").count())
    url_tokens = addresses.withColumn(
        "token", explode(array_append(_extract_url_tokens(), CATCH_ALL_TOKEN))
    )
    index = _build_index_table(
        rules, url_tokens.groupBy("token").agg(F.sum("count").alias("n_urls"))
    )
    is_match = regexp_like("address_expected", "regex_actual")
    matches = tiled_join(
        url_tokens.drop("count"), index, ["token"], keep=is_match
    ).selectExpr(
        "address_expected AS address", "rule_actual AS rule", "action_actual AS action"
    )
    best_match = expr(
        "min_by(struct(rule, action), struct(-length(rule), action = 'allow', rule)) AS decision"
    )
    return lookup_join(
        rows, matches.groupBy("address").agg(best_match), ["address"], "left"
    )


def _build_index_table(rules: DataFrame, url_counts: DataFrame) -> DataFrame:
    """Index each `rule`, with its `action` and `regex`, by its rarest `token`. DataFrame version of `index_rules`."""
    compiled = rules.mapInArrow(
        _compile_rules, "rule string, action string, regex string, tokens array<string>"
    )
    rule_tokens = (
        materialize(compiled).withColumn("token", explode("tokens")).drop("tokens")
    )
    token_counts = (
        rule_tokens.groupBy("token")
        .agg(count("*").alias("n_rules"))
        .join(url_counts, "token", "left")
    )
    rarest = expr("min_by(token, struct(nvl(n_urls, 0), n_rules, token)) AS token")
    return materialize(
        lookup_join(rule_tokens, token_counts, ["token"], "inner")
        .groupBy("rule", "action", "regex")
        .agg(rarest)
    )


def _compile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record(rule: UrlRule) -> dict:
        return {
            "rule": rule.name,
            "action": rule.action,
            "regex": rule.regex,
            "tokens": [*rule.tokens] or [CATCH_ALL_TOKEN],
        }

    for batch in filter(len, batches):
        yield pa.RecordBatch.from_pylist(
            [to_record(UrlRule(**fields)) for fields in batch.to_pylist()]
        )


def _match_addresses(index: Broadcast, addresses: list[bytes]) -> pa.Array:
    rules_by_token = index.value
    regex_cache = {}
    decisions = []
    for raw in addresses:
        address = raw.decode(errors="replace")
        decision = (None, None)
        tokens = {CATCH_ALL_TOKEN, *TOKEN.findall(address)}
        for rank, regex, name, action in sorted(
            rule for token in tokens for rule in rules_by_token.get(token, ())
        ):
            if rank not in regex_cache:
                regex_cache[rank] = re.compile(regex)
            if regex_cache[rank].match(address):
                decision = name, action
                break
        decisions.append(decision)
    return pa.array(decisions, pa.struct({"rule": pa.string(), "action": pa.string()}))
