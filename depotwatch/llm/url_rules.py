"""Apply URL allowlists and blocklists with a sort-merge range join.

With its labels reversed, a host sorts directly before all its subdomains, so each rule covers one key interval, and any
two intervals are either nested or disjoint. URLs and rules are sorted together and matched in a single sweep, using a
stack of open intervals. Rules are never broadcast, so a list can be as large as the crawl.

All rules for a host share an interval and are held in memory together. If a host has too many rules for that, their
paths are included in the keys. Each path then has its own interval, which is open only for URLs with that path prefix.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.llm.columns import ascii_lower, sanitize_text
from depotwatch.operators.skew import max_group_rows

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::[0-9]*+)?\z"
_SAMPLES_PER_RANGE = 20
# Length of the key prefix used for range partitioning. Full keys are compared within a partition.
_ROUTING_CHARS = 255
_MIN_SALT = -(2**63)
# Field order defines precedence: the greatest matching rule applies.
_RANKED_RULE_SCHEMA = (
    "struct<length: int, host_length: int, name: string, verdict: string>"
)

_RankedRule = tuple[int, int, str, str]
_Bounds = list[tuple[str, int]]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    key: str = "page_id",
    url: str = "url",
    bare_hosts: bool = False,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. A rule's name is its host plus its path. The longest name takes precedence, with ties going to the
    longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Hosts are ASCII-lowercased before comparison. A URL that is null or lacks ``://`` gets an empty host and path and
    matches no rule. A rule with a null path matches every path; rules without a host or a valid verdict are ignored.
    Every input row, including duplicates, produces one output row, and empty input gives empty output. ``key`` is only
    used to salt skewed hosts across tasks. All input columns are shuffled, so select only those you need. The added
    columns overwrite any with the same name.

    The host is everything between ``://`` and the path. ``bare_hosts`` strips the userinfo, port and trailing dot, any
    of which could otherwise be used to bypass a rule.

    URLs are shuffled once, plus once for each domain level at which a host has more than ``max_group_rows`` rules.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(host, _HOST_STRIP_PATTERN, "")
    row = F.struct("*").withField("host", ascii_lower(host))
    matched = urls = pages.select(
        row.alias("row"),
        path.alias("path"),
        F.lit(None).cast(_RANKED_RULE_SCHEMA).alias("best"),
    )
    salt = F.xxhash64(f"row.{key}")
    for url_key, intervals in _build_sweeps(rules, F.col("row.host"), F.col("path")):
        matched = _range_join(
            matched.withColumn("key", url_key),
            intervals,
            salt,
            _range_bounds(urls, url_key, salt),
        )
    result = (
        F.col("row")
        .withField("path", F.col("path"))
        .withField("rule", F.col("best.name"))
    )
    result = result.withField("verdict", F.coalesce("best.verdict", F.lit(default)))
    return matched.select(result.alias("row")).select("row.*")


def _build_sweeps(
    rules: DataFrame, url_host: Column, url_path: Column
) -> Iterator[tuple[Column, DataFrame]]:
    """Yield the URL join key and the rule intervals for each sweep.

    A ``rule`` matches if its ``key`` and ``path`` are prefixes of the URL's key and path.
    """
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    name = F.concat(host, path)
    host_level = F.size(_reversed_host_labels(host))
    rule = (
        F.struct(F.length(name), F.length(host), name, "verdict")
        .cast(_RANKED_RULE_SCHEMA)
        .alias("rule")
    )
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    skewed_hosts = (
        rules.groupBy(host.alias("host"))
        .count()
        .filter(F.col("count") > max_group_rows(rules))
    )
    skewed_levels = [
        level for (level,) in skewed_hosts.select(host_level).distinct().collect()
    ]
    for level in skewed_levels:
        by_path = rules.filter(host_level == level).select(
            _path_key(host, level, path).alias("key"), rule
        )
        yield _path_key(url_host, level, url_path), by_path.withColumn(
            "path", F.lit("")
        )
    by_host = rules.filter(~host_level.isin(skewed_levels)).select(
        _host_key(host).alias("key"), path.alias("path"), rule
    )
    yield _host_key(url_host), by_host


def _reversed_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _host_key(host: Column) -> Column:
    """Build a reversed-host key, e.g. ``org.example.www.``, so that each parent domain's key is a prefix of it."""
    return F.concat(F.array_join(_reversed_host_labels(host), "."), F.lit("."))


def _path_key(host: Column, level: int, path: Column) -> Column:
    """Build a host-and-path key, e.g. ``org.example#/en/`` for ``www.example.org/en/`` at level 2.

    ``#`` is a safe separator because it cannot occur in a URL's host or path.
    """
    return F.concat(
        F.array_join(F.slice(_reversed_host_labels(host), 1, level), "."),
        F.lit("#"),
        path,
    )


def _range_join(
    urls: DataFrame, intervals: DataFrame, salt: Column, bounds: _Bounds
) -> DataFrame:
    """Update each URL's ``best`` rule if ``intervals`` contains a match with higher precedence.

    Each URL goes to one range partition, and each rule is replicated to every partition its interval overlaps.
    """

    @F.arrow_udf("int")
    def get_partition_id(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist(), strict=True)
        return pa.array(
            [bisect_right(bounds, salted_key) for salted_key in salted_keys], pa.int32()
        )

    @F.arrow_udf("int")
    def get_last_partition_id(keys: pa.Array) -> pa.Array:
        last_ids = [
            bisect_right(bounds, key, key=lambda bound: bound[0][: len(key)])
            for key in keys.to_pylist()
        ]
        return pa.array(last_ids, pa.int32())

    key_prefix = F.left("key", F.lit(_ROUTING_CHARS))
    partition_ids = F.sequence(
        get_partition_id(key_prefix, F.lit(_MIN_SALT)),
        get_last_partition_id(key_prefix),
    )
    sorted_rows = (
        urls.withColumn("range", get_partition_id(key_prefix, salt))
        .unionByName(
            intervals.withColumn("range", F.explode(partition_ids)),
            allowMissingColumns=True,
        )
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("key", F.col("rule").isNull())
        .select("rule", *urls.columns)
    )
    matched = sorted_rows.mapInArrow(_sweep, sorted_rows.schema)
    return matched.withColumn("best", F.greatest("best", "rule")).drop("key", "rule")


def _range_bounds(urls: DataFrame, key: Column, salt: Column) -> _Bounds:
    """Sample (key, salt) bounds that split the URLs into balanced partitions. The bounds do not affect verdicts."""
    sample_size = _SAMPLES_PER_RANGE * int(
        urls.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_keys = urls.select(F.left(key, F.lit(_ROUTING_CHARS)), salt)
    sample = salted_keys.sample(
        sample_size / max(sample_size, urls.count()), seed=0
    ).take(2 * sample_size)
    return sorted(map(tuple, sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


class _OpenInterval:
    """Rules for one key, active while the sweep is processing keys with that prefix."""

    def __init__(self, key: str):
        self.key = key
        self._by_length: dict[int, dict[str, _RankedRule]] = {}

    def add(self, path: str, rule: _RankedRule) -> None:
        rules_by_path = self._by_length.setdefault(len(path), {})
        rules_by_path[path] = max(rule, rules_by_path.get(path, rule))

    def fitting(self, path: str) -> Iterator[_RankedRule]:
        """Yield each rule whose path is a prefix of ``path``."""
        return (
            rules[path[:length]]
            for length, rules in self._by_length.items()
            if path[:length] in rules
        )


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted rule and URL rows, and yield the URL rows with their best matching ``rule``."""
    stack: list[_OpenInterval] = []
    for batch in batches:
        best_rules, rules = [], batch["rule"]
        for rule, key, path in zip(
            rules.to_pylist(),
            batch["key"].to_pylist(),
            batch["path"].to_pylist(),
            strict=True,
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                best_rules.append(
                    max(
                        (
                            match
                            for interval in stack
                            for match in interval.fitting(path)
                        ),
                        default=None,
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_OpenInterval(key))
            stack[-1].add(path, tuple(rule.values()))
        if best_rules:
            yield batch.filter(rules.is_null()).set_column(
                0, batch.field("rule"), pa.array(best_rules, rules.type)
            )
