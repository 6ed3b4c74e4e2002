"""URL filter: host and path rules first, gradient-boosted trees on lexical features for the rest.

Everything is a DataFrame expression or Spark's own machine learning; no Python runs on
the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that the trees learn from, about.
TRAIN_URLS = 20_000
#: Last host labels are counted in so many hashed groups, so their table has a fixed largest size.
SUFFIX_GROUPS = 4096
FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "suffix_share", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path begins as the rule's."""

    verdict: str
    pattern: str  #: host and path, such as example.com/en/

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


def with_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host and path. The host ends at the first /, ? or #, the path at the first ? or #; both are empty without ://."""
    rest = F.when(F.contains(F.col(url_col), F.lit("://")), F.expr(f"substring(`{url_col}`, length(substring_index(`{url_col}`, '://', 1)) + 4)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return urls.withColumns({"host": F.translate(host, upper, lower), "path": path})


def matching_rule(rules: Sequence[Rule], value: str) -> Column:
    """The longest rule that fits host and path: its attribute named value, null where none fits."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        host = F.col("host")
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(F.col("path"), F.lit(rule.path))
        out = F.when(fits, F.lit(getattr(rule, value))).otherwise(out)
    return out


def with_features(urls: DataFrame, suffixes: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the lexical features of each URL."""
    text = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    letters = F.array_distinct(F.split(text, ""))

    def count(of: Column, chars: str) -> Column:
        return F.length(of) - F.length(F.translate(of, chars, ""))

    def part(letter: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, letter, F.lit("")))) / size
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    found = urls.withColumns({
        "length": F.length(text), "host_length": F.length("host"), "depth": count(F.col("path"), "/"),
        "digit_ratio": count(text, "0123456789") / size,
        "entropy": F.aggregate(letters, F.lit(0.0), lambda total, letter: total + part(letter)),
        "parameters": F.when(F.contains(text, F.lit("?")), 1 + count(text, "&")).otherwise(0), "host_labels": count(F.col("host"), ".") + 1,
        "suffix_group": _suffix_group(),
    })
    return found.join(F.broadcast(suffixes), "suffix_group", "left").fillna(0.0, ["suffix_share", "suffix_blocked"])


def _suffix_group() -> Column:
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_GROUPS))


@dataclass
class UrlModel:
    """Boosted trees with the statistics of last host labels."""

    suffixes: DataFrame
    trees: PipelineModel | None
    usual: float  #: the only label seen, where there was no second one to learn from


def train(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked", train_urls: int = TRAIN_URLS) -> UrlModel:
    """Learn from URLs with host, path and a label, 1 for blocked and 0 for allowed.

    Statistics of last host labels cover all labelled rows. The trees learn from about
    train_urls of them, chosen by a hash of the URL. Rows with a null label are left out.
    """
    known = labelled.where(F.col(blocked_col).isin(0, 1))
    total, blocked = known.agg(F.count("*"), F.sum(blocked_col)).first()
    groups = known.groupBy(_suffix_group().alias("suffix_group"))
    suffixes = groups.agg((F.count("*") / F.lit(max(total, 1))).alias("suffix_share"), ((F.sum(blocked_col) + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    if not total or blocked in (0, total):
        return UrlModel(suffixes, None, float(bool(blocked)))
    chosen = known.where(F.pmod(F.xxhash64(url_col), F.lit(1 << 20)) < train_urls / total * (1 << 20))
    if chosen.select(blocked_col).distinct().count() < 2:
        chosen = known
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learn = assembler.transform(with_features(chosen, suffixes, url_col)).select("features", F.col(blocked_col).cast("double").alias("label"))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(learn)
    return UrlModel(suffixes, PipelineModel([assembler, trees]), 0.0)


def judge(urls: DataFrame, rules: Sequence[Rule], model: UrlModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    Returns one row per input row: id_col, host, path, rule (the longest one that fits,
    else null), verdict (the rule's, else the trees') and by_rule. A null URL or one
    without :// has an empty host and path, so only the trees judge it. Repeated rows give
    repeated results; other columns are ignored.
    """
    found = with_parts(urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    found = found.withColumns({"rule": matching_rule(rules, "pattern"), "by_rule": matching_rule(rules, "verdict")})
    if model.trees is None:
        found = found.withColumn("prediction", F.lit(model.usual))
    else:
        found = model.trees.transform(with_features(found, model.suffixes))
    verdict = F.coalesce("by_rule", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
    return found.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), F.col("by_rule").isNotNull().alias("by_rule"))
