"""Blocking or allowing URLs by host rules and a model of their spelling.

Listed rules decide first. Every other URL is judged by gradient-boosted trees
on lexical features (length, depth, digit ratio, entropy, parameter counts,
statistics of the host's suffixes), trained from labelled URLs. Everything is
DataFrame expressions and Spark's own tree learner; no Python runs in tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage

BLOCK, ALLOW = "block", "allow"
#: Labelled URLs of each class that the trees are trained on, at most.
SAMPLE = 10_000
#: Parts of the labelled URLs; in training, a URL's suffix rate comes from the other parts, so it does not tell the URL's own label.
FOLDS = 5
#: Suffixes that are sent to all tasks, at most; more are joined by a shuffle.
SENT = 500_000

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "hyphens", "longest_label",
    "entropy", "parameters", "suffix_rate", "suffix_seen",
]


def host_of(url: Column) -> Column:
    """From after the first '://' up to '/', '?', '#' or the end, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(_rest(url), r"\A[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From after the host up to '?', '#' or the end."""
    return F.regexp_extract(_rest(url), r"\A[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """struct(rule, verdict) of the longest fitting rule, or null.

    A rule such as 'example.org/en/' fits its host and all subdomains when the
    path starts with the rule's path. Of equally long ones the first by name counts.
    """
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    listed = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(rules[r]).alias("verdict"), F.lit(r[: r.index("/")]).alias("host"),
                 F.lit(r[r.index("/") :]).alias("path"))
        for r in sorted(rules, key=lambda r: (-len(r), r))
    ])
    fits = F.filter(listed, lambda r: ((host == r.host) | F.endswith(host, F.concat(F.lit("."), r.host))) & F.startswith(path, r.path))
    first = F.try_element_at(fits, F.lit(1))
    return F.when(first.isNotNull(), F.struct(first.rule.alias("rule"), first.verdict.alias("verdict")))


def _with_features(urls: DataFrame) -> DataFrame:
    """Adds lexical features of the columns url, host and path, all numbers and never null."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.length(F.regexp_replace(text, f"[^{pattern}]", "")).cast("double")
    size = F.length("host")
    shares = F.transform(F.array_distinct(F.split("host", "")), lambda c: 1 - F.length(F.replace("host", c, F.lit(""))) / size)
    entropy = F.when(size > 0, -F.aggregate(shares, F.lit(0.0), lambda a, p: a + F.when(p > 0, p * F.log2(p)).otherwise(0.0)))
    longest = F.array_max(F.transform(F.split("host", r"\."), F.length))
    made = {
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": count(F.col("path"), "/"), "host_labels": F.size(F.split("host", r"\.")),
        "digit_ratio": count(url, "0-9") / F.greatest(F.length(url), F.lit(1)), "hyphens": count(F.col("host"), "-"),
        "longest_label": longest, "entropy": entropy,
        "parameters": count(F.regexp_extract(url, r"\?([^#]*)", 1), "="),
    }
    return urls.withColumns({name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in made.items()})


def _suffix(host: Column) -> Column:
    """The last two names of a host."""
    return F.substring_index(host, ".", -2)


@dataclass
class UrlModel:
    trees: GBTClassificationModel | None  # none if the labels held one class only
    suffixes: DataFrame  # suffix, blocked and seen: its labelled URLs to block, and all of them


def train(labelled: DataFrame, sample: int = SAMPLE) -> UrlModel:
    """Train from the columns url and label (1 to block, 0 to allow).

    The suffixes' rates count all distinct URLs. The trees use at most ``sample``
    of each class, those with the smallest hashes. Rows without URL or label are left out. With only one
    class there is nothing to learn, and the model allows every URL.
    """
    rows = labelled.select("url", F.col("label").cast("double").alias("label")).where("url is not null and label in (0, 1)").distinct()
    fold = F.pmod(F.hash("url"), F.lit(FOLDS)).alias("fold")
    parts = rows.groupBy(_suffix(host_of(F.col("url"))).alias("suffix"), fold).agg(F.sum("label").alias("blocked"), F.count("*").alias("seen"))
    parts = cut_lineage(parts)
    suffixes = cut_lineage(parts.groupBy("suffix").agg(F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen")))
    taken = [rows.where(F.col("label") == k).orderBy(F.xxhash64("url"), "url").limit(sample) for k in (0, 1)]
    rows = taken[0].union(taken[1]).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).persist()
    if rows.select("label").distinct().count() < 2:
        rows.unpersist()
        return UrlModel(None, suffixes)
    own = parts.toDF("own_suffix", "own_fold", "own_blocked", "own_seen")
    rows = rows.join(own, (_suffix(F.col("host")) == F.col("own_suffix")) & (fold == F.col("own_fold")))
    table = _assembled(rows, suffixes, F.col("own_blocked"), F.col("own_seen")).select("features", "label").persist()
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=7).fit(table)
    table.unpersist()
    return UrlModel(trees, suffixes)


def _assembled(urls: DataFrame, suffixes: DataFrame, own_blocked: Column | int = 0, own_seen: Column | int = 0) -> DataFrame:
    """Adds the features as one vector; the suffix counts are taken less ``own_blocked`` and ``own_seen``."""
    few = suffixes.count() <= SENT
    joined = _with_features(urls).join(F.broadcast(suffixes) if few else suffixes, _suffix(F.col("host")) == F.col("suffix"), "left")
    blocked, seen = F.coalesce("blocked", F.lit(0.0)) - own_blocked, F.coalesce("seen", F.lit(0)) - own_seen
    joined = joined.withColumns({"suffix_rate": (blocked + 1) / (seen + 2), "suffix_seen": F.log1p(seen)})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)


def judge(pages: DataFrame, model: UrlModel, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    A null URL, or one without '://', has an empty host and path; the model
    judges it like any other. Other columns are not used.
    """
    urls = pages.select(F.col("page_id"), F.col("url").cast("string"))
    urls = urls.withColumns({"host": host_of(F.coalesce("url", F.lit(""))), "path": path_of(F.coalesce("url", F.lit("")))})
    if model.trees is None:
        scored = urls.withColumn("prediction", F.lit(0.0))
    else:
        scored = model.trees.transform(_assembled(urls, model.suffixes))
    by_rule = rule_for(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return scored.withColumn("listed", by_rule).select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", by_model).alias("verdict"))


#: Words in host names that are known for spam, as public category blocklists have them; they label URLs for training.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")


def label_by_words(urls: DataFrame) -> DataFrame:
    """url and label: 1 if a word of its host is a known spam word, else 0."""
    words = F.split(host_of(F.col("url")), "[^a-z]+")
    return urls.select("url", F.arrays_overlap(words, F.array(*map(F.lit, SPAM_WORDS))).cast("int").alias("label"))
