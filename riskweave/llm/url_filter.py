"""URL filter: host and path rules, then a character language-model ratio.

Rules of the form ``verdict host path`` decide the URLs they fit; the longest
fitting rule wins.  The URLs decided by rules train two variable-order Markov
models over characters, one of allowed and one of blocked URLs.  A character's
probability given the characters before it backs off smoothly from long to
short contexts.  Every other URL is judged by the length-normalised difference
of its two log-likelihoods, against a cut calibrated on rule-decided URLs that
the models did not see.  Everything is DataFrame joins and aggregates: each
distinct URL is scored once, and only counts per n-gram are shuffled.

Defined results for odd input: a null URL or one without ``://`` has an empty
host and path, fits no rule and is blocked; repeated rows are judged alike; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.tables import read_table
from riskweave.session import cut_lineage

#: Characters per n-gram: four of context and the one they predict.
ORDER = 5
#: Weight of the shorter context's estimate, in characters.
BACKOFF = 2.0
#: Probability of any character before anything is known.
UNIFORM = 1 / 128
#: One rule-decided URL in so many calibrates the cut and trains nothing.
HOLD_OUT = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def parse(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; empty where there is no ``://``."""
    part = lambda group: F.coalesce(
        F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule text and verdict; else null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"),
                                                 F.lit(r.verdict).alias("verdict")))
                        for r in longest_first])


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of a URL: that character after its context."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), "body", F.lit("\x03"))
    grams = F.transform(F.sequence(F.lit(1), F.char_length("body") + 1),
                        lambda i: F.substring(F.col("padded"), i, F.lit(ORDER)))
    return (urls.withColumn("padded", padded)
            .select("url_key", "known", "held", F.explode(grams).alias("gram")))


def fit_ratio(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference (allowed minus blocked) of every n-gram in use."""
    seen = lambda verdict: F.count_if((F.col("known") == verdict) & ~F.col("held"))
    model = grams.groupBy("gram").agg(seen("allow").alias("allow"), seen("block").alias("block"))
    table = model = cut_lineage(model)
    for verdict in ("allow", "block"):
        table = table.withColumn(f"p_{verdict}", F.lit(UNIFORM))
    for k in range(1, ORDER + 1):
        tail, context = F.substring("gram", ORDER - k + 1, k), F.expr(f"left(tail, {k - 1})")
        ends = model.groupBy(tail.alias("tail")).agg(F.sum("allow").alias("n_allow"),
                                                     F.sum("block").alias("n_block"))
        contexts = ends.groupBy(context.alias("context")).agg(F.sum("n_allow").alias("c_allow"),
                                                              F.sum("n_block").alias("c_block"))
        table = (table.withColumn("tail", tail).withColumn("context", context)
                 .join(ends, "tail").join(contexts, "context"))
        for v in ("allow", "block"):
            smoothed = (F.col(f"n_{v}") + BACKOFF * F.col(f"p_{v}")) / (F.col(f"c_{v}") + BACKOFF)
            table = table.withColumn(f"p_{v}", smoothed)
        table = table.select("gram", "p_allow", "p_block")
    return table.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("gain"))


def score_urls(urls: DataFrame) -> DataFrame:
    """Mean gain per character of every distinct URL."""
    grams = _grams(urls)
    per_url = grams.join(fit_ratio(grams), "gram").groupBy("url_key", "known", "held")
    return per_url.agg(F.avg(F.round("gain", 9)).alias("score"))


def calibrate(scores: DataFrame) -> float:
    """Cut halfway between the medians of held-out allowed and blocked URLs."""
    median = lambda v: F.percentile_approx(
        F.when(F.col("held") & (F.col("known") == v), F.col("score")), 0.5, 10000)
    row = scores.agg(median("allow").alias("a"), median("block").alias("b")).first()
    return 0.0 if row.a is None or row.b is None else (row.a + row.b) / 2


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page; the score where the models decide."""
    host, path = parse(F.col("url"))
    parsed = (pages.select("page_id", F.col("url").cast("string").alias("url"))
              .withColumns({"host": host, "path": path})
              .withColumn("hit", fitting_rule(F.col("host"), F.col("path"), rules))
              .withColumn("body", F.lower(F.regexp_extract("url", r"(?s)\A.*?://(.*)\z", 1)))
              .withColumn("url_key", F.xxhash64("body")))
    urls = (parsed.where("host != ''").groupBy("url_key", "body")
            .agg(F.min("hit.verdict").alias("known"))
            .withColumn("held", F.pmod(F.col("url_key"), F.lit(HOLD_OUT)) == 0))
    scores = cut_lineage(score_urls(urls))
    cut = calibrate(scores)
    by_model = F.when(F.col("score") >= cut, "allow").otherwise("block")
    judged = parsed.join(scores.select("url_key", "score"), "url_key", "left")
    return judged.select("page_id", "host", "path", "hit.rule",
                         F.coalesce("hit.verdict", by_model).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every row of ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
