"""URL filtering: a curated list, extended by association rules over URL tokens.

The curated list decides the URLs it covers.  Those it blocks are the labels
from which FP-growth mines token combinations that go with blocking; rules of
enough support and confidence then judge the URLs that the list leaves open.
URLs the list leaves open count against a rule, so that what little it says
about a host does not condemn the rest of it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.sources.tables import checkpointed

BLOCKED = "."  # host labels hold no dot, and path segments begin with a slash
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def curated_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits ``host`` and ``path``, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda x: (len(x), x)):
        host, _, path = text.partition("/")
        fits = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        fits = fits & F.startswith(F.col("path"), F.lit(f"/{path}"))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def url_tokens() -> Column:
    """The distinct labels of the host and segments of the path."""
    segments = F.transform(F.split(F.lower("path"), "/"), lambda x: F.concat(F.lit("/"), x))
    parts = F.array_union(F.split("host", r"\."), segments)
    return F.filter(parts, lambda x: ~x.isin("", "/"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that go with blocking: tokens, confidence, support.

    ``labelled`` has ``tokens`` (distinct strings) and ``blocked``.  Support is
    the share of labelled rows that hold the tokens and are blocked, confidence
    the share of blocked ones among the rows that hold the tokens.

    Of tokens that occur in exactly the same rows, rules name only the first in
    the alphabet.  They match the same rows so, and the combinations of a long
    path that many URLs share do not double with each of its segments.
    """
    row = F.xxhash64("tokens").cast("decimal(20, 0)").alias("row")
    rows = labelled.select(row, F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows"))
    frequent = rows.where(F.col("n") >= min_support * labelled.count())
    together = frequent.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("same")).where(F.size("same") > 1)
    # A row's tokens, over the least support, bound how many tokens are frequent.
    spare = together.select(F.explode(F.slice("same", 2, F.size("same"))).alias("token")).agg(F.collect_list("token").alias("spare"))
    tokens = F.array_except("tokens", F.lit(spare.first()["spare"]).cast("array<string>"))
    items = F.when(F.col("blocked"), F.array_append(tokens, F.lit(BLOCKED))).otherwise(tokens)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.select(items.alias("items"))
    )
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    return rules.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``urls`` (host, path, tokens) that hold all tokens of a rule: distinct host, path.

    The index lists every rule under the rarest of its tokens, so that common
    ones, like a top-level domain, look up no rule.
    """
    used = rules.select(F.explode("tokens").alias("token")).distinct()
    each = urls.select("host", "path", "tokens", F.explode("tokens").alias("token"))
    frequent = each.join(used, "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    listed = rules.select("tokens", F.explode("tokens").alias("token")).join(frequent, "token", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))
    index = listed.groupBy(F.col("tokens").alias("needed")).agg(rarest["token"].alias("token"))
    found = each.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    return found.select("host", "path").distinct()


def judge_urls(
    pages: DataFrame, rules: dict[str, str], min_support: float = 0.001, min_confidence: float = 0.9
) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every row of ``pages``.

    ``rules`` maps ``host/path`` to a verdict; a rule fits its host and all
    subdomains if the path starts with its path, and the longest one wins.
    Where none fits, ``rule`` is null and the mined rules decide; URLs they do
    not match are allowed, null and malformed ones too.  Repeated rows stay,
    other columns are ignored.
    """
    parsed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    rule, verdict = curated_rule(rules)
    judged = checkpointed(parsed.withColumns({"rule": rule, "listed": verdict}))
    blocked = F.coalesce(F.col("listed") == "block", F.lit(False)).alias("blocked")
    labelled = judged.where("host != ''").select(url_tokens().alias("tokens"), blocked)
    mined = checkpointed(mine_rules(labelled, min_support, min_confidence))
    open_urls = judged.where("listed IS NULL AND host != ''").select("host", "path").distinct()
    matched = match_rules(open_urls.withColumn("tokens", url_tokens()), mined).withColumn("matched", F.lit("block"))
    return judged.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "matched", F.lit("allow")).alias("verdict")
    )
