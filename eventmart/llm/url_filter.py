"""URL filtering by rules and, where none fits, by two character models.

URLs that the rules allow and URLs that they block each train a smoothed model of characters
after up to ORDER others. A URL is judged by the mean log ratio of its characters'
probabilities in the two models, against a threshold between the two groups of known URLs.
All of it is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import checkpointed

ORDER = 4
#: Characters that are cut into runs together, so that a URL of any length takes time in proportion.
PIECE = 1000
#: Characters that an unseen context deems equally likely.
ALPHABET = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START, END = "\x02", "\x03"
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path begins like this one."""

    verdict: str
    host: str
    path: str


def url_parts(url: str) -> tuple[Column, Column, Column]:
    """What stands after the first `://`: the host up to `/`, `?` or `#`, A-Z as a-z, the path up to `?` or `#`, and the rest."""
    parts = [F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)([^?#]*)([\s\S]*)", i), F.lit("")) for i in (1, 2, 3)]
    return F.translate(parts[0], UPPER, LOWER), parts[1], parts[2]


def matching_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits the columns host and path, and its verdict; null without one."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _grams(sites: DataFrame) -> DataFrame:
    """Every character of a site with the ORDER characters before it: id, known, gram.

    Long sites are first cut into pieces that overlap by ORDER, so no row carries a whole site.
    """
    text = F.concat(F.lit(START * ORDER), "site", F.lit(END))
    begins = F.sequence(F.lit(1), F.length("site") + 1, F.lit(PIECE))
    pieces = sites.select("id", "known", F.explode(F.transform(begins, lambda i: F.substring(text, i, F.lit(PIECE + ORDER)))).alias("piece"))
    places = F.sequence(F.lit(1), F.length("piece") - ORDER)
    return pieces.select("id", "known", F.explode(F.transform(places, lambda i: F.substring("piece", i, F.lit(ORDER + 1)))).alias("gram"))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """For each gram, the log ratio of its last character's probabilities in the allowed and the blocked URLs.

    Each context length mixes its own frequencies with those of the next shorter one, which
    weighs as much as the context has distinct characters.
    """
    counts = grams.groupBy("gram").agg(*(F.sum((F.col("known") == v).cast("long")).alias(v) for v in (ALLOW, BLOCK)))
    ends = counts.select("gram", ALLOW, BLOCK, F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("length"))
    ends = ends.withColumn("end", F.expr("right(gram, length)"))
    own = ends.groupBy("length", "end").agg(*(F.sum(v).alias(v) for v in (ALLOW, BLOCK))).withColumn("context", F.expr("left(end, length - 1)"))
    totals = own.groupBy("length", "context").agg(
        *(F.sum(v).alias(f"{v}_total") for v in (ALLOW, BLOCK)), *(F.sum((F.col(v) > 0).cast("long")).alias(f"{v}_distinct") for v in (ALLOW, BLOCK))
    )
    level = own.join(totals, ["length", "context"]).drop("context")
    found = ends.select("gram", "length", "end").join(level, ["length", "end"])
    levels = found.groupBy("gram").agg(
        *(F.max(F.when(F.col("length") == n, F.struct(v, f"{v}_total", f"{v}_distinct"))).alias(f"{v}{n}") for v in (ALLOW, BLOCK) for n in range(1, ORDER + 2))
    )

    def probability(verdict: str) -> Column:
        def longer(shorter: Column, n: int) -> Column:
            count, total, distinct = (F.col(f"{verdict}{n}.{verdict}{part}") for part in ("", "_total", "_distinct"))
            return F.when(total > 0, (count + distinct * shorter) / (total + distinct)).otherwise(shorter)

        return reduce(longer, range(1, ORDER + 2), F.lit(1 / ALPHABET))

    return levels.select("gram", (F.log(probability(ALLOW)) - F.log(probability(BLOCK))).alias("ratio"))


def judge_urls(df: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row for each input row: key, host, path, rule, verdict, ratio.

    The longest rule that fits decides. Without one, a URL is allowed if its mean log ratio is
    above the threshold: the point between the means of known allowed and blocked URLs, nearer
    to the group that spreads less. If either group is empty, the other URLs are allowed. Null
    URLs and those without `://` have an empty host and path. Other columns are not read.

    The models see everything after `://`. What is equal there is modelled and scored once,
    however often it occurs.
    """
    host, path, rest = url_parts(url)
    name, verdict = matching_rule(rules)
    pages = df.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), rest.alias("rest")).withColumns({"rule": name, "known": verdict})
    pages = pages.withColumn("site", F.concat("host", "path", "rest"))
    sites = checkpointed(pages.groupBy("site").agg(F.first("known").alias("known")).withColumn("id", F.monotonically_increasing_id()))
    grams = _grams(sites)
    scores = checkpointed(grams.join(_log_ratios(grams), "gram").groupBy("id", "known").agg(F.avg("ratio").alias("ratio")))
    groups = {row[0]: row for row in scores.where("known is not null").groupBy("known").agg(F.avg("ratio"), F.stddev_pop("ratio")).collect()}
    threshold = float("-inf")
    if len(groups) == 2:
        (_, high, above), (_, low, below) = groups[ALLOW], groups[BLOCK]
        threshold = (high * below + low * above) / (above + below) if above + below else (high + low) / 2
    judged = pages.join(sites.join(scores.select("id", "ratio"), "id").select("site", "ratio"), "site", "left")
    return judged.select(
        F.col("key").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("known", F.when(F.col("ratio") > threshold, ALLOW).otherwise(BLOCK)).alias("verdict"),
        "ratio",
    )
