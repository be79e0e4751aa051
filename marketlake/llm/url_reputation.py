"""Filter page addresses by rules and by the reputation of their hosts.

Some pages have labelled outcomes: good or bad. A page that no rule decides is
judged by the share of bad pages on its host. That share is shrunk step by
step: a host leans on its registered domain, the domain on its suffix, the
suffix on all pages. Each step is a beta-binomial model whose strength is
estimated from how much the groups differ beyond chance, so that a host with
few outcomes follows its domain and one with many speaks for itself. A page is
blocked if the lower posterior bound of the share exceeds a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import stored, without

#: Second-level labels that countries use as suffixes, as in ``co.uk``.
SHARED_SECOND_LABELS = "ac|co|com|edu|gov|net|org"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rule_of(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        at, slash, rest = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add the posterior share of a level: ``share`` leans on the column ``prior``."""
    rate, chance = F.col("bad") / F.col("n"), F.col("prior") * (1 - F.col("prior"))
    spread = groups.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(rate - F.col("prior"), F.lit(2))).alias("seen"),
        F.sum(chance).alias("expected"),
        F.sum(chance * (F.col("n") - 1)).alias("room"),
    ).first()
    beyond = ((spread.seen or 0.0) - (spread.expected or 0.0)) / spread.room if spread.room else 0.5
    strength = 1 / min(0.99, max(0.001, beyond)) - 1
    share = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
    return groups.withColumn("share", share).withColumn("weight", F.col("n") + strength)


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], most_bad: float = 0.2, deviations: float = 1.64
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share`` to pages.

    ``outcomes`` has ``page_id`` and ``bad``; null outcomes teach nothing, and
    a page may have several. ``rules`` are pairs of ``allow`` or ``block`` and
    ``host/path``. A rule fits its host and all subdomains where the path starts
    with the rule's; the longest wins. ``rule`` is null where none fits. The
    verdict is then ``block`` if the share of bad pages, less so many standard
    ``deviations``, is above ``most_bad``, and else ``allow``.

    The host follows the first ``://`` of ``url``. Null addresses and those
    without it have an empty host and path and share one reputation. Without
    any outcome only rules block. All columns stay but those of the names above.
    """
    pages = without(pages, "host", "path", "rule", "verdict", "bad_share")
    part = lambda pattern: F.coalesce(F.regexp_extract("url", rf"(?s)^.*?://{pattern}", 1), F.lit(""))
    placed = pages.withColumn("host", F.translate(part("([^/?#]*)"), _UPPER, _LOWER)).withColumn("path", part("[^/?#]*([^?#]*)"))
    known = outcomes.where("bad IS NOT NULL").groupBy("page_id").agg(F.count("*").alias("n"), F.count_if("bad").alias("bad"))
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("bad", "n")]
    plain = F.regexp_replace("host", r"^.*@|:\d*$", "")
    domain = F.regexp_extract(plain, rf"([^.]+\.(?:(?:{SHARED_SECOND_LABELS})\.[^.]{{2}}|[^.]+))$", 1)
    hosts = stored(
        placed.select("page_id", "host").join(known, "page_id", "left").groupBy("host").agg(*sums)
        .withColumn("domain", F.when(domain == "", plain).otherwise(domain))
        .withColumn("suffix", F.regexp_extract("domain", r"^[^.]*\.?(.*)$", 1))
    )
    total = hosts.agg(*sums).first()
    prior = F.lit((total.bad or 0) / total.n if total.n else 0.0)
    suffixes = _shrunk(stored(hosts.groupBy("suffix").agg(*sums).withColumn("prior", prior)))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix")
    domains = _shrunk(stored(domains))
    judged = _shrunk(stored(hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain")))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    own = F.when(F.col("share") - deviations * deviation > most_bad, "block").otherwise("allow")
    judged = stored(judged.select("host", F.col("share").alias("bad_share"), own.alias("_own")))
    found = placed.join(judged, "host").withColumn("_found", _rule_of(F.col("host"), F.col("path"), rules))
    return found.select(
        *pages.columns, "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", "_own").alias("verdict"), "bad_share",
    )
