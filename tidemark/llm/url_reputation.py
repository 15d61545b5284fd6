"""Filtering page urls by curated rules and by the reputation of their hosts.

Labelled page outcomes give every host a beta-binomial estimate of its share
of bad pages.  The estimate is shrunk: a host starts from what is known of
its registered domain, the domain from its suffix, and the suffix from all
pages.  How strongly is measured on the outcomes themselves.  A host is
blocked only if the lower bound of its estimate is high, so a few bad pages
on a little-known host do not suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored

#: A host is blocked when its share of bad pages exceeds this at the bound: 1.645 deviations hold 95 %.
BAD_SHARE, DEVIATIONS = 0.5, 1.645
#: Suffixes of two labels below which domains are registered.
COMPOUND_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn",
                     "com.mx", "com.tr", "gov.uk", "net.au", "org.au", "org.uk"]
#: A page is thin below this many characters of text, and junk from this share of symbols on.
THIN_TEXT, JUNK_SHARE = 700, 0.02
#: Words by which pages that only advertise name themselves.
ADVERTISING = r"(?i)\b(spam|pills|casino|bets|ads)\b"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both are empty without a ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/de/``) that covers the host or a parent domain, and the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = (F.endswith(F.concat(F.lit("."), host), F.lit("." + domain)) & F.startswith(path, F.lit(slash + start)))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _levels(hosts: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, -2, 2), ".")
    suffix = F.when((F.size(labels) > 1) & last_two.isin(COMPOUND_SUFFIXES), last_two).otherwise(F.element_at(labels, -1))
    own = F.least(F.size(labels), F.size(F.split(suffix, r"\.")) + 1)
    return hosts.withColumn("suffix", suffix).withColumn(
        "domain", F.array_join(F.slice(labels, F.size(labels) - own + 1, own), "."))


def _strength(counts: DataFrame) -> float:
    """How many pages the common prior of these groups weighs, by the method of moments.

    The more the groups' shares differ beyond chance, the less it weighs.
    """
    row = counts.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("s")).first()
    if row["k"] < 2 or not 0 < row["bad"] < row["n"]:
        return 10.0
    share = row["bad"] / row["n"]
    spread, chance = row["s"] - row["n"] * share**2, share * (1 - share)
    room = row["n"] - row["nn"] / row["n"] - (row["k"] - 1)
    alike = (spread - chance * (row["k"] - 1)) / (chance * room) if room > 0 else 0.0
    alike = min(max(alike, 0.001), 0.999)
    return (1 - alike) / alike


def page_outcomes(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url`` and ``bad`` of every page, judged by what the page itself shows.

    Bad pages have hardly any text, are full of symbols, or name themselves as
    advertising in their text or footer.  Single outcomes are rough: good
    hosts have thin pages too, which is why hosts are judged by all of theirs.
    A page without html has no outcome.
    """
    html = F.col(html_col).cast("string")
    article = F.substring_index(F.substring_index(html, "<article>", -1), "</article>", 1)
    text = F.regexp_replace(article, "<[^>]*>", " ")
    footer = F.regexp_replace(F.substring_index(html, "<footer>", -1), "<[^>]*>", " ")
    symbols = F.length("text") - F.length(F.translate("text", "$%#*", ""))
    return pages.select(F.col(url_col).alias("url"), text.alias("text"), footer.alias("footer")).select(
        "url", ((F.length("text") < THIN_TEXT) | (symbols >= JUNK_SHARE * F.length("text"))
                | F.rlike("text", F.lit(ADVERTISING)) | F.rlike("footer", F.lit(ADVERTISING))).alias("bad"))


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``bad_share`` and its lower bound ``bad_share_bound`` for every ``host`` of either table.

    ``outcomes`` has the columns ``host`` and ``bad`` (boolean); rows without
    an outcome say nothing.
    """
    counts = outcomes.select("host", F.col("bad").cast("long").alias("bad"), F.lit(1).cast("long").alias("n")).where(
        "bad is not null").union(hosts.select("host", F.lit(0).cast("long"), F.lit(0).cast("long")))
    by_host = stored(_levels(counts.groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))), "hosts")
    by_domain = by_host.groupBy("domain", "suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    by_suffix = by_domain.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    total = by_suffix.agg(F.sum("bad"), F.sum("n")).first()
    overall = (total[0] or 0) / total[1] if total[1] else 0.0

    strengths = [_strength(t) for t in (by_suffix, by_domain, by_host)]
    domains = by_domain.select("domain", "suffix", F.col("bad").alias("domain_bad"), F.col("n").alias("domain_n"))
    suffixes = by_suffix.select("suffix", F.col("bad").alias("suffix_bad"), F.col("n").alias("suffix_n"))

    def shrunk(prior: Column, strength: float, bad: Column, n: Column) -> Column:
        return (F.lit(strength) * prior + bad) / (F.lit(strength) + n)

    # What a host knows from its domain, and a domain from its suffix, leaves out its own pages: they count once.
    c = F.col
    of_suffix = shrunk(F.lit(overall), strengths[0], c("suffix_bad") - c("domain_bad"), c("suffix_n") - c("domain_n"))
    of_domain = shrunk(of_suffix, strengths[1], c("domain_bad") - c("bad"), c("domain_n") - c("n"))
    share, weight = c("bad_share"), F.lit(strengths[2]) + c("n")
    return by_host.join(domains.join(suffixes, "suffix").drop("suffix"), "domain").select(
        "host", "n", shrunk(of_domain, strengths[2], c("bad"), c("n")).alias("bad_share")).select(
        "host", "bad_share", (share - DEVIATIONS * F.sqrt(share * (1 - share) / (weight + 1))).alias("bad_share_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Allow or block every page.

    ``outcomes`` labels pages: ``url`` and ``bad``.  ``rules`` maps rules to
    ``allow`` or ``block``; where one covers a page it decides, the longest
    first, and elsewhere the host's reputation does.  Returns per row of
    ``pages``: its id, ``host``, ``path``, ``rule`` (null if none), ``verdict``
    and the host's ``bad_share`` and ``bad_share_bound``.  A null url, or one
    without a scheme, has an empty host, which has a reputation like any other.
    Repeated rows each get their verdict, and other columns of ``pages`` are
    ignored, whatever their names.  An empty table gives an empty result; without
    any outcome every host is allowed.
    """
    host, path = url_parts(F.col(url_col).cast("string"))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    labelled = outcomes.select(url_parts(F.col("url").cast("string"))[0].alias("host"), "bad")
    reputation = host_reputation(labelled, parsed.select("host").distinct())
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    by_host = F.when(F.col("bad_share_bound") > BAD_SHARE, "block").otherwise("allow")
    return parsed.withColumn("rule", rule).join(reputation, "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "bad_share", "bad_share_bound")
