"""Judging URLs by rules and by the reputation of their hosts, with built-in functions only.

A host's share of bad pages has a beta prior centred on the estimate for its registered domain,
whose own prior is centred on the estimate for its public suffix, and that on all pages. How firm
each prior is comes from the data: from how much the groups of that level differ beyond chance. A
host with few labelled pages so borrows its neighbours' record, and one with many has its own.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import total
from daybook.llm.frames import text_or_empty
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

# Labels that form a public suffix together with a two-letter country code, as in co.uk.
_SECOND_LEVEL_DOMAINS = "ac co com edu go gov ne net or org".split()
# Words in a URL that mark gambling, pill, adult, advertising and link-farm pages.
_SPAM_WORDS = "ads adult bets betting casino pills poker porn spam viagra xxx".split()

_MAX_SYMBOL_SHARE = 0.05
# A prior weighs as much as this many pages: at least, at most, and where the data cannot tell.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 200.0
_DEFAULT_STRENGTH = 10.0
_HIERARCHY_LEVELS = ("everything", "suffix", "domain", "host")


class Rule(NamedTuple):
    """``allow`` or ``block`` a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.3,
    z_score: float = 1.645,
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``, given some ``outcomes`` (``url``, ``is_bad``).

    The longest fitting rule decides, and of equally long ones the first. Without one, a URL is
    blocked if the lower bound on its host's share of bad pages exceeds ``max_bad_share``.

    Each row gives ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and
    ``bad_share_bound``. URLs that are null or lack ``://`` have an empty host and path, and share
    one reputation. Null outcomes are ignored, and repeated ones count each time. Without outcomes
    only rules block. Null ids stay null, URLs may have any length, and other columns are not read.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    located = pages.select(
        "page_id", url_host().alias("host"), url_path().alias("path")
    )
    labelled = outcomes.select(
        url_host().alias("host"), F.col("is_bad").cast("boolean")
    )
    visits = labelled.unionByName(located.select("host"), allowMissingColumns=True)
    judged = lookup_join(
        located, materialize(host_reputations(visits, z_score)), "host"
    )
    by_reputation = F.when(F.col("bad_share_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return judged.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", by_reputation).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def host_reputations(visits: DataFrame, z_score: float = 1.645) -> DataFrame:
    """Per ``host``, the posterior mean of its share of ``is_bad`` visits, and a lower bound on it.

    The bound is Wilson's, on the posterior's mean and variance, to which the doubt about the
    prior's centre is added. By default it holds for about 95% of the hosts.
    """
    hosts = visits.groupBy("host").agg(
        F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad")
    )
    hosts = materialize(
        hosts.withColumns({"everything": F.lit(""), **_domain_and_suffix()})
    )
    pages, bad = hosts.agg(total("pages"), total("bad")).first()
    mean = (bad + 1) / (pages + _DEFAULT_STRENGTH)
    groups = _sum_page_counts(hosts, _HIERARCHY_LEVELS[:1]).withColumns(
        {"mean": F.lit(mean), "variance": F.lit(0)}
    )
    for parent, level in zip(_HIERARCHY_LEVELS, _HIERARCHY_LEVELS[1:]):
        record = F.struct("pages", "bad", "mean", "variance")
        parents = groups.select(parent, record.alias("parent"))
        groups = materialize(
            lookup_join(_sum_page_counts(hosts, (parent, level)), parents, parent)
        )
        strength = _estimate_prior_strength(groups)
        weight = F.col("pages") + strength
        mean = (F.col("bad") + strength * F.col("parent.mean")) / weight
        inherited = (strength / weight) ** 2 * F.col("parent.variance")
        variance = mean * (1 - mean) / (weight + 1) + inherited
        groups = groups.withColumns({"mean": mean, "variance": variance})

    mean = F.col("mean")
    doubt = z_score**2 * F.col("variance") / (mean * (1 - mean))
    bound = (mean + doubt / 2 - F.sqrt(doubt * (mean * (1 - mean) + doubt / 4))) / (
        1 + doubt
    )
    return groups.select(
        "host", mean.alias("bad_share"), bound.alias("bad_share_bound")
    )


def label_spam_pages(pages: DataFrame) -> DataFrame:
    """Outcomes for crawls without human labels: a page ``is_bad`` if it looks like spam or junk.

    That is, its URL holds a spam word or its visible text is riddled with symbols. Other pages
    without any text have a null outcome.
    """
    markup = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*+>"
    visible = F.regexp_replace("html", markup, "")
    symbols = F.regexp_count(visible, F.lit(r"[!#$%*|~^]"))
    is_junk = F.try_divide(symbols, F.length(visible)) > _MAX_SYMBOL_SHARE
    is_spam = text_or_empty("url").rlike(rf"(?i)\b({'|'.join(_SPAM_WORDS)})\b")
    return pages.select("url", (is_junk | is_spam).alias("is_bad"))


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def _domain_and_suffix() -> dict[str, Column]:
    """Both leave out user, port and final dot. An IP address is a domain without a suffix."""
    name = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    name = F.substring_index(name, ".", -4)
    is_address = name.rlike(r"^([0-9.]+\z|\[)")
    has_long_suffix = name.rlike(
        rf"\.({'|'.join(_SECOND_LEVEL_DOMAINS)})\.[a-z][a-z]\z"
    )

    def last_labels(count: int) -> Column:
        longer = F.substring_index(name, ".", -count - 1)
        return F.when(has_long_suffix, longer).otherwise(
            F.substring_index(name, ".", -count)
        )

    return {
        "domain": F.when(is_address, F.concat(F.lit("@"), name)).otherwise(
            last_labels(2)
        ),
        "suffix": F.when(is_address, "").otherwise(last_labels(1)),
    }


def _sum_page_counts(hosts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return hosts.groupBy(*keys).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """The moment estimate of alpha + beta, from Pearson's statistic around the parents' shares."""
    pages = F.col("pages")
    share = F.col("parent.bad") / F.col("parent.pages")
    is_mixed = (F.col("parent.bad") > 0) & (F.col("parent.bad") < F.col("parent.pages"))
    pearson = (F.col("bad") - pages * share) ** 2 / (pages * share * (1 - share))
    freedom = 1 - pages / F.col("parent.pages")
    correlation = F.try_divide(F.sum(pearson - freedom), F.sum((pages - 1) * freedom))
    estimate = (
        groups.filter(is_mixed & (pages > 0)).agg(F.round(correlation, 9)).first()[0]
    )
    if estimate is None:
        return _DEFAULT_STRENGTH
    return max(_MIN_STRENGTH, 1 / max(estimate, 1 / (_MAX_STRENGTH + 1)) - 1)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    fits = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fit = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        fits.append(F.when(on_host & F.col("path").startswith(path), fit))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))
