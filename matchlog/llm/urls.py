"""URL filtering by listed rules and by the reputation of hosts.

The reputation of a host is the posterior of its share of bad pages. Each
level's prior is the level above: a host starts from its registered domain,
a domain from its suffix, and a suffix from all pages; the weight of each
prior is estimated from how much the groups of that level differ. A host
without labelled pages is judged by its prior alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlog.llm.columns import let, log_factorial, lower_ascii
from matchlog.llm.storage import stored

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


@dataclass(frozen=True)
class ReputationParams:
    """A host is blocked if its share of bad pages exceeds ``bad_share`` with probability ``certainty``.

    ``suffixes`` lists public suffixes of more than one label; any other
    host's suffix is its last label. The weight of a prior, in pages, stays
    between the two given bounds.
    """

    bad_share: float = 0.5
    certainty: float = 0.95
    suffixes: tuple[str, ...] = ("co.uk", "org.uk", "com.au", "co.jp", "com.br")
    least_weight: float = 2.0
    most_weight: float = 1000.0


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule is a host and the start of a path, such as ``net/``; it fits the
    host itself and all its subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(host: Column, params: ReputationParams) -> list[Column]:
    """Suffix and registered domain of a host."""
    labels = F.split(host, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    long_suffix = last(2).isin(*params.suffixes) if params.suffixes else F.lit(False)
    return [F.when(long_suffix, last(2)).otherwise(last(1)), F.when(long_suffix, last(3)).otherwise(last(2))]


def _posterior(groups: DataFrame, parents: DataFrame, parent: str, params: ReputationParams) -> DataFrame:
    """``groups`` (with ``bad`` and ``pages``) with the parameters ``a`` and ``b`` of their beta posteriors.

    The prior's mean is the parent's posterior mean. Its weight follows by
    moments: groups of binomial counts scatter around their parents by
    m(1-m)/n plus what the groups truly differ by. A group without pages
    may also be off by what its parent's share is uncertain by, so its weight
    is less.
    """
    size = F.col("a") + F.col("b")
    with_mean = groups.join(parents.select(parent, (F.col("a") / size).alias("mean"), (size / (size + 1)).alias("sure")), parent)
    spread = F.col("mean") * (1 - F.col("mean"))
    off = F.col("bad") - F.col("pages") * F.col("mean")
    extra = F.sum(off * off - F.col("pages") * spread) / F.sum(F.col("pages") * (F.col("pages") - 1) * spread)
    weight = F.when(extra > 0, F.greatest(F.lit(params.least_weight), F.least(F.lit(params.most_weight), 1 / extra - 1))
                    ).otherwise(params.most_weight)
    weighed = with_mean.crossJoin(F.broadcast(with_mean.agg(F.coalesce(weight, F.lit(params.most_weight)).alias("weight"))))
    both = F.col("sure") * F.col("weight") / (F.col("weight") + 1)
    weighed = weighed.withColumn("weight", F.when(F.col("pages") == 0, both / (1 - both)).otherwise(F.col("weight")))
    return weighed.select(*groups.columns, (F.col("bad") + F.col("weight") * F.col("mean")).alias("a"),
                          (F.col("pages") - F.col("bad") + F.col("weight") * (1 - F.col("mean"))).alias("b"))


def _with_unlabelled(groups: DataFrame, name: str, parents: DataFrame, parent: str) -> DataFrame:
    """``groups`` and, for each parent, a group without pages that stands for all its unlabelled ones.

    It is named ``/`` and the parent; no host has a slash.
    """
    none = F.lit(0.0)
    return groups.select(name, parent, "bad", "pages").union(parents.select(F.concat(F.lit("/"), parent), parent, none, none))


def beta_above(a: Column, b: Column, cut: float, points: int = 400) -> Column:
    """P(X > cut) for X beta(a, b).

    The density of beta(a + 1, b + 1), which is finite everywhere, is summed
    over eight standard deviations around its mean; what the two distributions
    differ by has a closed form.
    """
    log_beta = log_factorial(a - 1) + log_factorial(b - 1) - log_factorial(a + b - 1)
    differ = F.exp(a * F.log(F.lit(cut)) + b * F.log(F.lit(1 - cut)) - log_beta) * (cut * (a + b) / b - 1) / a
    a, b = a + 1, b + 1
    mean = a / (a + b)
    sd = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    ends = F.struct(F.greatest(F.lit(0.0), mean - 8 * sd).alias("lo"), F.least(F.lit(1.0), mean + 8 * sd).alias("hi"), mean.alias("m"),
                    a.alias("a"), b.alias("b"))

    def chance(e):
        x = lambda i: e["lo"] + (e["hi"] - e["lo"]) * (i + 0.5) / points
        log_density = lambda v: (e["a"] - 1) * F.log(v / e["m"]) + (e["b"] - 1) * F.log((1 - v) / (1 - e["m"]))
        both = F.aggregate(F.sequence(F.lit(0), F.lit(points - 1)), F.struct(F.lit(0.0).alias("all"), F.lit(0.0).alias("above")),
                           lambda s, i: let(F.exp(log_density(x(i))), lambda d: F.struct(
                               (s["all"] + d).alias("all"), (s["above"] + F.when(x(i) > cut, d).otherwise(0.0)).alias("above"))))
        return let(both, lambda s: s["above"] / s["all"])

    return let(ends, chance) + differ


def reputations(outcomes: DataFrame, params: ReputationParams = ReputationParams()) -> DataFrame:
    """The posterior of every labelled host: ``host``, ``pages``, ``bad``, ``bad_share`` and ``blocked``.

    ``outcomes`` has ``url`` and ``bad`` (0 or 1) for labelled pages. Pages
    are counted per host before anything is joined, so a host with very many
    pages costs no more than any other. One page more of either kind is added
    to the counts over all pages, which keeps every posterior proper. Rows
    with no ``pages`` stand for the unlabelled hosts of a domain (``/`` and the
    domain), of the unlabelled domains of a suffix (``//`` and the suffix) and
    of all other suffixes (``///``).
    """
    suffix, domain = _levels(F.col("host"), params)
    hosts = stored(outcomes.filter("bad in (0, 1)").select(host_of(F.col("url")).alias("host"), "bad").filter("host <> ''")
                   .groupBy("host").agg(F.sum("bad").cast("double").alias("bad"), F.count("*").cast("double").alias("pages"))
                   .select("host", domain.alias("domain"), suffix.alias("suffix"), F.lit("").alias("top"), "bad", "pages"), "hosts")
    total = lambda *keys: hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
    top = total("top").select("top", (F.col("bad") + 1).alias("a"), (F.col("pages") - F.col("bad") + 1).alias("b"))
    suffixes = stored(_posterior(_with_unlabelled(total("suffix", "top"), "suffix", top, "top"), top, "top", params), "suffixes")
    domains = stored(_posterior(_with_unlabelled(total("domain", "suffix"), "domain", suffixes, "suffix"), suffixes, "suffix", params), "domains")
    judged = _posterior(_with_unlabelled(hosts, "host", domains, "domain"), domains, "domain", params)
    return judged.select("host", F.col("pages").cast("bigint").alias("pages"), F.col("bad").cast("bigint").alias("bad"),
                         (F.col("a") / (F.col("a") + F.col("b"))).alias("bad_share"),
                         (beta_above(F.col("a"), F.col("b"), params.bad_share) >= params.certainty).alias("blocked"))


def judge_hosts(names: DataFrame, hosts: DataFrame, params: ReputationParams = ReputationParams()) -> DataFrame:
    """``host``, ``bad_share`` and ``blocked`` of every host in ``names``; unlabelled ones have the verdict of their nearest level with labels."""
    suffix, domain = _levels(F.col("host"), params)
    found = names.select("host").filter("host <> ''").distinct().join(hosts.filter("pages > 0").select("host", "bad_share", "blocked"), "host", "left")
    levels = {"/": domain, "//": suffix, "///": F.lit("")}
    for mark, name in levels.items():
        group = hosts.filter("pages = 0").select(F.col("host").alias("_group"), F.col("blocked").alias("_blocked"))
        found = (found.withColumn("_name", F.concat(F.lit(mark), name)).join(group, F.col("_name") == F.col("_group"), "left")
                 .select("host", "bad_share", F.coalesce("blocked", "_blocked").alias("blocked")))
    return found


def judge_urls(pages: DataFrame, hosts: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               params: ReputationParams = ReputationParams()) -> DataFrame:
    """The verdict on every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (``allow`` or ``block``) and the host's ``bad_share`` (null if
    it has no labelled page). A rule decides where one fits, else the host's
    reputation, which for a host without labelled pages is that of its domain,
    suffix or all pages, whichever is the nearest with labels. A null url or
    one without ``://`` is allowed; its host and path are empty.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).join(
        stored(judge_hosts(parts, hosts, params), "host-verdicts"), "host", "left")
    by_host = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "bad_share")
