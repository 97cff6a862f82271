"""Allow or block pages by their address, with mined association rules.

Given rules for hosts and paths decide what they fit. Their verdicts also label
the addresses from which FP-growth mines which token combinations (host
suffixes and path folders) go with allowing or blocking. A combination becomes a
rule if enough pages hold it and it settles at least half of the doubt that the
share of its verdict among all labelled pages leaves; rules that a surer shorter
one makes needless are dropped. The surest rule that applies decides the
remaining addresses. Rules are matched through an inverted index from token to
rule: a rule applies once all its tokens hit.

Null addresses, and those without ``://``, have neither host nor path. What no
rule reaches is allowed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.common import ascii_lower, stored

ALLOW, BLOCK = "allow", "block"
#: Host and path prefix with the verdict for the host, its subdomains and all below the path.
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
#: Marks a verdict among the tokens of a mined transaction.
VERDICT = "verdict="


def host_and_path(url: Column) -> tuple[Column, Column]:
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    rest = F.split(F.coalesce(rest, F.lit("")), "[?#]", 2)[0]
    host = F.split(rest, "/", 2)[0]
    return ascii_lower(host), F.substring(rest, F.length(host) + 1, F.length(rest))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, folder = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + folder)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Suffixes of the host and folders of the path; numbers name pages, not folders."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), "."))
    )
    folders = F.transform(F.filter(F.split(path, "/"), lambda p: (p != "") & ~p.rlike("^[0-9]+$")), lambda p: F.concat(F.lit("path="), p))
    return F.sort_array(F.array_distinct(F.concat(suffixes, folders)))


MINED = "rule_id long, antecedent array<string>, verdict string, confidence double, support double"


def mine_rules(labelled: DataFrame, support: float = 0.005, least_pages: int = 20, certainty: float = 0.5) -> DataFrame:
    """Rules ``rule_id, antecedent, verdict, confidence, support`` from ``tokens, verdict`` rows.

    At least ``least_pages`` rows, and a share of ``support``, hold the antecedent with the verdict.
    ``certainty`` is (confidence - base) / (1 - base), with the verdict's share of all rows as base.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(VERDICT), "verdict")).alias("items"))
    pages = baskets.count()
    if pages < least_pages or not pages:
        return labelled.sparkSession.createDataFrame([], MINED)
    # Half a page less, so that rounding never excludes a rule of exactly that many pages.
    model = FPGrowth(itemsCol="items", minSupport=max(support, (least_pages - 0.5) / pages), minConfidence=certainty).fit(baskets)
    base = F.col("confidence") / F.col("lift")
    rules = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT) & (F.col("confidence") - base >= certainty * (1 - base)) & (base < 1))
    rules = rules.select(
        F.xxhash64(F.sort_array("antecedent")).alias("rule_id"),
        F.sort_array("antecedent").alias("antecedent"),
        F.substring(F.col("consequent")[0], len(VERDICT) + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )
    rules = stored(rules, "url-rules")
    return rules.join(surest_rule(rules.select(F.col("antecedent").alias("tokens")), rules).select("rule_id").distinct(), "rule_id", "left_semi")


def surest_rule(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, rule_id, mined`` for distinct token sets: the surest rule that applies, and its verdict."""
    index = rules.select("rule_id", "verdict", "confidence", "support", F.size("antecedent").alias("size"), F.explode("antecedent").alias("token"))
    hits = baskets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    whole = hits.groupBy("tokens", "rule_id", "verdict", "confidence", "support", "size").agg(F.count("*").alias("hits")).where("hits = size")
    surest = F.struct("confidence", -F.col("size"), "support", "verdict", "rule_id")  # ties go to the shorter rule
    best = whole.groupBy("tokens").agg(F.max(surest).alias("best"))
    return best.select("tokens", "best.rule_id", F.col("best.verdict").alias("mined"))


def judge(pages: DataFrame, rules: dict[str, str] = RULES, support: float = 0.005, least_pages: int = 20, certainty: float = 0.5) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages``."""
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    seen = split.select("*", rule.alias("rule"), tokens(F.col("host"), F.col("path")).alias("tokens"))
    seen = stored(seen, "addresses")
    labelled = seen.where("rule is not null").select("tokens", verdicts[F.col("rule")].alias("verdict"))
    mined = stored(mine_rules(labelled, support, least_pages, certainty), "kept-rules")
    open_sets = seen.where("rule is null").select("tokens").distinct()
    decided = stored(surest_rule(open_sets, mined).drop("rule_id"), "decided")
    return seen.join(decided, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], "mined", F.lit(ALLOW)).alias("verdict")
    )
