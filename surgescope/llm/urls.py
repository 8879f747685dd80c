"""Judge web addresses by fixed rules and by rules mined from labelled addresses.

Fixed rules name a host and a path. For addresses that none fits, FP-growth
finds combinations of address tokens that go with a verdict; only those with
enough support and confidence become rules. Each mined rule is filed under its
rarest token, so an address is compared only with rules that share a token.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import stored


class HostRule(NamedTuple):
    """A verdict on a host, its subdomains and the paths under ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)
#: Tasks that addresses with equal tokens are dealt out to.
SALTS = 16
#: Marks the items that stand for a verdict among an address's tokens.
VERDICT = "verdict="


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of ``url``; both empty if it is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def fixed_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule.host}")) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, marked with where they stand; plain numbers are left out."""
    parts = [F.transform(F.regexp_extract_all(text, F.lit(r"[^/.\-_]+"), F.lit(0)), _marked(mark)) for text, mark in ((host, "h:"), (path, "p:"))]
    return F.array_sort(F.array_distinct(F.filter(F.concat(*parts), lambda t: ~t.rlike(r"^..\d+$"))))


def _marked(mark: str):
    return lambda word: F.concat(F.lit(mark), word)


def always_together(labelled: DataFrame, least_support: float = 0.01) -> dict[str, str]:
    """Tokens that stand in exactly the same addresses as another one, each with the first of them.

    As single items, 25 such tokens would make 33 million frequent sets that
    all say the same. Rows are compared by two hashes of what they hold. Only
    tokens frequent enough to be mined reach the driver, at most the number of
    tokens in an address divided by ``least_support``.
    """
    kinds = labelled.groupBy("tokens", "verdict").agg(F.count(F.lit(1)).alias("n"))
    held = kinds.select(F.explode("tokens").alias("token"), "n", *[F.xxhash64(F.lit(i), "tokens", "verdict").alias(f"h{i}") for i in (0, 1)])
    seen = held.groupBy("token").agg(F.sum("n").alias("n"), F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1"))
    groups = seen.where(F.col("n") >= least_support * labelled.count()).groupBy("n", "h0", "h1").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    return {token: row["tokens"][0] for row in groups.where(F.size("tokens") > 1).collect() for token in row["tokens"][1:]}


def merged(items: Column, first_of: dict[str, str]) -> Column:
    """``items`` with each token replaced by the first of those it always occurs with."""
    if not first_of:
        return items
    index = F.map_from_arrays(F.array(*map(F.lit, first_of)), F.array(*map(F.lit, first_of.values())))
    return F.array_sort(F.array_distinct(F.transform(items, lambda t: F.coalesce(index[t], t))))


def mine_rules(labelled: DataFrame, least_support: float = 0.01, least_confidence: float = 0.9) -> DataFrame:
    """Rules (first, tokens, verdict, confidence, support) from columns tokens and verdict.

    ``first`` is the rule's rarest token, under which the rule is filed.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    rules = (
        model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(VERDICT)) & (F.col("lift") > 1))
        .where(~F.exists("antecedent", lambda t: F.startswith(t, F.lit(VERDICT))))
        .select(
            F.array_sort("antecedent").alias("needs"),
            F.substring(F.col("consequent")[0], len(VERDICT) + 1, 100).alias("verdict"),
            "confidence",
            "support",
        )
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    filed = rules.select("*", F.explode("needs").alias("token")).join(single, "token").groupBy("needs", "verdict", "confidence", "support")
    return filed.agg(F.min_by("token", F.struct("freq", "token")).alias("first"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[HostRule] = RULES,
    default: str = "allow",
    least_support: float = 0.01,
    least_confidence: float = 0.9,
    id_column: str = "page_id",
) -> DataFrame:
    """A verdict on the address of every page.

    The longest fixed rule decides. The addresses that fixed rules decide are
    the labelled examples from which rules for the others are mined; of the
    mined rules that fit, the most confident decides, then the one with more
    support, and ``default`` if none fits. Returns one row for each row of
    ``pages``: the id, ``host``, ``path``, ``rule`` (the fixed rule, or null),
    ``verdict`` and ``mined`` (the tokens of the mined rule that decided, or
    null; a token stands for all that always occurred with it). Null addresses have empty host and path. Other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    split = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    judged = stored(
        split.select("*", tokens(F.col("host"), F.col("path")).alias("tokens"), fixed_rule(F.col("host"), F.col("path"), rules).alias("fixed")),
        "split-urls",
    )
    # The host words of the fixed rules only tell which rule gave the label, so they are no evidence.
    known = F.array(*[F.lit(f"h:{word}") for word in sorted({w for r in rules for w in r.host.split(".")})])
    labelled = judged.where("fixed is not null").select(F.array_except("tokens", known).alias("tokens"), "fixed.verdict")
    first_of = always_together(labelled, least_support)
    mined = stored(mine_rules(labelled.withColumn("tokens", merged(F.col("tokens"), first_of)), least_support, least_confidence), "url-rules")
    kinds = judged.where("fixed is null").select("tokens").distinct()
    best = (
        kinds.select("tokens", merged(F.col("tokens"), first_of).alias("items"))
        .select("tokens", "items", F.explode("items").alias("first"))
        .join(mined, "first")
        .where(F.size(F.array_except("needs", "items")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "needs", "verdict")).alias("best"))
    )
    open_ = F.col("fixed").isNull()
    # Addresses made from one template have equal tokens; the salt spreads them over several tasks.
    best = best.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = judged.withColumn("salt", F.pmod(F.xxhash64("id", "path"), F.lit(SALTS)).cast("int"))
    return salted.join(best, ["tokens", "salt"], "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "fixed.rule",
        F.when(open_, F.coalesce("best.verdict", F.lit(default))).otherwise(F.col("fixed.verdict")).alias("verdict"),
        F.when(open_, F.col("best.needs")).alias("mined"),
    )
