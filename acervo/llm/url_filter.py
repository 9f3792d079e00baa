"""Judge URLs by host and path rules, and by a character model where no rule fits.

The URLs that the rules accept and reject train two smoothed variable-order
Markov models of characters.  The difference of a URL's log-likelihoods under
them, per character, is compared with a threshold calibrated on the same URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.llm.common import saved

#: Longest character sequence: a character and up to four before it.
ORDER = 5
#: Steps of the score, per character, among which the threshold is chosen, and its limits.
STEP, LIMIT = 0.01, 10.0


def host(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty for null or without it."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """The path, from the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, from columns host and path."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith(F.col("host"), F.lit(f".{name}"))) & F.startswith(F.col("path"), F.lit(slash + rest))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def _beginnings(back: str) -> Column:
    """The first character, the first two and so on."""
    return F.explode(F.transform(F.sequence(F.lit(1), F.length(back)), lambda k: F.substring(F.col(back), F.lit(1), k))).alias("sequence")


def _places(address: str) -> Column:
    """For every character the characters up to it, read backwards, at most ORDER of them."""
    return F.explode(F.regexp_extract_all(F.reverse(address), F.lit(f"(?s)(?=(.{{1,{ORDER}}}))"), 1)).alias("back")


def train(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratio of every character sequence.

    ``labelled`` has address, allowed and blocked (numbers of URLs).  Each
    length's estimate is smoothed with that of the next shorter context, in
    proportion to how many different characters followed the context.
    Returns sequence (backwards: the character first) and ratio.
    """
    places = labelled.select(_places("address"), "allowed", "blocked")
    counts = (
        places.groupBy("back").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        .select(_beginnings("back"), "allowed", "blocked")
        .groupBy("sequence").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    )
    counts = saved(counts.withColumn("length", F.length("sequence")), "sequences")
    levels = None
    for length in range(1, ORDER + 1):
        own = counts.filter(F.col("length") == length).withColumns(
            {"context": F.substring("sequence", 2, ORDER), "shorter": F.substring("sequence", 1, length - 1)}
        )
        context = Window.partitionBy("context")
        if length == 1:
            smoothed = own.withColumns({"p_allowed": F.lit(1 / 256), "p_blocked": F.lit(1 / 256)})
        else:
            smoothed = own.join(before.select(F.col("sequence").alias("shorter"), "p_allowed", "p_blocked"), "shorter")
        for kind in ("allowed", "blocked"):
            total, followers = F.sum(kind).over(context), F.count_if(F.col(kind) > 0).over(context)
            estimate = (F.col(kind) + (followers + 1) * F.col(f"p_{kind}")) / (total + followers + 1)
            smoothed = smoothed.withColumn(f"q_{kind}", estimate)
        before = saved(smoothed.select("sequence", F.col("q_allowed").alias("p_allowed"), F.col("q_blocked").alias("p_blocked")), "level")
        levels = before if levels is None else levels.unionByName(before)
    return saved(levels.select("sequence", F.log(F.col("p_allowed") / F.col("p_blocked")).alias("ratio")), "model")


def score(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Mean ratio over the characters of each distinct ``address``: the longest known sequence counts."""
    places = addresses.select("address").distinct().select("address", _places("address"))
    # Places repeat a lot: look each different one up once.
    backs = places.select("back").distinct().select("back", _beginnings("back"))
    known = backs.join(model, "sequence").groupBy("back").agg(F.max_by("ratio", F.length("sequence")).alias("ratio"))
    places = places.join(saved(known, "ratios"), "back", "left")
    return places.groupBy("address").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))


def threshold(scored: DataFrame) -> float:
    """The score that separates allowed from blocked URLs best, both kinds weighing the same."""
    step = F.round(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.col("score"))) / STEP).cast("long").alias("step")
    steps = scored.groupBy(step).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    # At most 2 * LIMIT / STEP + 1 rows from here on.
    below, every = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    gain = F.coalesce(F.sum("blocked").over(below), F.lit(0)) / F.sum("blocked").over(every) - F.coalesce(
        F.sum("allowed").over(below), F.lit(0)
    ) / F.sum("allowed").over(every)
    best = steps.select("step", gain.alias("gain")).orderBy(F.desc("gain"), F.abs("step"), "step").first()
    return (best["step"] - 0.5) * STEP


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and score to ``pages``.

    A rule is (``allow`` or ``block``, host/path); it fits its host and all
    subdomains if the URL's path starts with its own, and the longest wins.  Other
    URLs get the models' verdict.  Null and malformed URLs have an empty host and
    path and score 0.  Without URLs of both kinds there is nothing to compare:
    score is null and all that no rule blocks is allowed.
    """
    added = ["host", "path", "rule", "verdict", "score"]
    if clash := set(added) & set(pages.columns):
        raise ValueError(f"columns {sorted(clash)} exist already")
    parsed = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    rule, verdict = _fitting_rule(rules)
    parsed = parsed.withColumns({"rule": rule, "verdict": verdict, "_address": F.concat("host", "path")})
    addresses = parsed.groupBy(F.col("_address").alias("address")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    addresses = saved(addresses, "addresses")
    labelled = addresses.filter("allowed + blocked > 0 and address <> ''")
    if not (labelled.filter("allowed > 0").take(1) and labelled.filter("blocked > 0").take(1)):
        out = parsed.withColumns({"verdict": F.coalesce("verdict", F.lit("allow")), "score": F.lit(None).cast("double")})
        return out.drop("_address")
    scored = saved(
        addresses.join(score(addresses, train(labelled)), "address", "left").withColumn("score", F.coalesce("score", F.lit(0.0))), "scores"
    )
    limit = threshold(scored.filter("allowed + blocked > 0"))
    by_model = F.when(F.col("score") < limit, "block").otherwise("allow")
    joined = parsed.join(scored.select(F.col("address").alias("_address"), "score"), "_address", "left")
    return joined.withColumn("verdict", F.coalesce("verdict", by_model)).select(*pages.columns, *added)
