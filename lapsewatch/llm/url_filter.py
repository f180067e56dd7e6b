"""URL filtering with allow/block rules, falling back to character n-gram models.

One Markov model is trained on the URLs the rules allow, and another on those they block. Unmatched
URLs are classified by their per-character log-likelihood ratio, calibrated on held-out
rule-labelled URLs. Everything runs as DataFrame operations: the models are distributed count
tables over all URLs and are never collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import settle
from lapsewatch.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Control characters used to pad the start and end of a URL.
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, with ``path`` matched as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    min_allow_probability: float = 0.5,
    calibration_folds: int = 5,
    max_broadcast_grams: int = 1_000_000,
) -> DataFrame:
    """Classify each row of ``pages``, which has ``page_id`` and ``url``, as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule``, the ``verdict``, and the models'
    per-character ``log_ratio`` and calibrated ``allow_chance``. The longest rule takes precedence,
    and block wins ties. An unmatched URL must reach ``min_allow_probability`` to be allowed. The
    models use up to ``order`` characters of context. One in ``calibration_folds`` rule-labelled
    URLs is held out from training for calibration.

    A null URL is treated as empty. Null URLs and URLs without ``://`` have an empty host and path.
    Duplicate URLs count once in the models and all get the same verdict. Unless the rules yield
    both allowed and blocked URLs, nothing can be learned and every probability is 0.5.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    pages = apply_rules(pages, rules).withColumn("url_key", F.unhex(F.md5("url")))
    urls = pages.select("url_key", "url", "ruling").distinct()
    urls = settle(
        urls.withColumn("held_out", F.xxhash64("url") % calibration_folds == 0)
    )
    scored = settle(
        urls.drop("url").join(_log_ratios(urls, order, max_broadcast_grams), "url_key")
    )

    scores = scored.select(
        "url_key", "log_ratio", _allow_probability(scored).alias("allow_chance")
    )
    prediction = F.when(
        F.col("allow_chance") >= min_allow_probability, ALLOW
    ).otherwise(BLOCK)
    verdict = F.coalesce("ruling", prediction).alias("verdict")
    joined = salted_join(pages, scores, "url_key", spread_by="page_id")
    return joined.select(
        "page_id", "host", "path", "rule", verdict, "log_ratio", "allow_chance"
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, and the best matching ``rule`` and its ``ruling``.

    ``rule`` and ``ruling`` are null if no rule matches. The host follows the first ``://``, has A-Z
    lower-cased, and includes any port or user name.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    parsed = pages.withColumns({"host": host, "path": path})
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "ruling": best_match[1]})


def _log_ratios(urls: DataFrame, order: int, max_broadcast_grams: int) -> DataFrame:
    """Average log P(allow) - log P(block) per ``url_key``, over its characters and end marker."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    ngram_array = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))"))
    ngrams = urls.select(
        "url_key", "ruling", "held_out", F.explode(ngram_array).alias("gram")
    )
    training_label = F.when(~F.col("held_out"), F.col("ruling"))
    counts = ngrams.groupBy("gram").agg(
        *(F.count_if(training_label == label).alias(label) for label in (ALLOW, BLOCK))
    )
    ratios = settle(_ngram_log_ratios(settle(counts), order))
    if ratios.count() <= max_broadcast_grams:
        scored_ngrams = ngrams.join(F.broadcast(ratios), "gram")
    else:
        scored_ngrams = salted_join(ngrams, ratios, "gram", spread_by="url_key")
    # Decimal sums are order-independent, so results are exactly reproducible.
    total = F.sum(F.col("log_ratio").cast("decimal(18, 12)")).cast("double")
    return scored_ngrams.groupBy("url_key").agg(
        (total / F.count("*")).alias("log_ratio")
    )


def _ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the log ratio of the two models' probabilities for each n-gram's last character.

    Uses Witten-Bell interpolation: a context seen ``n`` times with ``t`` distinct next characters
    gives weight ``t / (n + t)`` to the context one character shorter, and an unseen context backs
    off entirely. The effective order therefore varies with the available data.
    """
    suffixes = counts.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    suffixes = suffixes.withColumn("ending", F.right("gram", F.col("depth") + 1))
    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(label).alias(label) for label in (ALLOW, BLOCK))
    )
    suffix_counts = settle(
        suffix_counts.withColumn("context", F.left("ending", F.length("ending") - 1))
    )
    contexts = suffix_counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_followers")
            for label in (ALLOW, BLOCK)
        ),
    )
    stats = salted_join(suffix_counts, contexts, "context", spread_by="ending").drop(
        "context"
    )
    levels = salted_join(suffixes.drop(ALLOW, BLOCK), stats, "ending", spread_by="gram")
    stat_columns = stats.drop("ending").columns
    sorted_levels = F.sort_array(F.collect_list(F.struct("depth", *stat_columns)))

    def smoothed_prob(label: str) -> Column:
        def interpolate(backoff_prob: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            n_types = level[f"{label}_followers"]
            interpolated = F.try_divide(
                level[label] + n_types * backoff_prob, total + n_types
            )
            return F.coalesce(interpolated, backoff_prob)

        return F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate)

    by_ngram = levels.groupBy("gram").agg(sorted_levels.alias("levels"))
    return by_ngram.select(
        "gram", F.log(smoothed_prob(ALLOW) / smoothed_prob(BLOCK)).alias("log_ratio")
    )


def _allow_probability(scored: DataFrame) -> Column:
    """Return P(allow) given ``log_ratio``, modelling the classes as Gaussians with pooled variance.

    The two distributions are fitted on the held-out URLs, or on all rule-labelled URLs if either
    class has none held out.
    """
    labelled = scored.filter("ruling IS NOT NULL")
    for calibration_set in (labelled.filter("held_out"), labelled):
        moments = calibration_set.groupBy("ruling").agg(
            F.count("*"),
            F.round(F.avg("log_ratio"), 9),
            F.round(F.var_pop("log_ratio"), 9),
        )
        stats = {label: values for label, *values in moments.collect()}
        if len(stats) == 2:
            break
    else:
        return F.lit(0.5)
    (n_allow, allow_mean, allow_var), (n_block, block_mean, block_var) = (
        stats[ALLOW],
        stats[BLOCK],
    )
    pooled_var = (n_allow * allow_var + n_block * block_var) / (n_allow + n_block)
    slope = max(allow_mean - block_mean, 0) / max(pooled_var, _MIN_VARIANCE)
    log_odds = (F.col("log_ratio") - (allow_mean + block_mean) / 2) * slope + log(
        n_allow / n_block
    )
    return 0.5 + 0.5 * F.tanh(log_odds / 2)
