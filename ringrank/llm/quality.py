"""Quality filtering: two fixed thresholds, then robust outlier detection within peer groups.

Typical statistics vary by language and source: German words are long, and source code is full of
symbols. So instead of one threshold per statistic, each language and source gets a minimum
covariance determinant (MCD) estimate, which is robust to low-quality documents. A document is
rejected if its Mahalanobis distance from that estimate is too large.

Uses only DataFrame functions. The texts are read once, and only their statistics are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, posexplode

from ringrank.functions.columns import named
from ringrank.llm.corpus import WHITE_SPACE, with_shuffle_hash_hint, sql_let
from ringrank.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from ringrank.operators.joins import skew_join
from ringrank.storage.scratch import ScratchFolder, materialize

_WINDOW_WORDS = 8
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Feature expressions, each with the standard deviation allowed even in the most uniform peer
# group. The log and square root transforms stabilize the variance of the ratios.
_FEATURE_MIN_SPREADS = {
    "ln(word_chars / n_words)": 0.10,
    "sqrt(n_symbols / n_words)": 0.10,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

# Peer group keys, from most to least specific. A null language or source is a regular key value.
_PEER_GROUP_KEYS = ("to_json(array(lang, source))", "to_json(array(lang))", "'[]'")
_CONTENT_HASH = "xxhash64(text, to_json(array(lang, source)))"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words: Minimum word count. Shorter documents fail.
        max_repeat_percent: Maximum percentage of a document's words in repeated 8-word windows.
        support: Fraction of a peer group assumed to be inliers.
        false_alarm_rate: Fraction of normally distributed documents that would be rejected.
        min_peers: Minimum number of distinct documents in a peer group. A smaller source falls
            back to its whole language, and a smaller language to the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    false_alarm_rate: float = 1e-5
    min_peers: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` for the fixed thresholds; ``kept``; and the Mahalanobis
    ``distance``, which is null if ``base_failed``. Null and empty texts fail with counts of 0.
    Ids do not affect the result. Duplicates get the same result and count once in the baseline.
    """
    return _apply_quality_rules(docs, rules).drop("content")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``."""
    rejected = (
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .selectExpr("struct(doc_id, content) AS key")
    )
    rows = docs.selectExpr(
        f"struct(doc_id, {_CONTENT_HASH} AS content) AS key", "struct(*) AS row"
    )
    return rows.join(
        with_shuffle_hash_hint(materialize(rejected.distinct())), "key", "left_anti"
    ).select("row.*")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    base_failed = (
        f"n_words < {max(rules.min_words, 1)} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    features = materialize(_compute_text_stats(docs)).selectExpr(
        "*",
        f"{base_failed} AS base_failed",
        f"if({base_failed}, NULL, array({', '.join(_FEATURE_MIN_SPREADS)})) AS x",
        f"array({', '.join(_PEER_GROUP_KEYS)}) AS circles",
        f"{_PEER_GROUP_KEYS[0]} AS origin",
    )
    baselines = _fit_peer_baselines(features.filter("NOT base_failed"), rules)
    threshold = chi_square_quantile(
        1 - rules.false_alarm_rate, len(_FEATURE_MIN_SPREADS)
    )
    return (
        skew_join(features, baselines, "origin", "left")
        .selectExpr(
            "*", f"abs({squared_distance(len(_FEATURE_MIN_SPREADS))}) AS squared"
        )
        .selectExpr(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            f"NOT base_failed AND squared <= {threshold}D AS kept",
            "sqrt(squared) AS distance",
            "content",
        )
    )


def _fit_peer_baselines(features: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit an MCD baseline per language and source on its narrowest sufficiently large group."""
    with ScratchFolder(features.sparkSession) as scratch:
        points = scratch.keep(
            features.select("origin", "circles", "x", "content").distinct()
        )
        group_points = points.select(explode("circles").alias("peers"), "x")
        estimates = fit_mcd(
            scratch.keep(group_points),
            list(_FEATURE_MIN_SPREADS.values()),
            rules.support,
        )
        candidate_groups = (
            points.select("origin", "circles")
            .distinct()
            .select("origin", posexplode("circles").alias("width", "peers"))
        )
        return materialize(
            skew_join(candidate_groups, estimates, "peers")
            .filter(
                f"n_points >= {rules.min_peers} OR width = {len(_PEER_GROUP_KEYS) - 1}"
            )
            .groupBy("origin")
            .agg(
                *named(
                    center="min_by(center, width)", precision="min_by(precision, width)"
                )
            )
        )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute word, character, line and repetition counts for each text."""
    passthrough_cols = ("doc_id", "lang", "source", "content")
    tokenized = docs.selectExpr(
        "doc_id",
        "lang",
        "source",
        f"{_CONTENT_HASH} AS content",
        "coalesce(text, '') AS text",
    ).selectExpr(
        "*",
        f"array_remove(split(text, r'[{WHITE_SPACE}]+'), '') AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'[^{WHITE_SPACE}]') AS lines",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "length(regexp_replace(text, '[^#*$%&|<>]+', ''))",
        "n_capitals": r"length(regexp_replace(text, r'\P{Lu}+', ''))",
        "n_non_letters": rf"length(regexp_replace(text, r'[\p{{L}}{WHITE_SPACE}\p{{M}}]+', ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql("words"),
    }
    return tokenized.selectExpr(
        *passthrough_cols,
        *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items()),
    )


def _repeated_word_count_sql(words: str) -> str:
    """Build SQL that counts the words covered by windows occurring more than once.

    Windows are compared by a 64-bit hash, and are sorted only if there are duplicates.
    """
    window = ", ".join(f"{words}[i + {k}]" for k in range(_WINDOW_WORDS))
    window_hashes = f"transform(sequence(0, size({words}) - {_WINDOW_WORDS}), i -> xxhash64({window}))"
    sorted_windows = "sort_array(transform(windows, (h, i) -> struct(h AS h, i AS at)))"
    duplicate_starts = """sort_array(filter(
        by_hash, (w, k) -> w.h = get(by_hash, k - 1).h OR w.h = get(by_hash, k + 1).h).at)"""
    covered_words = f"""aggregate(
        transform(starts, (at, k) -> least({_WINDOW_WORDS}, get(starts, k + 1) - at)),
        0, (total, more) -> total + more)"""
    count = sql_let(
        "starts", sql_let("by_hash", sorted_windows, duplicate_starts), covered_words
    )
    count = f"if(size(array_distinct(windows)) = size(windows), 0, {count})"
    return f"if(size({words}) > {_WINDOW_WORDS}, {sql_let('windows', window_hashes, count)}, 0)"
