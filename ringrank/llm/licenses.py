"""Licence detection by the Dice coefficient over word bigrams, using only DataFrame functions.

A licence may span a whole file or one sentence of a long page, so every sentence, line, paragraph
and run of consecutive paragraphs is compared, up to the whole text. For sets of sizes ``a`` and
``b``, the coefficient is at most ``2 * min(a, b) / (a + b)``. With ``a`` reduced to the number of
bigrams that occur in any template, this upper bound prunes nearly every template before any set
intersection is computed.

Templates are embedded in the query plan as literals, so the scan is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ringrank.functions.columns import named
from ringrank.llm.corpus import sql_let
from ringrank.llm.license_templates import TEMPLATES, LicenseTemplate
from ringrank.sources.literals import create_literal_df

# Paragraph, line and sentence delimiters. A line with only comment markers also ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_BREAK_PATTERNS = (r"\n", r"\n|[.!?]\s")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.85,
) -> DataFrame:
    """Detect the licences stated in each row's text.

    Returns ``doc_id``, the best-matching ``license``, its ``dice`` coefficient, and all
    ``licenses`` that are the best match for some segment of the text. Ties are broken by identifier
    sort order. If nothing matches, as with null or empty text, ``license`` and ``dice`` are null
    and ``licenses`` is empty. Rows are processed independently, so ids may be null or duplicated.

    Args:
        templates: Each needs at least two words. Words are lowercased runs of letters or digits.
        min_dice: Minimum Dice coefficient for a match.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    license_ids = sorted({template.license for template in templates})
    bigram_sets = _compute_template_bigrams(docs.sparkSession, templates)
    templates_sql = ", ".join(
        f"struct({license_ids.index(license_id)} AS license, array({_format_long_literals(bigrams)}) AS bigrams)"
        for license_id, bigrams in bigram_sets
    )
    is_known = f"bigram -> bigram IN ({_format_long_literals({bigram for _, bigrams in bigram_sets for bigram in bigrams})})"

    splits = ", ".join(f"split(text, r'{pattern}')" for pattern in _BREAK_PATTERNS)
    segments = f"array_distinct(concat({splits}))"
    best_match = sql_let(
        "known",
        f"filter(own, {is_known})",
        _best_match_sql(f"array({templates_sql})", min_dice),
    )
    matches = f"array_compact(transform({segments}, part -> {sql_let('own', _text_bigrams_sql('part'), best_match)}))"
    max_template_size = max(len(bigrams) for _, bigrams in bigram_sets)
    matches = f"concat({matches}, {_paragraph_matches_sql(best_match, is_known, max_template_size, min_dice)})"
    has_known_bigram = f"exists({_text_bigrams_sql('text')}, {is_known})"
    doc_matches = docs.selectExpr("doc_id", "coalesce(text, '') AS text").select(
        "doc_id",
        *named(
            names=lit(license_ids),
            found=f"if({has_known_bigram}, sort_array({matches}), array())",
        ),
    )
    return doc_matches.select(
        "doc_id",
        *named(
            license="get(names, get(found, 0).license)",
            dice="-get(found, 0).negated_dice",
            licenses="transform(sort_array(array_distinct(found.license)), at -> names[at])",
        ),
    )


def _best_match_sql(templates_sql: str, min_dice: float) -> str:
    """Build SQL that selects the best-matching template for a text segment.

    The caller must bind ``own`` to the segment's bigrams and ``known`` to those in any template.
    """
    total_size = "(size(own) + size(template.bigrams))"
    candidates = f"""filter({templates_sql}, template ->
        2 * least(size(known), size(template.bigrams)) / {total_size} >= {min_dice}D)"""
    scored = f"""transform({candidates}, template -> struct(
        -2 * size(array_intersect(known, template.bigrams)) / {total_size} AS negated_dice,
        template.license AS license))"""
    can_match = f"try_divide(2 * size(known), size(own) + size(known)) >= {min_dice}D"
    matches = f"filter({scored}, match -> -match.negated_dice >= {min_dice}D)"
    return f"if({can_match}, array_min({matches}), NULL)"


def _paragraph_matches_sql(
    best_match: str, is_known: str, max_template_size: int, min_dice: float
) -> str:
    """Build SQL for the best match of each run of one or more consecutive paragraphs in ``text``.

    A single pass tracks the bigram sets of the runs ending at the current paragraph. A run is
    pruned once it has too many bigrams, or too many unknown ones, to match even the largest
    template, since both counts can only grow. Identical sets are deduplicated, so repetitive texts
    take linear time.
    """
    paragraphs = f"transform(split(text, r'{_PARAGRAPH_BREAK}'), part -> {_tokenize_sql('part')})"
    num_unknown = f"size(run) - size(filter(run, {is_known}))"
    can_match = f"""run -> {2 * max_template_size} / ({max_template_size} + size(run)) >= {min_dice}D
        AND {2 * max_template_size} / ({2 * max_template_size} + {num_unknown}) >= {min_dice}D"""
    extended_runs = """transform(state.runs, run ->
        array_union(array_append(added, xxhash64(state.last_word, words[0])), run))"""
    runs = f"array_distinct(filter(array_append({extended_runs}, added), {can_match}))"
    next_state = f"""struct(
        element_at(words, -1) AS last_word,
        runs AS runs,
        array_union(state.matches, transform(runs, own -> {best_match})) AS matches)"""
    initial_state = """struct(
        '' AS last_word,
        CAST(array() AS array<array<bigint>>) AS runs,
        CAST(array() AS array<struct<negated_dice: double, license: int>>) AS matches)"""
    return f"""aggregate(
        filter({paragraphs}, words -> size(words) > 0),
        {initial_state},
        (state, words) -> {sql_let("runs", sql_let("added", _word_bigrams_sql("words"), runs), next_state)},
        state -> array_compact(state.matches))"""


def _text_bigrams_sql(text: str) -> str:
    """Build SQL for the distinct word bigrams of a text, as 64-bit hashes."""
    return sql_let("words", _tokenize_sql(text), _word_bigrams_sql("words"))


def _tokenize_sql(text: str) -> str:
    normalised = f"replace(lower({text}), 'licenc', 'licens')"
    return rf"array_remove(split({normalised}, r'[^\p{{L}}\p{{N}}]+'), '')"


def _word_bigrams_sql(words: str) -> str:
    bigrams = f"transform(sequence(1, size({words}) - 1), i -> xxhash64({words}[i - 1], {words}[i]))"
    return f"if(size({words}) > 1, array_distinct({bigrams}), array())"


def _compute_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[tuple[str, list[int]]]:
    """Compute each template's bigrams with the same expression that is applied to documents."""
    templates_df = create_literal_df(spark, templates, "license string, text string")
    bigram_sets = templates_df.selectExpr(
        "license", _text_bigrams_sql("text")
    ).collect()
    if not bigram_sets or not all(bigrams for _, bigrams in bigram_sets):
        raise ValueError("there must be templates, and each needs at least two words")
    return bigram_sets


def _format_long_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in sorted(values))
