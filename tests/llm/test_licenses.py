"""Test the license scan against brute-force matching of every text segment to every template."""

import re
import textwrap
from itertools import combinations, pairwise

import pytest

from ringrank.llm.corpus import read_table
from ringrank.llm.license_templates import TEMPLATES, LicenseTemplate
from ringrank.llm.licenses import scan_licenses
from ringrank.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, sample_folder


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def match_licenses_brute_force(text, min_dice):
    delimiters = (r"\n(?:[^\w\n]|_)*\n", r"\n", r"\n|[.!?]\s")
    segments = {
        text,
        *(segment for pattern in delimiters for segment in re.split(pattern, text)),
    }
    paragraphs = re.split(delimiters[0], text)
    segments |= {
        " ".join(paragraphs[a:b])
        for a, b in combinations(range(len(paragraphs) + 1), 2)
    }
    template_bigrams = [
        (name, bigrams(template_text)) for name, template_text in TEMPLATES
    ]
    best_matches = [
        min(
            (-2 * len(grams & ref_grams) / (len(grams) + len(ref_grams)), name)
            for name, ref_grams in template_bigrams
        )
        for grams in map(bigrams, segments)
    ]
    matches = sorted(match for match in best_matches if -match[0] >= min_dice)
    names = sorted({name for _, name in matches})
    return (matches[0][1], -matches[0][0], names) if matches else (None, None, [])


@pytest.mark.parametrize("min_dice", [0.85, 0.5])
def test_pruning_preserves_all_matches(spark, min_dice):
    texts = [*EDGE_CASE_TEXTS]
    for i, (_, template_text) in enumerate([*TEMPLATES[:14], *TEMPLATES[14::5]]):
        edited = apply_random_edits(template_text, 1 + i % 3, i)
        embedded = f"{generate_text(40, i)}.\n{edited}\n{generate_text(9, 0)}. All rights reserved"
        texts += [template_text, edited, embedded]
    result_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts))),
        min_dice=min_dice,
    )
    expected = {
        i: match_licenses_brute_force(text or "", min_dice)
        for i, text in enumerate(texts)
    }
    assert (
        collect_by_key(result_df, "doc_id", "license", "dice", "licenses") == expected
    )


@pytest.mark.parametrize("min_dice", [0.85, 0.5])
def test_detects_multi_paragraph_license_in_long_text(spark, min_dice):
    bsd = next(
        template_text for name, template_text in TEMPLATES if name == "BSD-2-Clause"
    )
    paragraphs = re.split(r"\s+(?=[12]\. |THIS SOFTWARE IS)", bsd)
    assert len(paragraphs) == 4
    notices = [
        paragraphs,
        textwrap.wrap(bsd, 70),
        ["Released", "under", "", "the MIT", "License"],
    ]
    notices += [
        [*paragraphs[:2], generate_text(count, count), *paragraphs[2:]]
        for count in range(44, 64, 2)
    ]
    notices += [["All rights reserved."] * 30]
    texts = [
        "\n\n".join([generate_text(300, "above"), *notice, generate_text(300, "below")])
        for notice in notices
    ]
    actual = scan_licenses(
        create_documents_df(spark, enumerate(texts)), min_dice=min_dice
    )
    actual = collect_by_key(actual, "doc_id", "license", "dice", "licenses")
    assert [actual[doc_id][:2] for doc_id in range(3)] == [
        *[("BSD-2-Clause", 1)] * 2,
        ("MIT", 1),
    ]
    assert actual == {
        doc_id: match_licenses_brute_force(text, min_dice)
        for doc_id, text in enumerate(texts)
    }


def test_detects_notices_in_comments_sentences_and_at_end_of_long_texts(spark):
    gpl = next(template_text for name, template_text in TEMPLATES if name == "GPL-3.0")
    header = textwrap.indent(textwrap.fill(" ".join(gpl.split()), 60), " * ")
    rows = [
        (1, f"/*\n * A tool.\n *\n{header}\n */\n{generate_text(300, 1)}"),
        (2, f"{EDGE_CASE_TEXTS[-1]}. RELEASED under the MIT licence! Enjoy."),
        (2, "Licensed under CC BY-NC-SA 4.0"),
        (
            None,
            "We talked about the MIT License and about all rights that are reserved.",
        ),
    ]
    actual = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, rows)), "doc_id", "licenses"
    )
    assert actual == [
        (None, []),
        (1, ["GPL-3.0"]),
        (2, ["CC-BY-NC-SA-4.0"]),
        (2, ["MIT"]),
    ]


def test_breaks_ties_by_license_id(spark):
    templates = [
        LicenseTemplate("b's", "free for all"),
        LicenseTemplate("a's", "Free, for all!"),
    ]
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "free for all")]), templates
    )
    assert collect_sorted_rows(result_df, "license", "dice") == [("a's", 1.0)]


def test_query_flags_exactly_the_documents_with_notices(spark):
    folder = sample_folder("sf0.01")
    docs_df = read_table(spark, folder, "documents")
    expected_df = docs_df.filter("text RLIKE '[Ll]icense|rights reserved'")
    result_df = license_scan(spark, folder).filter("license IS NOT NULL")
    assert (
        collect_sorted_rows(result_df, "doc_id")
        == collect_sorted_rows(expected_df, "doc_id")
        != []
    )


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("MIT", "MIT")])
