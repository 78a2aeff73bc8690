"""Test that passage deduplication detects injected duplicates and leaves other text unchanged."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringrank.llm.chaining import Match, merge_seeds, score_chains
from ringrank.llm.corpus import read_table
from ringrank.llm.passages import (
    PassageRules,
    drop_duplicate_passages,
    find_duplicate_passages,
    report_duplicate_passages,
)
from ringrank.llm.queries import substring_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import sample_folder

PASSAGE = generate_words(200, "passage")
OTHER = generate_words(70, "other")
EDITED_PASSAGE = [
    *PASSAGE[:40],
    "changed",
    *PASSAGE[41:90],
    *PASSAGE[93:150],
    "put",
    "in",
    *PASSAGE[150:],
]
NEW_PASSAGE = generate_words(30, "new")


def pad_with_unique_words(seed, *words):
    """Return ``words`` as text, padded on each side with 60 words specific to ``seed``."""
    return " ".join(
        [
            *generate_words(60, (seed, "before")),
            *words,
            *generate_words(60, (seed, "after")),
        ]
    )


DOCS_WITH_PASSAGES = {
    100: pad_with_unique_words(100, *PASSAGE, "between", *OTHER),
    101: pad_with_unique_words(101, *PASSAGE),
    102: pad_with_unique_words(102, *EDITED_PASSAGE),
    103: pad_with_unique_words(103, *PASSAGE[20:69]),
    104: pad_with_unique_words(104, *PASSAGE[20:70]),
    105: pad_with_unique_words(105, *OTHER, *NEW_PASSAGE, *PASSAGE),
    106: pad_with_unique_words(
        106, *PASSAGE[:100], *generate_words(30, 106), *PASSAGE[100:]
    ),
    107: pad_with_unique_words(107, *OTHER, *generate_words(30, 107), *OTHER),
    108: "é\t漢 " + "\n".join(PASSAGE).upper() + "\r\n \U0001f600 ",
    109: pad_with_unique_words(
        109, *generate_words(80, "twice"), *generate_words(80, "twice")
    ),
    110: pad_with_unique_words(110, *EDGE_CASE_TEXTS[-1].split()[-70:]),
    111: pad_with_unique_words(111, *["again"] * 120),
    **{doc_id: pad_with_unique_words(doc_id, *OTHER) for doc_id in range(200, 260)},
}


@pytest.fixture(scope="module")
def report(spark):
    docs_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *DOCS_WITH_PASSAGES.items()]
    )
    return {
        row.doc_id: row
        for row in report_duplicate_passages(
            with_conflicting_columns(docs_df)
        ).collect()
    }


def test_preserves_first_occurrences_short_repeats_and_edge_case_texts(report):
    unchanged_texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        **{n: DOCS_WITH_PASSAGES[n] for n in (100, 103, 109)},
    }
    for doc_id, text in unchanged_texts.items():
        assert tuple(report[doc_id]) == (doc_id, 0, [], text)


@pytest.mark.parametrize("doc_id", [101, 102, 104, 110, 111, 200, 259])
def test_removes_only_injected_duplicates(report, doc_id):
    assert report[doc_id].text == pad_with_unique_words(doc_id)
    assert report[doc_id].removed_words == len(DOCS_WITH_PASSAGES[doc_id].split()) - 120


def test_reports_fuzzy_match_as_single_alignment(report):
    assert list(map(tuple, report[102].passages)) == [
        (60, 259, 100, 60, 260, 196 / 200)
    ]


def test_preserves_unique_text_between_passages(report):
    assert report[105].text == pad_with_unique_words(105, *NEW_PASSAGE)
    assert report[106].text == pad_with_unique_words(106, *generate_words(30, 106))
    assert report[107].text == pad_with_unique_words(107, *generate_words(30, 107))


def test_ignores_case_and_whitespace_and_preserves_remaining_bytes(report):
    assert report[108].text == "é\t漢 \U0001f600 "


def test_results_are_independent_of_pass_count(spark, report):
    docs_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *DOCS_WITH_PASSAGES.items()]
    )
    single_pass_df = find_duplicate_passages(docs_df, PassageRules(passes=1))
    multi_pass_rows = [
        (doc_id, *passage) for doc_id, row in report.items() for passage in row.passages
    ]
    assert collect_sorted_rows(single_pass_df, "*") == sorted(multi_pass_rows)
    with pytest.raises(ValueError, match="pass"):
        PassageRules(passes=0)


def test_earlier_partial_matches_do_not_mask_exact_duplicates(spark):
    quoted = generate_words(60, "quoted")
    lines = [generate_words(30, ("line", i)) for i in range(2)]
    fragmented_passage = generate_words(50, "mosaic")
    fragments = [
        quoted[:49],
        *lines * 3,
        *(fragmented_passage[pos : pos + 20] for pos in range(0, 35, 5)),
    ]
    fragments += [["la"] * 49]
    rows = [
        (i, pad_with_unique_words(i, *fragment)) for i, fragment in enumerate(fragments)
    ]
    expected = dict(rows)
    passages = {
        100: quoted,
        200: lines[0] + lines[1],
        300: fragmented_passage,
        400: ["la"] * 55,
    }
    for first_id, passage in passages.items():
        rows += [
            (i, pad_with_unique_words(i, *passage))
            for i in range(first_id, first_id + 5)
        ]
        expected |= {
            i: pad_with_unique_words(i) for i in range(first_id + 1, first_id + 5)
        }
        expected[first_id] = pad_with_unique_words(first_id, *passage)
    actual = {
        row.doc_id: row
        for row in report_duplicate_passages(create_documents_df(spark, rows)).collect()
    }
    assert [
        doc_id for doc_id, text in expected.items() if actual[doc_id].text != text
    ] == []
    assert list(map(tuple, actual[304].passages)) == [(60, 110, 300, 60, 110, 1.0)]


def test_query_removes_all_long_duplicates_found_by_brute_force(spark):
    folder = sample_folder("sf0.01")
    passages_by_doc = {
        row.doc_id: row.passages for row in substring_dedup(spark, folder).collect()
    }
    seen_long = set()
    seen_short = set()
    duplicate_count = 0
    removed_count = 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, folder, "documents"), "doc_id", "text"
    ):
        words = tuple(text.encode().lower().split())
        long_ngrams, short_ngrams = (
            [hash(words[i : i + n]) for i in range(len(words) - n + 1)] for n in (50, 8)
        )
        expected = {
            i + k
            for i, ngram in enumerate(long_ngrams)
            if ngram in seen_long
            for k in range(50)
        }
        covered = {
            pos
            for passage in passages_by_doc[doc_id]
            for pos in range(passage.start, passage.end)
        }
        duplicate_count = duplicate_count + len(expected)
        removed_count = removed_count + len(expected & covered)
        assert not covered or not seen_short.isdisjoint(short_ngrams)
        seen_long.update(long_ngrams)
        seen_short.update(short_ngrams)
    assert removed_count == duplicate_count > 0


def test_drops_fully_duplicated_documents_and_handles_null_and_duplicate_ids(spark):
    text = generate_text(80, "whole")
    rows = [
        (1, text),
        (1, text),
        (2, f" {text}\n"),
        (3, f"{text} end"),
        (None, text),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_duplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, text),
        (1, text),
        (3, "end"),
        (4, ""),
    ]


def test_preserves_invalid_utf8_bytes(spark):
    # Deliberately inject the byte 0xFF, which is never valid in UTF-8.
    docs_df = create_documents_df(
        spark, [(1, generate_text(60, 0)), (2, generate_text(60, 0))]
    )
    docs_df = docs_df.selectExpr(
        "doc_id", "concat(string(X'FF'), doc_id, ' ', text) AS text"
    )
    assert (
        report_duplicate_passages(docs_df)
        .filter("doc_id = 2")
        .selectExpr("hex(text)")
        .first()[0]
        == "FF3220"
    )


def test_handles_empty_input(spark):
    assert find_duplicate_passages(create_documents_df(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 80), st.integers(0, 80)), max_size=40))
def test_fenwick_tree_scores_match_brute_force(seeds):
    seed_words, gap_cost = 4, 0.125
    matches = merge_seeds(seeds, seed_words)
    best_scores = {}

    def score_predecessor(earlier: Match, later: Match) -> float:
        gaps = later.start - earlier.end, later.source_start - earlier.source_end
        gaps = [gap + seed_words for gap in gaps]
        return best_scores[earlier] - gap_cost * sum(gaps) if min(gaps) > 0 else 0

    for match in matches:
        best_scores[match] = match.length + max(
            [0, *(score_predecessor(earlier, match) for earlier in best_scores)]
        )
    assert score_chains(matches, seed_words, gap_cost)[0] == list(best_scores.values())
