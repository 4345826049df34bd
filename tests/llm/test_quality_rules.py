import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from blendrank.llm.quality_rules import clean_by_lines, count_words
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, words


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a b ", "é#", "\n", "\r", "\xa0", "\x1c", "<|>", "a b a b a\n"]
        )
    ).map("".join)
)
def test_word_statistics_match_reference(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    assert count_words(text.encode()) == (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(word_pattern.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
    )


def test_removes_failing_lines_and_rejects_high_loss_documents(spark):
    valid_text = generate_text(1, 90)
    menu = " | ".join(words(2, 200))
    invalid_lines = [
        "Home | News | Contact.",
        "All Rights Reserved.",
        "no end in sight",
        "BUY!! NOW!! CHEAP!!",
    ]
    sentence = " ".join(words(3, 12)) + "."
    rows = [
        (
            1,
            "\n".join(
                [
                    invalid_lines[0],
                    valid_text,
                    "",
                    *invalid_lines[1:],
                    "“Is that so?” [1]\r",
                ]
            ),
        ),
        (2, f"{valid_text}\n{menu}"),
        (3, f"{sentence}\n{'x' * len(sentence)}"),
        (4, f"{sentence}\n{'x' * (len(sentence) + 1)}"),
        (5, f"{valid_text}\n{valid_text}"),
        (6, generate_text(4, 100_000)),
        (7, generate_text(5, 100_000).replace("\n", " ")),
        *EDGE_CASE_ROWS,
    ]
    results = clean_by_lines(make_documents_df(spark, rows)).collect()
    by_id = {row.doc_id: row for row in results}
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in results if row.kept} == {1, 3, 6, 7}
    assert {row.doc_id for row in results if not row.base_failed} == {1, 2, 3, 4, 6, 7}
    assert by_id[1].clean_text == f"{valid_text}\n\n“Is that so?” [1]\r"
    assert (
        by_id[1].n_navigation_lines,
        by_id[1].n_boilerplate_lines,
        by_id[1].n_punctuation_lines,
    ) == (1, 1, 2)
    assert (
        by_id[3].loss == 0.5
        and by_id[6].clean_text == rows[5][1]
        and by_id[7].n_words == 100_000
    )
    assert [
        (by_id[doc_id].n_words, by_id[doc_id].loss, by_id[doc_id].clean_text)
        for doc_id in (9001, 9002)
    ] == [(0, 0.0, "")] * 2


def test_detects_boilerplate_by_phrase_coverage_and_language_agnostic_structure(spark):
    # Synthetic banners and button labels.
    banner = "This site uses cookies; see the privacy policy and the terms of use. " * 5
    mention = (
        f"{generate_text(1, 27)} {generate_text(2, 27)} Nobody reads a privacy policy."
    )
    valid_lines = [generate_text(3, 27), generate_text(4, 27), mention]
    lines = [
        "Artikel teilen.",
        valid_lines[0],
        "Поделиться!",
        "artikel teilen. ",
        valid_lines[1],
        "Поделиться!",
        banner,
        mention,
    ]
    (result,) = clean_by_lines(
        make_documents_df(spark, [(1, "\n".join([*lines, "© 2031 例株式会社。"]))])
    ).collect()
    assert len(banner) > 300 and (result.n_boilerplate_lines, result.clean_text) == (
        6,
        "\n".join(valid_lines),
    )


def test_empty_input(spark):
    assert clean_by_lines(make_documents_df(spark, [])).collect() == []
