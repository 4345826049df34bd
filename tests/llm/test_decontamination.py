import random
import re
from itertools import combinations, groupby

import pyarrow as pa
import pytest

from blendrank.llm import decontamination
from blendrank.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
    append_extra_columns,
    words,
)

# A synthetic benchmark with items of 40, 13, 9 and 6 words, plus a null and an empty item.
BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 13)),
    (3, generate_text(3, 9)),
    (4, generate_text(4, 6)),
    (5, None),
    (6, ""),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def replace_words(original: list[str], positions) -> str:
    return " ".join(
        "zzz" if i in positions else word for i, word in enumerate(original)
    )


def find_overlaps_brute_force(rows: list[tuple]) -> list[tuple]:
    overlaps = []
    for item_id, item_text in BENCHMARK_ITEMS[:4]:
        item_words = re.findall(r"\w+", item_text.lower())
        length = min(13, len(item_words))
        tolerance = {13: 2, 9: 1, 6: 0}[length]
        ngrams = [
            item_words[i : i + length] for i in range(len(item_words) - length + 1)
        ]
        for doc_id, text in set(rows):
            doc_words = re.findall(r"\w+", (text or "").lower())
            covered = {
                i + offset
                for i in range(len(doc_words) - length + 1)
                if any(
                    sum(map(str.__ne__, ngram, doc_words[i : i + length])) <= tolerance
                    for ngram in ngrams
                )
                for offset in range(length)
            }
            spans = (
                list(span)
                for is_covered, span in groupby(
                    range(len(doc_words)), covered.__contains__
                )
                if is_covered
            )
            overlaps += [(doc_id, item_id, span[0], len(span)) for span in spans]
    return overlaps


def test_rejects_masks_that_could_miss_overlaps():
    assert [SpacedSeeds().tolerance(length) for length in (6, 7, 13)] == [-1, 0, 2]
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("111111",))
    with pytest.raises(ValueError, match="ones and zeros"):
        SpacedSeeds(masks=("0110",))


def test_overlaps_match_brute_force_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 50)
    rng = random.Random(3)
    texts = [
        replace_words(words(2, 13), positions)
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    texts += [replace_words(words(3, 9), [position]) for position in range(10)]
    texts += [
        f"{generate_text(9, 3)} {replace_words(words(1, 40), rng.sample(range(40), 8))} {generate_text(8, 4)}"
        for _ in range(40)
    ]
    texts += [
        generate_text(1, 12),
        generate_text(4, 6),
        replace_words(words(4, 6), [3]),
        generate_text(1, 40).upper().replace(" ", ",\n"),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, generate_text(1, 20)),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        find_overlaps(make_documents_df(spark, rows), make_benchmark_df(spark)),
        find_overlaps_brute_force(rows),
    )


def test_detects_overlaps_for_short_items_and_unsegmented_scripts(spark):
    # Synthetic questions and documents.
    items = [
        (1, "Who wrote the novel Moby Dick?"),
        (2, "谁写了小说《白鲸》这本很长很长的书？"),
        (3, "ใครเขียน"),
        (4, "Zyzzyva"),
    ]
    texts = [
        "Who wrote the novel Moby Dick?",
        "Who wrote the novel, Moby?",
        "问:谁写了小说白鲸那本很长很长的书呢",
    ]
    texts += ["ถามว่าใครเขียนเรื่องนี้", "A zyzzyva.", "小说很长。", "Who"]
    overlaps_df = find_overlaps(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, items),
    )
    assert_rows_equal(
        overlaps_df, [(0, 1, 0, 6), (2, 2, 1, 15), (3, 3, 6, 8), (4, 4, 1, 1)]
    )


def test_report_has_one_row_per_input_row(spark):
    contaminated_rows = [
        (
            1,
            f"{generate_text(7, 100_000)} {generate_text(1, 40)} and {generate_text(2, 13)}",
        ),
        (2, generate_text(2, 13)),
        (2, generate_text(2, 13)),
    ]
    report_df = contamination_report(
        make_documents_df(spark, contaminated_rows + EDGE_CASE_ROWS),
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, (None, BENCHMARK_ITEMS[0][1])]),
    )
    expected_clean = [(doc_id, False, None, 0, 0) for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows_equal(
        report_df, [(1, True, 1, 2, 53), *[(2, True, 2, 1, 13)] * 2, *expected_clean]
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = [(9005, generate_text(1, 40)), (None, generate_text(2, 13)), *EDGE_CASE_ROWS]
    assert_rows_equal(
        drop_contaminated(make_documents_df(spark, rows), make_benchmark_df(spark)),
        append_extra_columns(EDGE_CASE_ROWS),
    )


def test_empty_tables(spark):
    assert_rows_equal(
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
        ),
        append_extra_columns(EDGE_CASE_ROWS),
    )
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
