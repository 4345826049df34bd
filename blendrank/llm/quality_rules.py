"""Rule-based cleaning: drop non-prose lines first, then the documents that lost too much text.

A word is a run of characters other than ASCII whitespace, and lines end at ``\\n``. Each document is evaluated in the
same stage as the scan, so there is no shuffle.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)

from blendrank.llm.frames import utf8

# Phrases found in cookie banners, footers, script notices and filler text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "skip to content",
    "lorem ipsum",
)

# In evaluation order. A line is counted under the first rule that it fails.
LINE_RULES = ("navigation", "boilerplate", "punctuation")

REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_WORD_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_MENU_SEPARATOR = r" [|>»›•·/] "
_SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]?(\s++\S++)?\s*+\z"""
_SYMBOL_RUN = r"[!?#*$%&=~^+_<>]{2,}"
_COPYRIGHT_NOTICE = re.compile(r"(?:©|\(c\)) ?\d{4}")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules. The failure conditions are:

    * navigation: the line has at least two menu separators and exceeds ``max_separators_per_word``.
    * boilerplate: ``phrases`` and copyright notices (case-insensitive) make up over ``max_phrase_share`` of the line;
      or, in any language, the line is repeated in its document and has at most ``max_repeated_line_words`` words.
    * punctuation: neither of the last two words ends a sentence, which allows for a trailing footnote mark or credit;
      or symbol runs such as ``!!`` or ``###`` exceed ``max_mark_runs_per_word``.
    * A document fails if the failed lines contain over ``max_loss`` of the characters in its lines. Independently, it
      fails with fewer than ``min_words`` words, or with over ``max_repeat_percent`` of them in repeated 5-grams.
    """

    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_phrase_share: float = 0.05
    max_repeated_line_words: int = 8
    max_separators_per_word: float = 0.2
    max_mark_runs_per_word: float = 0.3
    max_loss: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def boilerplate(self, text: str) -> list[bool]:
        """Return whether each line of a text fails the boilerplate rule, ignoring leading and trailing whitespace."""
        lowered = text.lower()
        lines = [line.strip() for line in lowered.split("\n")]
        line_counts = Counter(lines)
        matches = {
            *(phrase for phrase in map(str.lower, self.phrases) if phrase in lowered),
            *_COPYRIGHT_NOTICE.findall(lowered),
        }
        return [
            (
                line_counts[line] > 1
                and 0 < len(line.split()) <= self.max_repeated_line_words
            )
            or sum(len(phrase) * line.count(phrase) for phrase in matches)
            > self.max_phrase_share * len(line)
            for line in lines
        ]

    def failure(self, line: Column, is_boilerplate: Column) -> Column:
        """Return the name of the first rule that a line fails, or null. A line with no words passes every rule."""
        n_words = regexp_count(line, lit(_WORD))
        n_separators = regexp_count(line, lit(_MENU_SEPARATOR))
        n_symbol_runs = regexp_count(line, lit(_SYMBOL_RUN))
        is_menu = (n_separators >= 2) & (
            n_separators > self.max_separators_per_word * n_words
        )
        is_noisy = (n_symbol_runs > 0) & (
            n_symbol_runs > self.max_mark_runs_per_word * n_words
        )
        return (
            when(is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                is_noisy | (line.rlike(_WORD) & ~line.rlike(_SENTENCE_END)),
                "punctuation",
            )
        )


def clean_by_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's quality metrics, a ``kept`` flag, and its ``clean_text`` with the failed lines removed.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one), ``n_repeat_words`` and ``base_failed`` describe the original text. ``n_<rule>_lines`` count the
    failed lines, and ``loss`` is their fraction of the characters. A value exactly at a threshold passes.

    A null or empty text has zero counts and loss, an empty ``clean_text`` and too few words. Texts are not truncated,
    duplicate rows and null ids get no special handling, other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf(
        ", ".join(f"{name} BIGINT" for name in _WORD_COUNTS)
        + ", boilerplate ARRAY<BOOLEAN>"
    )
    def compute_text_stats(texts: pa.Array) -> pa.Array:
        contents = (text.as_py() for text in texts)
        stats = [
            (*count_words(text), rules.boilerplate(text.decode(errors="replace")))
            for text in contents
        ]
        fields = dict.fromkeys(_WORD_COUNTS, pa.int64()) | {
            "boilerplate": pa.list_(pa.bool_())
        }
        return pa.array(stats, pa.struct(fields))

    def evaluate_line(line: Column, is_boilerplate: Column) -> Column:
        return struct(
            line.alias("text"), rules.failure(line, is_boilerplate).alias("failure")
        )

    def count_chars(lines_col: str) -> Column:
        return length(concat_ws("", col(f"{lines_col}.text")))

    with_counts = docs.select(
        "doc_id", "text", compute_text_stats(utf8("text")).alias("counts")
    )
    lines = zip_with(
        split(coalesce("text", lit("")), "\n"), "counts.boilerplate", evaluate_line
    )
    with_lines = with_counts.withColumn("lines", lines)
    cleaned = with_lines.withColumn(
        "passed", expr("filter(lines, line -> line.failure IS NULL)")
    ).select(
        "doc_id",
        *(f"counts.{name}" for name in _WORD_COUNTS),
        *(
            expr(
                f"size(filter(lines, line -> line.failure = '{rule}')) AS n_{rule}_lines"
            )
            for rule in LINE_RULES
        ),
        coalesce(
            try_divide(
                count_chars("lines") - count_chars("passed"), count_chars("lines")
            ),
            lit(0.0),
        ).alias("loss"),
        concat_ws("\n", "passed.text").alias("clean_text"),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return cleaned.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("loss") <= rules.max_loss),
        }
    )


def count_words(text: bytes) -> tuple[int, int, int, int, int]:
    """Count the words, code points in words, symbols, duplicate lines and words in repeated n-grams of a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(words),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    windows = list(zip(*(islice(words, shift, None) for shift in range(REPEAT_WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeat_starts = np.flatnonzero(
        np.fromiter(map(counts.get, windows), np.int64, len(windows)) > 1
    )
    return REPEAT_WINDOW + int(np.minimum(np.diff(repeat_starts), REPEAT_WINDOW).sum())
