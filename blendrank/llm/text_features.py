"""Language-agnostic features for the quality classifier: character composition and repetition."""

import string
from collections import Counter
from itertools import pairwise, starmap
from operator import eq

import numpy as np

# Each byte class is counted separately; all remaining bytes share one bucket.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                index
                for index, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)

# Repetitions are counted within chunks of this many words, since any long text repeats its vocabulary.
_CHUNK_WORDS = 200

N_FEATURES = len(_BYTE_CLASSES) + 7


def text_features(text: bytes) -> np.ndarray | None:
    """Compute ``N_FEATURES`` ratios in [0, 1] for a whole UTF-8 text, or return None if it has no words.

    The features are the fractions of: each byte class; duplicate words and bigrams within a chunk; words that repeat
    the previous word or the chunk's most frequent word; and duplicate lines. The last, 1 / word count, flags short
    texts. No feature grows with text length, so a model generalizes to texts longer than those it was trained on.
    """
    words = text.split()
    if not words:
        return None
    chunks = (
        words[start : start + _CHUNK_WORDS]
        for start in range(0, len(words), _CHUNK_WORDS)
    )
    repeat_ratios = np.sum(
        [_count_repetitions(chunk) for chunk in chunks], axis=0
    ) / len(words)
    byte_ratios = np.bincount(
        _BYTE_CLASS_LOOKUP, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ) / len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return np.concatenate(
        [
            byte_ratios,
            repeat_ratios,
            [1 - len(set(lines)) / len(lines), 1 / len(words)],
        ],
        dtype=np.float32,
    )


def _count_repetitions(words: list[bytes]) -> tuple[int, int, int, int]:
    counts = Counter(words)
    bigrams = list(pairwise(words))
    return (
        len(words) - len(counts),
        len(bigrams) - len(set(bigrams)),
        sum(starmap(eq, bigrams)),
        max(counts.values()) - 1,
    )
