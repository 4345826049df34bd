import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from blendrank.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="session")
def plain_ids(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizers library directly and appends token id 0."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture
def text_shuffles(capsys) -> Callable[[DataFrame], int]:
    """Return a function that counts the shuffles in a query plan that include the ``row`` or ``text`` column."""

    def count_shuffles(df: DataFrame) -> int:
        df.explain("formatted")
        return len(
            re.findall(r"\) Exchange\nInput .*\b(row|text)#", capsys.readouterr().out)
        )

    return count_shuffles
