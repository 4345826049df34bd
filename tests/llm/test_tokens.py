import os
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blendrank.llm.tokens import Encoder, Vocabulary

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r.,'s1é\x00\x1c\x85\xa0\u2003\u3000\uffff東🙂",
        "<|endoftext|>",
        "'ll",
        "word",
    ]
)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    assert vocabulary.ranks is not None
    return Encoder(vocabulary)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(EDGE_CASE_FRAGMENTS | st.characters(max_codepoint=0x24F)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [plain_ids(text)[:-1] for text in texts]


def test_sample_documents(encoder, plain_ids, small_dir):
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    assert encode_texts(encoder, texts) == [plain_ids(text)[:-1] for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello,  World.", ""]
    tokenizer = Tokenizer.from_file(path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(Encoder(Vocabulary.from_file(path)), texts) == expected
