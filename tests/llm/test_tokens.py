"""Test that word-by-word encoding exactly matches the tokenizer's output on full texts."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm.tokens import CachingWordEncoder
from tests.llm.corpus import tokenizer_file

FRAGMENTS = [
    *" \n\t\r.,'!1aZé×漢🙂\0\x1c\x85\xa0 　",
    "  ",
    "\n\n",
    "the",
    "'s",
    "'ll",
    "...",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = CachingWordEncoder(
        Path(tokenizer_file(name)).read_text("utf-8"), max_remembered_bytes=5000
    )

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(
            pa.array([b"skipped", *[text.encode() for text in texts]])[1:]
        )
        actual = [
            token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()
