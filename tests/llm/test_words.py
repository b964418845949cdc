"""Words found and hashed on bytes, against Python's own splitting."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runoff.llm.packing import VOCABULARY, read_vocabulary, token_bounds
from runoff.llm.words import line_words

# Made-up text with odd white space, marks, accents and letters of other scripts.
TEXTS = st.text(st.sampled_from("abAB1 \n\t\r\x1c\x85\xa0 　.,'!\"-sé́Жß中"), max_size=40)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_words_are_those_of_split(texts):
    expected = [(word, n) for n, line in enumerate("\n".join(texts).lower().split("\n")) for word in line.split()]
    hashes, lines = line_words(texts)
    assert lines.tolist() == [n for _, n in expected]
    by_word = dict(zip((word for word, _ in expected), hashes.tolist()))
    assert [by_word[word] for word, _ in expected] == hashes.tolist()
    assert len(set(by_word.values())) == len(by_word)


def test_parts_give_the_tokens_of_the_whole_text():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(read_vocabulary(name=VOCABULARY))

    @settings(deadline=None, max_examples=500)
    @given(TEXTS)
    def check(text):
        data = text.encode()
        parts = [data[a:b].decode() for a, b in zip(*token_bounds(np.frombuffer(data, np.uint8)))]
        apart = [i for part in parts for i in tokenizer.encode(part, add_special_tokens=False).ids]
        assert apart == tokenizer.encode(text, add_special_tokens=False).ids

    check()
