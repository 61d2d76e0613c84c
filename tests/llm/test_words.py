"""Word splitting and hashing against plain Python."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tidings.llm import words as W


@given(st.lists(st.none() | st.text(alphabet=" \t\n\x0b\x0c\r\x1c abABéÉ", max_size=30), max_size=8))
def test_words_equal_plain_python(texts):
    found = W.split_words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    assert found.lengths().tolist() == [len(row) for row in expected]
    flat = [word.lower() for row in expected for word in row]
    hashes = found.hashes().tolist()
    assert len(set(zip(flat, hashes))) == len(set(flat)) == len(set(hashes))


def test_hashes_do_not_depend_on_the_place_in_a_long_column(monkeypatch):
    texts = pa.array(["x" * 70 + " end", "a longer one before the end", "end"])
    whole = W.split_words(texts).hashes()
    assert whole[1] == whole[-1] == whole[-2]
    assert [W.sliced(texts)] and sum(high - low for low, high in W.sliced(texts)) == 3
