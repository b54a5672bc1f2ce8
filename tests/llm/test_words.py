"""Word and shingle hashes against Python's own splitting, on made-up texts."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm.words import WORDS_AND_MARKS, shingle_hashes, words_of

texts = st.lists(st.none() | st.text("aAbB é\t\n\x0b\xa0.,!0", max_size=60), max_size=8)


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@settings(max_examples=200, deadline=None)
@given(texts, st.integers(1, 5))
def test_same_hash_for_same_words(rows, n):
    words = words_of(pa.array(rows, pa.string()))
    want = [re.findall(r"[^\x20\x09-\x0D]+", folded(t)) for t in rows]
    assert np.diff(words.first).tolist() == [len(w) for w in want]
    flat = [w for t in want for w in t]
    assert len(set(zip(flat, words.hashes.tolist()))) == len(set(flat)) == len(set(words.hashes.tolist()))
    runs = [tuple(t[i : i + n]) for t in want for i in range(max(min(len(t), 1), len(t) - n + 1))]
    hashes, first = shingle_hashes(words, n)
    assert first[-1] == len(hashes) == len(runs)
    assert len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))


def test_marks_are_parted_and_long_words_differ():
    words = words_of(pa.array(["It's 5%!", "a" * 100, "a" * 101, "a" * 100 + "b"]), WORDS_AND_MARKS)
    assert np.diff(words.first).tolist() == [5, 1, 1, 1]
    assert len(set(words.hashes.tolist())) == 8
