import tracemalloc

import numpy as np

from shoplake.llm.packing import WordTokenizer
from shoplake.llm.queries import word_tokenizer


def test_a_remembered_word_takes_few_bytes():
    tokenizer = WordTokenizer(word_tokenizer())
    text = np.frombuffer(" ".join(f"w{i:x}" for i in range(60_000)).encode(), np.uint8)  # made-up words
    tokenizer.encode(text, np.array([0, len(text)]))  # tables that every tokenizer of a process shares are made now
    tokenizer.forget()
    tracemalloc.start()
    try:
        ids, first = tokenizer.encode(text, np.array([0, len(text)]))
        again, _ = tokenizer.encode(text, np.array([0, len(text)]))
        size = len(ids)
        same = (ids == again).all() and first.tolist() == [0, size]
        del ids, again
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert same and held < 60_000 * 80
