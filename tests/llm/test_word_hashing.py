"""Test vectorised word hashing against splitting the text and hashing each word individually."""

import itertools
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmetrics.llm import batches, latent
from fieldmetrics.llm.word_hashing import hash_words

WORDS = st.lists(
    st.text("abé", max_size=20)
    | st.sampled_from(["a" * size for size in (7, 8, 9, 15, 16, 17)])
)


@settings(deadline=None)
@given(WORDS)
def test_hashes_are_equal_iff_words_are_equal(words):
    text = " ".join(words).encode()
    hashes, offsets = hash_words(text)
    assert offsets.tolist() == [match.start() for match in re.finditer(rb"[^ ]+", text)]
    assert hashes.tolist() == [hash_words(word)[0].item() for word in text.split()]
    assert len(set(hashes.tolist()) - {0}) == len(set(text.split()))


def test_similar_words_hash_uniformly_across_term_buckets():
    words = [
        bytes(word)
        for size in range(1, 18)
        for word in itertools.product(b"ab", repeat=size)
    ]
    hashes, _ = hash_words(b" ".join(words))
    assert len(np.unique(hashes)) == len(words)
    expected = latent.NUM_TERMS * (1 - np.exp(-len(words) / latent.NUM_TERMS))
    assert abs(len(np.unique(hashes & latent.NUM_TERMS - 1)) / expected - 1) < 0.01


def test_hashes_are_independent_of_chunk_size(monkeypatch):
    text = b"  ".join(b"w" * size for size in range(1, 40)) + b" "
    expected = hash_words(text)
    monkeypatch.setattr(batches, "PIECE_BYTES", 10)
    np.testing.assert_array_equal(hash_words(text), expected)


def test_batch_hashing_preserves_text_boundaries():
    texts = [
        b"",
        b"One, two",
        b"...",
        "Größe 大海".encode(),
        b"\xff\x00three",
        b"TWO one",
        b"",
    ]
    batch_hashes = [hashes.tolist() for hashes in latent.hash_texts(texts)]
    assert batch_hashes == [latent.word_hashes(text).tolist() for text in texts]
    assert (
        list(map(len, batch_hashes)) == [0, 2, 0, 3, 2, 2, 0]
        and batch_hashes[1] == batch_hashes[5][::-1]
    )
    assert latent.hash_texts([]) == []
