"""Ids of whole texts against the tokenizers library's own."""

import random

import numpy as np
import pytest

from dockflow.llm.encoder import TextEncoder, tokenizer_json


@pytest.fixture()
def encoder():
    return TextEncoder(tokenizer_json(), "<u2")


def test_texts_of_any_characters_get_the_library_s_ids(encoder):
    # Made-up texts: letters, digits, marks and white space in any order.
    some = ["a", "Zb", "é", "ß", "中", "1", "²", " ", " ", " ", "\n", "\t", " ", "'s", ".", "...", "$$", "_", "<", "<|endoftext|>", "́", "🙂"]
    rng = random.Random(7)
    for text in ("".join(rng.choices(some, k=rng.randint(1, 9))) for _ in range(5000)):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder(text), "<u2").tolist() == want, text


def test_new_words_with_marks_or_after_a_line_break_skip_the_whole_tokenizer(encoder, monkeypatch):
    encoder("x one$$$ two***\nthree.")
    whole, pack = [], encoder.pack
    monkeypatch.setattr(encoder, "pack", lambda text: whole.append(text) or pack(text))
    text = "x four$$$ five***\nsix.\nseven"
    assert np.frombuffer(encoder(text), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert whole == ["x"]
