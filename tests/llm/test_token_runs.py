"""The run-by-run encoder gives the same ids as the tokenizer it is made from."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from tickweave.llm.packing import WordEncoder, default_tokenizer

# Invented strings of odd characters, for the test only.
TEXTS = [
    "", " \n\n\t", "Plain words, and more.", "it's 'TIS don't'''s 'LL !'s", "Été straße× ÷ÿ a1b2 12½",
    "a\x85b\xa0c\x1cd\x0bq", "日本語。## x\tб日\rc İstanbul!!!", "é äb", "<|endoftext|> a<|endoftext|>! <|endoftext|", "x" * 3000,
]


def test_ids_equal_those_of_the_whole_tokenizer():
    with open(default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    encoder, plain = WordEncoder(definition), Tokenizer.from_str(definition)
    for _ in range(2):  # new runs first, remembered ones then
        found = [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoder.encode_all(TEXTS)]
        assert found == [plain.encode(text, add_special_tokens=False).ids for text in TEXTS]
