import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retainlab.llm.encoding import TextEncoder, read_definition

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PATHS = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in NAMES}
ENCODERS = {name: TextEncoder(read_definition(path)) for name, path in PATHS.items()}
WHOLE = {name: Tokenizer.from_file(path) for name, path in PATHS.items()}
for t in WHOLE.values():
    t.encode_special_tokens = True

PARTS = st.sampled_from([" ", "  ", "\n", " \n", "\t", " ", "́", "\x1c", "word", "Word,", "it's", "Éé", "ß", "9", "12 3", "!!", "...", "<|endoftext|>",
                         "<|startoftext|>", "<|", "日本", "🙂", "Σς", "\\"])


@pytest.mark.parametrize("name", NAMES)
@settings(max_examples=300, deadline=None)
@given(parts=st.lists(PARTS, max_size=12))
def test_pieces_give_the_ids_of_the_whole_text(name, parts):
    text = "".join(parts)
    expected = WHOLE[name].encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ENCODERS[name](text), dtype="<u4").tolist() == expected


def test_a_full_memory_changes_nothing(monkeypatch):
    monkeypatch.setattr("retainlab.llm.encoding._REMEMBERED", 3)
    encode, whole = TextEncoder(read_definition(PATHS[NAMES[1]])), WHOLE[NAMES[1]]
    for i in range(40):
        text = " ".join(f"w{k % 7}" for k in range(i)) + " " + "x" * 100
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
