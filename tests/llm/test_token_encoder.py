import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lapsewatch.llm.queries import TOKENIZER_FILE
from lapsewatch.llm.token_encoder import TokenEncoder


@pytest.mark.parametrize("added", [[], ["thea"]])
def test_plain_word_encoding_matches_full_text_encoding(added):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    tokenizer.add_tokens(added)
    encoder = TokenEncoder(tokenizer.to_str())
    assert (encoder.separator_id is None) == bool(added)

    # Synthetic fuzz input, including the separator and characters from the byte-level alphabet.
    parts = [*"aaeZ   \n\0ĀĠéßɏ×÷.1語", "the", "'s", "<|endoftext|>"]
    fuzz_texts = [
        "".join(random.Random(seed).choices(parts, k=seed % 60)) for seed in range(2000)
    ]
    for texts in (["only words"], ["1 2"], [""], ["a" * 5000], fuzz_texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
