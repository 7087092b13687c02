"""Part-wise token ids against the tokenizer's own on made-up odd texts."""

import os
import random
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adlens.llm.tokens import BatchTokenizer

PIECES = [" ", "  ", "\n", "\t", "\r\n", "　", "\xa0", "\x1f", "\x85", "​", "a", "Foo", "é", "漢字", "😀", "'s", "12", "!", "<|endoftext|>"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, rng = Tokenizer.from_file(path), random.Random(1)
    whole.encode_special_tokens = True
    texts = [None, "", *("".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(20_000))]
    by_parts = BatchTokenizer(path)
    for at in range(0, len(texts), 3000):
        some = texts[at:at + 3000]
        ids, ends = by_parts.encode(pa.array(some, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        assert found == [whole.encode(t or "", add_special_tokens=False).ids for t in some]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_known_parts_stay_small():
    tokenizer = BatchTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for at in range(0, 300_000, 50_000):  # made-up words, all different
        tokenizer.encode(pa.array([" ".join(f"w{i}" for i in range(at, at + 50_000))]))
    known = tokenizer.known
    assert known
    assert sys.getsizeof(known) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in known.items()) < 25_000_000
