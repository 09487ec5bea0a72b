"""Piece encoding against the sentencepiece library."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece

from civicpulse.llm import piece_bpe
from tests.llm.conftest import ODD

MODEL = "piece_bpe_32k.model"


def test_encoding_equals_the_sentencepiece_library(spark, odd_docs, no_docs, tokenizers):
    model = piece_bpe.share_model(spark, MODEL, tokenizers)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    want = Counter()
    for i, text in ODD:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want[(i, len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids))] += 1
    got = Counter((r["doc_id"], r["n_tokens"], bytes(r["token_ids"]), r["decoded"]) for r in piece_bpe.encode_pieces(odd_docs, model).collect())
    assert got == want
    assert piece_bpe.encode_pieces(no_docs, model).count() == 0


def test_random_strings_equal_the_library(tokenizers):
    with open(os.path.join(tokenizers, MODEL), "rb") as f:
        model = f.read()
    encoder, library, rng = piece_bpe.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(6)
    parts = ["a", "the", "ing", " ", "  ", "▁", "é", "日本", "\U0001f600", "\n", "\t", "\x00", "<s>", "<0x41>", "12", "====", "ß", "́", "​"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [" " * n + "a" * n for n in range(40)]
    texts += ["".join(map(chr, rng.choices([*range(1, 0xD800), *range(0x10000, 0x20000)], k=20))) for _ in range(1000)]
    for text in texts:
        want = library.encode(text, add_bos=True, add_eos=True)
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want and encoder.decode(ids) == library.decode(want)
