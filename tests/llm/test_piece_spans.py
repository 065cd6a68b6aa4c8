"""Pieces, spans and decoded texts against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from sitelens.llm.character_map import Normalizer
from sitelens.llm.piece_spans import encode_with_spans

LETTERS = [chr(code) for block in ((1, 0x250), (0x300, 0x370), (0x1100, 0x1200), (0x3040, 0x3100), (0xAC00, 0xAC40), (0xFF00, 0xFFEF))
           for code in range(*block)] + ["▁", "​", "　", "🦜", "½", "ﷺ"]


def random_texts(count):
    source = random.Random(3)
    return ["".join(source.choice(LETTERS if source.random() < 0.6 else " ab  ") for _ in range(source.randrange(40))) for _ in range(count)]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("remove_spaces", [False, True])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "identity"])
def test_normalisation_and_sources_equal_the_library(rule, remove_spaces):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=remove_spaces
    )
    normalizer = Normalizer(library.serialized_model_proto())
    for text in random_texts(600):
        expected, sources = library.normalize(text, with_offsets=True)
        found = normalizer.normalize(text)
        assert found.text == expected
        # The library counts characters, of the text and of its normalised form.
        byte_of = np.cumsum([0, *(len(letter.encode()) for letter in text)])
        first = np.cumsum([0, *(len(letter.encode()) for letter in expected)])[:-1]
        assert found.begin[first].tolist() == byte_of[sources[:-1]].tolist()


def test_pieces_equal_the_library_and_spans_cover_the_text(make_docs, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = dict(enumerate([*random_texts(300), "", " ", "  two  ", "long " * 60_000, "x" * 50_000, "<s> </s>"]))
    for row in encode_with_spans(make_docs(list(texts.items())), model_file).collect():
        text = texts[row.doc_id]
        ids, spans = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.spans, "<u4").reshape(-1, 2)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids.tolist())
        assert b"".join(text.encode()[begin:end] for begin, end in spans.tolist()) == text.encode()


def test_null_and_repeated_rows(make_docs, model_file):
    found = encode_with_spans(make_docs([(1, None), (1, "a"), (1, "a"), (None, "a")]), model_file).collect()
    assert sorted((row.doc_id or 0, row.n_tokens) for row in found) == [(0, 3), (1, 2), (1, 3), (1, 3)]
    assert encode_with_spans(make_docs([]), model_file).count() == 0
