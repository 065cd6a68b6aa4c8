"""Token operators against the tokenizer libraries themselves."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from sitelens.llm.packing import best_cuts, pack_documents, powers_of_two
from sitelens.llm.piece_codec import decode_documents, encode_documents
from sitelens.llm.token_counts import count_tokens

# Made-up fragments that tokenizers treat in special ways.
FRAGMENTS = [
    " ", "  ", "\n", "\t", "a", "the", "don", "'s", "'", "É", "é", "1", "23", ".", "!!", "<|endoftext|>", "<s>", "\x1c",
    " ", "　", "▁", "漢字", "😀", "​", "\r\n", "\x00", "한", "�",
]


@pytest.fixture(scope="module")
def texts():
    source = random.Random(5)
    mixed = ["".join(source.choices(FRAGMENTS, k=source.randrange(40))) for _ in range(300)]
    unsplit = ["".join(source.choices("abcdeth", k=3000)), " " * 700, "é" * 500, "'" * 401]
    return [None, "", " ", *mixed, *unsplit, unsplit[0]]


def test_token_counts_equal_the_library(make_docs, texts, tokenizers_dir):
    import sentencepiece

    model_file = f"{tokenizers_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)]
    # With all pre-tokens sent to the tasks, with some of them, and with every one joined.
    for frequent in (100_000, 20, 0):
        assert sorted(count_tokens(make_docs(enumerate(texts)), model_file, frequent).collect()) == expected


def test_token_counts_keep_null_and_repeated_ids(make_docs, tokenizers_dir):
    docs = make_docs([(None, "a b"), (1, "a b"), (1, "a b")])
    rows = count_tokens(docs, f"{tokenizers_dir}/piece_bpe_32k.model").collect()
    assert sorted(rows, key=str) == [(1, 3, 2), (1, 3, 2), (None, 3, 2)]
    assert count_tokens(make_docs([]), f"{tokenizers_dir}/piece_bpe_32k.model").count() == 0


def test_long_texts_are_encoded_in_parts_like_whole_ones(make_docs, texts, tokenizers_dir):
    import tokenizers

    tokenizer_file = f"{tokenizers_dir}/byte_bpe_50k.json"
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    docs = make_docs([*enumerate(texts), (0, texts[-1]), (0, texts[-1])])
    encoded = encode_documents(docs, tokenizer_file, leaf_chars=60)
    rows = decode_documents(encoded, tokenizer_file).collect()
    expected = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in [*enumerate(texts), *[(0, texts[-1])] * 2]]
    found = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(found) == sorted(expected)
    assert all(row.text == tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False) for row in rows)


def test_pieces_cover_every_document_once(make_docs, tokenizers_dir):
    import tokenizers

    tokenizer_file = f"{tokenizers_dir}/word_bpe_49k.json"
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    source = random.Random(3)
    texts = [" ".join(source.choices(["one", "Two.", "three,", "1984", "end!"], k=source.choice([0, 3, 30, 400]))) for _ in range(80)]
    texts += [None, "", "x " * 2000]
    pieces = pack_documents(make_docs(enumerate(texts)), tokenizer_file, end_id=2, window=128, block_windows=4).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(ids[piece.doc_id])
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        sequences[piece.sequence_id].append((piece.offset, piece.length, piece.sequence_tokens))
    assert dict(ids) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _, _ in parts] == np.cumsum([0] + [length for _, length, _ in parts])[:-1].tolist()
        assert sum(length for _, length, _ in parts) == parts[0][2] <= 128


def test_best_cuts_equal_trying_all():
    source = np.random.default_rng(1)
    for _ in range(30):
        points = np.cumsum([0, *source.integers(1, 7, 9)])
        price = source.integers(0, 4, len(points))
        totals = {0: 0}
        for i in range(1, len(points)):
            totals[i] = min(totals[j] + 10 - (points[i] - points[j]) + price[i] for j in range(i) if points[i] - points[j] <= 10)
        end = len(points) - 1
        least = min(totals[i] for i in range(end) if points[end] - points[i] <= 10)
        cuts = best_cuts(points, price, 10)
        assert sum(10 - (points[b] - points[a]) + price[b] for a, b in zip(cuts[:-2], cuts[1:-1])) == least
    assert powers_of_two(13) == [8, 4, 1]


def test_packed_ids_of_letters_that_normalisation_takes_apart(make_docs, tokenizers_dir):
    import tokenizers

    tokenizer_file = f"{tokenizers_dir}/word_bpe_49k.json"
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    apart = [chr(code) for code in range(0x110000) if len(unicodedata.normalize("NFC", chr(code))) > 1]
    texts = {i: f"{letter}लक a{letter}" for i, letter in enumerate(apart)}
    assert len(texts) > 50
    found = defaultdict(bytes)
    for row in pack_documents(make_docs(texts.items()), tokenizer_file, 2, window=64).orderBy("doc_id", "start").collect():
        found[row.doc_id] += row.ids
    for i, text in texts.items():
        assert np.frombuffer(found[i], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
