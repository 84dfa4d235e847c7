"""Token ids and counts against the public libraries."""

import random

import pytest
import sentencepiece
import tiktoken

from tessera.llm import bpe_machine, byte_bpe, token_counts

PARTS = [" ", "  ", "\n", "\t", "a", "b", "é", "'s", "'", "1", "²", "\x1c", "\x85", "\xa0", "中", "!", "the", "ing", "\r", "😀",
         "\x00", "_", "▁", "<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>", "\u3000"]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(8000)] + ["x" * 3000, " " * 700, "ab" * 900]


def test_ids_equal_the_library_and_decode_to_the_text(odd_texts):
    ranks = byte_bpe.parse_ranks(byte_bpe.read_vocabulary())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.Codec(ranks)
    for _ in range(2):  # the second time from remembered words
        ids = codec.encode(odd_texts)
        assert ids.to_pylist() == [library.encode_ordinary(text) for text in odd_texts]
    assert codec.decode(ids) == [text.encode() for text in odd_texts]


@pytest.mark.parametrize("chunk", [1 << 16, 5, 1])
def test_counts_equal_the_library_however_texts_are_cut(odd_texts, chunk, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
    transducer = token_counts.CountTransducer(token_counts.read_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=token_counts.read_model())
    for text in odd_texts:
        assert transducer.count(text) == len(library.encode(text)), text


def test_machine_counts_what_merging_gives():
    rng = random.Random(2)
    for _ in range(300):
        # Made-up vocabularies in which each piece joins two others, as training would leave them.
        pieces = list("abc")
        for _ in range(rng.randint(0, 12)):
            pieces.append(rng.choice(pieces) + rng.choice(pieces))
        machine = bpe_machine.Machine({piece: -i for i, piece in reversed(list(enumerate(pieces)))})
        for _ in range(30):
            text = "".join(rng.choices("abcd", [5, 5, 5, 1], k=rng.randint(0, 25)))
            assert machine.count(text) == len(machine.merge(text)), (pieces, text)


def test_long_words_take_linear_time_and_forgetting_changes_nothing(monkeypatch):
    model = token_counts.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = "".join(random.Random(3).choices("abcdefghijklmnoprstuvwé", k=300_000))
    assert token_counts.CountTransducer(model).count(text) == len(library.encode(text))
    monkeypatch.setattr(bpe_machine, "STATES", 50)
    monkeypatch.setattr(bpe_machine, "STRETCH", 3)
    words = " ".join(text[i:i + 7] for i in range(0, 7000, 7))
    assert token_counts.CountTransducer(model).count(words) == len(library.encode(words))
