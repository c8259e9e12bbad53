"""Packing tokenized documents: exact round trips, and fewest sequences on small cases solved by trying everything."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from mrrflow.llm import packing

ODD_TEXTS = [
    None, "", " \n\t", "Don't stop, it's 1,234.50!!", "É. ÀB,c ß", "Σίσυφος ΟΔΟΣ. ok", "H̱ áb x́,", "a\x1cb c\x85d e",
    "x<|endoftext|>y <|endoftext|> z", "“quoted” — and more…", "word " * 9000, "I'LL 'S ,. ., ..", "日本語のテキスト、です。",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 5, -1) for i, t in enumerate([*ODD_TEXTS, "the same text", "the same text"])]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, length int, sequence_id int")


def test_pieces_hold_the_tokens_of_every_text(docs):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    found = {}
    for row in packing.cut_documents(docs.limit(len(ODD_TEXTS) + 2)).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(found.setdefault(row.doc_id, [])) == row.piece * packing.CAPACITY
        assert len(ids) == row.length
        found[row.doc_id] += ids
    for i, text in enumerate(ODD_TEXTS):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], text


def test_new_words_are_asked_for_together_with_the_ids_each_has_alone():
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    # Made-up words, some with the mark that stands between words, some with letters that the tokenizer changes.
    words = [f"wo{i:x}rd" for i in range(1500)] + ["a|b", "|", "||", "é", "e\u0301", "ΟΔΟΣ", "\u0301x", "日本", "'s", "don't"]
    alone = b"".join(encoder._ask(words))
    asked, ask = [], encoder._ask
    encoder._ask = lambda texts: asked.extend(texts) or ask(texts)
    assert encoder.encode([" ".join(words)]) == [alone]
    assert len(asked) < 20


def test_plain_words_skip_normalization_and_closing_punctuation():
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    # Made-up words with accents, capitals and punctuation at either end.
    text = "été, L'ÉTÉ! (l'été) dogs' don't... 12% a1!! ß? «oui», x²!"
    alone = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.for_plain.normalizer is None and encoder.tokenizer.normalizer is not None
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == alone
    assert "été" in encoder.known and "dogs" in encoder.known


def test_sequences_are_gapless_and_hold_every_piece(docs):
    pieces = packing.cut_documents(docs)
    packed = packing.pack(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece) for r in rows) == Counter((r.doc_id, r.piece) for r in pieces.collect())
    built = {r.sequence_id: r for r in packing.build_sequences(packed).collect()}
    assert len(built) == -(-sum(r.length for r in rows) // packing.CAPACITY)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        assert built[r.sequence_id].ids[4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert max(ends.values()) <= packing.CAPACITY


def test_no_documents_need_no_sequences(docs):
    assert packing.pack(packing.cut_documents(docs.limit(0))).count() == 0


def fewest(lengths, capacity):
    """The least number of sequences, by trying every place for every piece."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def put(i, filled):
        if len(filled) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(filled)
            return
        for total in set(filled):
            if total + lengths[i] <= capacity:
                rest = list(filled)
                rest[rest.index(total)] += lengths[i]
                put(i + 1, rest)
        put(i + 1, [*filled, lengths[i]])

    put(0, [])
    return best[0]


def test_search_beats_best_fit_and_finds_the_fewest_sequences():
    rng = random.Random(5)
    improved = 0
    for _ in range(400):
        capacity = rng.choice([20, 50, 100])
        lengths = Counter(rng.randint(capacity // 8, capacity * 2 // 3) for _ in range(rng.randint(1, 12)))
        solution = packing.fill_sequences(dict(lengths), capacity)
        used = Counter()
        for times, filled in solution:
            assert sum(filled) <= capacity
            used.update({length: times * n for length, n in Counter(filled).items()})
        assert used == lengths
        counts = np.bincount(list(lengths.elements()), minlength=capacity + 1)
        needed = fewest(list(lengths.elements()), capacity)
        assert packing.waste_bound(counts) <= needed == sum(times for times, _ in solution)
        improved += sum(times for times, _ in packing.best_fit(counts)) > needed
    assert improved


def test_many_pieces_are_solved_by_their_lengths():
    lengths = {3000: 10**9, 1500: 10**9, 1096: 10**9, 1000: 5}
    solution = packing.fill_sequences(lengths)
    assert sum(times for times, _ in solution) <= 10**9 + 10**9 // 2 + 3
