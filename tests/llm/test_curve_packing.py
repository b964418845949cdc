"""Sequences along the curve hold every token once and similar documents together."""

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from runoff.llm import curve_packing
from runoff.llm.packing import read_vocabulary


def packed(docs, **options):
    return curve_packing.pack(curve_packing.tokenize(docs, read_vocabulary()), **options).collect()


def check_sequences(rows, capacity):
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id] and r.length > 0
        fill[r.sequence_id] += r.length
    assert all(n == capacity or n < capacity and n & (n - 1) == 0 for n in fill.values())
    assert sum(n < capacity for n in fill.values()) <= capacity.bit_length()


def test_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = curve_packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_hold_the_ids_of_the_tokenizer(spark, docs):
    texts = docs.limit(0).union(docs).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect()
    texts = {r.doc_id: r.text or "" for r in texts} | {50: "a<|endoftext|>b"}
    rows = packed(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), capacity=512)
    tokenizer, ids = Tokenizer.from_str(read_vocabulary()), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, np.uint32).tolist()
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in rows)
    check_sequences(rows, 512)


def test_odd_rows_and_empty_tables(docs):
    rows = packed(docs)
    assert len([r for r in rows if r.start == 0]) == docs.count()
    check_sequences(rows, 4096)
    assert packed(docs.limit(0)) == []


def test_similar_documents_share_sequences(spark):
    chance = random.Random(15)
    topics = [[f"{a}{b}" for a in own for b in ("ra", "min", "tos", "len")] for own in (["ka", "vo"], ["schu", "brei"], ["oui", "ille"], ["xyl", "quo"])]
    rows = [(i, " ".join(chance.choices(topics[i % 4], k=60))) for i in range(800)]
    topics_of = defaultdict(set)
    for r in packed(spark.createDataFrame(rows, "doc_id long, text string"), capacity=1024):
        topics_of[r.sequence_id].add(r.doc_id % 4)
    assert np.mean([len(x) for x in topics_of.values()]) < 2


def test_words_tokenized_together_have_their_own_ids():
    encoder = curve_packing.Encoder(read_vocabulary())
    # Made-up words; some letters become several characters in lower case or when composed.
    words = ["plain", "Straße", "übergrößenträger", "\u0130stanbul", "\u0958", "it's", "a1b2", "--", "日本語", "x" * 300] + [f"w{'abcdefgh'[i % 8]}{'xyz'[i % 3]}" for i in range(24)]
    calls, tokenizer = [], encoder.tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    for own, most in ((words, len(words) + 1), ([w for w in words if w.isascii() and w.isalpha()], 1)):
        encoder.tokenizer, calls[:] = Counted(), []
        found = dict(encoder.word_ids(own))
        assert {w: np.frombuffer(ids, np.uint32).tolist() for w, ids in found.items()} == {w: tokenizer.encode(w, add_special_tokens=False).ids for w in own}
        assert sum(calls) <= most


def test_known_words_are_never_tokenized_again():
    encoder, tokenizer = curve_packing.Encoder(read_vocabulary()), Tokenizer.from_str(read_vocabulary())
    chance, seen = random.Random(7), []
    # Made-up texts; a J with a caron has no capital of its own, and an empty text has no words.
    words = [f"{a}{b}{c}" for a in ("Vor", "ka", "ILL", "\u00dcb") for b in ("en", "", "J\u030c", "7") for c in ("st", "'s", "!", "\u00df")]
    learn = encoder.learn
    encoder.learn = lambda hashes, new: (seen.extend(new), learn(hashes, new))
    for _ in range(4):
        texts = ["", *(" ".join(chance.choices(words, k=30)) for _ in range(8))]
        found = [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode([t.encode() for t in texts])]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert seen and len(seen) == len(set(seen))
