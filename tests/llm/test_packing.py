"""Packing: every piece placed once, no overlaps, few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ferry.llm.packing import configurations, fewest_sequences, pack_documents, solve_program


def test_configurations_cover_the_histogram_with_few_sequences():
    rng = np.random.default_rng(1)
    for sizes in (rng.integers(1, 257, 20_000), rng.geometric(0.02, 5_000).clip(1, 256), np.full(7, 129), np.array([], int)):
        counts = np.bincount(sizes.astype(int), minlength=257)
        used = configurations(counts, 256)
        covered = np.zeros(257, int)
        for configuration, copies in used:
            assert sum(configuration) <= 256 and copies > 0
            np.add.at(covered, configuration, copies)
        assert (covered == counts).all()
        least = max(-(-int(sizes.sum()) // 256), int((sizes > 128).sum()))
        assert sum(copies for _, copies in used) <= 1.01 * least + 1


def test_few_lengths_take_hardly_more_sequences_than_needed():
    for lengths, enough in (((1900, 1300, 800), 3000), ((1500, 1300, 1200), 3000), ((2090, 2000), 3000), ((1365,), 1000)):
        used = configurations(np.bincount(np.repeat(lengths, 3000), minlength=4097), 4096)
        assert sum(copies for _, copies in used) <= 1.01 * enough


def test_more_lengths_take_no_more_sequences():
    rng = np.random.default_rng(5)
    for sizes, least in ((np.repeat((1900, 1300, 800), 3000) + rng.integers(-20, 21, 9000), 3000), (rng.integers(900, 1700, 20_000), None)):
        counts = np.bincount(sizes, minlength=4097)
        assert sum(copies for _, copies in configurations(counts, 4096)) <= 1.003 * (least or fewest_sequences(counts, 4096))


def test_proven_number_of_sequences():
    for sizes, least in (([6, 6, 5], 3), ([6, 4, 4, 4], 2), ([7, 7, 4, 4], 3), ([5, 5, 5], 2), ([1] * 21, 3), ([10, 9, 1], 2), ([], 0)):
        assert fewest_sequences(np.bincount(np.array(sizes, int), minlength=11), 10) == least


def test_program_is_solved_for_any_number_of_lengths():
    rng = np.random.default_rng(3)
    for spread in (0, 5, 20):
        sizes = np.repeat((1900, 1300, 800), 1000) + rng.integers(-spread, spread + 1, 3000)
        counts, covered = np.bincount(sizes, minlength=4097), np.zeros(4097)
        found = solve_program(counts, 4096)
        for configuration, uses in found:
            assert sum(configuration) <= 4096
            np.add.at(covered, list(configuration), uses)
        assert (covered >= 0.999999 * counts).all() and sum(uses for _, uses in found) <= 1.002 * 1000


def test_pieces_match_the_plain_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "Two words", "don't  stop\n\tnow " * 50, "Größe ΣΑΣ 12,5 İx " * 40, "x" * 500, "a b" * 100]
    plain = Tokenizer.from_file(path)
    want = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc_id, at // 64, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for at in range(0, len(ids), 64)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = pack_documents(docs, path, capacity=64).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == want


def test_documents_fill_sequences_without_gaps(spark):
    rows = [(i, "word " * (i * 37 % 400), "x") for i in range(120)] + [(500, None, "n"), (3, "same", "r"), (3, "same", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=128)
    sequences, lengths = defaultdict(list), defaultdict(int)
    for r in packed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert lengths == {**{i: i * 37 % 400 + 1 for i in range(120)}, 500: 1, 3: 111 + 1 + 4}
    assert pack_documents(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
