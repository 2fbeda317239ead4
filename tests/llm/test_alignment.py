import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewmart.llm.alignment import align_tokens, link_counts, score_links, shared_ends

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_shared_ends(piece):
    pick = np.random.default_rng(piece)
    for _ in range(200):
        a, b = (np.unique(pick.integers(0, pick.integers(1, 90), pick.integers(1, 60))) for _ in range(2))
        _, in_a, in_b = np.intersect1d(a, b, return_indices=True)
        got = shared_ends(a, b, piece)
        assert got[0].tolist() == in_a.tolist() and got[1].tolist() == in_b.tolist()


def brute_force(text, whole, pieces):
    """Ids of both sides by group, found by walking over the bytes."""
    if not text:
        return []
    letters = {letter: byte for byte, letter in enumerate_bytes()}
    a = whole.encode(" " + text, add_special_tokens=False).ids
    a = [(i, bytes(letters[c] for c in whole.id_to_token(i))) for i in a]
    b = []
    for i in pieces.encode(text):
        name = pieces.id_to_piece(i)
        b.append((i, bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()))
    if any(b"".join(s for _, s in side) != (" " + text).encode() for side in (a, b)):
        return []
    groups, left, right, n, m = [], [], [], 0, 0
    while a or b or left or right:
        if n == m and left:
            groups.append((left, right))
            left, right = [], []
        elif n <= m:
            i, s = a.pop(0)
            left, n = [*left, i], n + len(s)
        else:
            i, s = b.pop(0)
            right, m = [*right, i], m + len(s)
    return groups


def enumerate_bytes():
    """Each byte with the letter that byte-level vocabularies write for it."""
    free = iter(range(256, 512))
    for byte in range(256):
        shown = 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte <= 255
        yield byte, chr(byte if shown else next(free))


def test_alignment_and_counts(spark):
    pick = random.Random(4)
    # Made-up fragments, some of them awkward to tokenise.
    parts = ["the", "unlikely", "Straße", "naïve", " ", "  ", "\n", "日本語", "😀", "1234", "...", "<s>", "<|endoftext|>", "\x00", "don't"]
    texts = ["".join(pick.choice(parts) + pick.choice([" ", ""]) for _ in range(pick.randint(1, 40))) for _ in range(300)]
    texts += ["", None, " ", "holds ▁ itself", "the same text", "the same text"]
    rows = [(i, text, "kept", 5) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_a int").repartition(3)
    aligned = align_tokens(documents, BYTES, PIECES).checkpoint()
    found = {r.doc_id: r for r in score_links(aligned, link_counts(aligned)).collect()}
    whole, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    whole.encode_special_tokens = True
    groups = {i: brute_force(text, whole, pieces) for i, text in enumerate(texts)}
    counts = Counter((left[-1], right[-1]) for some in groups.values() for left, right in some)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, some in groups.items():
        row, links = found[i], [(left[-1], right[-1]) for left, right in some]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in some)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in some), sum(len(b) for _, b in some))
        assert row.n_groups == row.n_links == len(some) and row.source == "kept"
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_no_documents(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).checkpoint()
    assert score_links(aligned, link_counts(aligned)).collect() == []
