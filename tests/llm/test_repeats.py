import random
from collections import Counter

import numpy as np

from reviewmart.llm import repeats
from reviewmart.llm.passages import COVER, PERIOD, remove_repeated_passages
from reviewmart.llm.substrings import SuffixIndex, remove_repeated_substrings


def without_repeats(sequences, window):
    """Brute force: which items lie in a window that starts more than once."""
    starts = Counter(tuple(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        gone = set()
        for i in range(len(s) - window + 1):
            if starts[tuple(s[i : i + window])] > 1:
                gone.update(range(i, i + window))
        yield gone


def texts():
    draw = random.Random(8)

    def prose(n):
        return " ".join(draw.choice(["tree", "Über", "a", "stone", "river", "of", "night", "x" * 9]) + str(draw.randrange(90)) for _ in range(n))

    shared = [prose(60), prose(45), prose(36), prose(35), prose(34)]
    rows = [None, "", " \n", "short", prose(35), "na " * 300, prose(3000)]
    for _ in range(40):
        rows.append(" ".join([prose(draw.randrange(60)), draw.choice(shared), prose(draw.randrange(40)), draw.choice(shared)]))
    rows += [rows[10], rows[10], rows[11] + " tail", rows[12].replace(" ", "  "), rows[13][7:], rows[4]]
    return list(enumerate(rows))


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_passages(spark, monkeypatch):
    rows = texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    split = [(t or "").encode().split() for _, t in rows]
    expected = {}
    for (i, _), words, gone in zip(rows, split, without_repeats(split, 35), strict=True):
        expected[i] = len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
    for size in (16 << 20, 3000):
        monkeypatch.setattr(repeats, "BLOCK_BYTES", size)
        found = remove_repeated_passages(table).collect()
        assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in found} == expected
    assert remove_repeated_passages(table.limit(0)).count() == 0


def test_substrings(spark, monkeypatch):
    rows = texts()
    table = spark.createDataFrame(rows, "doc_id long, text string")
    raw = [(t or "").encode() for _, t in rows]
    expected = {}
    for (i, _), data, gone in zip(rows, raw, without_repeats(raw, 200), strict=True):
        edges = sum(j - 1 not in gone for j in gone)
        expected[i] = len(data), edges, bytes(b for j, b in enumerate(data) if j not in gone)
    for size in (16 << 20, 3000):
        monkeypatch.setattr(repeats, "BLOCK_BYTES", size)
        found = remove_repeated_substrings(table).collect()
        assert {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in found} == expected
    assert remove_repeated_substrings(table.limit(0)).count() == 0


def test_suffix_index_keeps_few_levels():
    index, seen, draw = SuffixIndex(), Counter(), np.random.default_rng(1)
    for _ in range(40):
        batch = np.sort(draw.integers(0, 3000, 50).astype(np.uint64))
        times = Counter(batch.tolist())
        assert set(index.add(batch).tolist()) == {k for k, n in times.items() if n > 1 or seen[k]}
        seen.update(times)
    assert len(index.levels) <= 8
