import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewmart.llm.packing import best_fit, best_packing, pack, token_pieces

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(items, size):
    """The number of bins that best fit decreasing needs, placing single items."""
    rooms = []
    for item in sorted(items, reverse=True):
        fits = [r for r in rooms if r >= item]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else size) - item)
    return len(rooms)


def used(packing):
    return sum(times for _, times in packing)


@settings(max_examples=200, deadline=None)
@given(st.integers(5, 60).flatmap(lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size), max_size=60))))
def test_never_more_bins_than_best_fit(case):
    size, items = case
    counts = np.bincount(np.array(items, int), minlength=size + 1)
    for packing in (best_fit(counts), best_packing(counts, nodes=300)):
        held = Counter()
        for pattern, times in packing:
            assert sum(pattern) <= size and times > 0
            held.update({n: k * times for n, k in Counter(pattern).items()})
        assert held == Counter(items)
    assert used(best_fit(counts)) == one_by_one(items, size) >= used(best_packing(counts, nodes=300))


def test_search_beats_best_fit():
    counts = np.zeros(62, np.int64)
    counts[[44, 24, 22, 21, 17, 8, 6]] = [1, 2, 1, 1, 1, 2, 2]
    assert (used(best_packing(counts)), used(best_fit(counts))) == (3, 4)


def test_pieces_hold_the_tokens_of_their_documents(spark):
    # Null, empty, repeated and clashing columns, and one text of several pieces.
    rows = [(1, "many words, " * 700, 1), (2, None, 1), (3, "", 1), (4, "twice", 1), (4, "twice", 1), (None, "no id", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(2)
    packed = pack(token_pieces(documents, BYTES, length=256, keep_ids=True), 256).collect()
    tokenizer, found, places = Tokenizer.from_file(BYTES), defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda r: (r.piece, r.start)):
        assert row.ids_crc32 == zlib.crc32(row.ids) and row.length == len(row.ids) // 4
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        places[row.sequence_id].append((row.offset, row.length))
    copies = Counter(row[0] for row in rows)
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert Counter(found[doc_id]) == Counter(ids * copies[doc_id])
        assert copies[doc_id] > 1 or found[doc_id] == ids
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_no_documents(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"), BYTES)).collect() == []
