import re

from reviewmart.llm.decontaminate import mark_benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def brute_force(documents, items, window=13):
    found = {}
    for doc_id, text in documents:
        words, hit, ids = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            n = min(window, len(item))
            grams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if item else set()
            for i in range(len(words) - n + 1):
                if n and tuple(words[i : i + n]) in grams:
                    hit.update(range(i, i + n))
                    ids |= {item_id} - {None}
        found[doc_id] = len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words)
    return found


def test_matches_brute_force(spark):
    line = "the cat sat on the mat while seven grey Übermut dogs slept near old stoves in 1999"
    long = " ".join(f"word{i % 97} x{i}" for i in range(3000))
    items = [
        ("b", line), ("a", "Short item here"), ("a", "short, ITEM: here"), (None, "no id words " * 5),
        ("c", None), ("d", ""), ("e", "?!"), ("10", line + " and on"), ("f", "one " * 20),
    ]
    documents = [
        (1, line.upper().replace(" ", "  ") + " more"), (2, "a short item here again"), (3, None), (4, ""),
        (5, long + " " + line + " " + long), (6, "no id words no id words no id words no id words no id words"),
        (7, "one " * 13), (8, "one " * 12), (9, " ".join(line.split()[:12])), (10, line[4:]), (11, "short item"),
    ]
    table = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, N_WORDS string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = brute_force(documents, items)
    for block_words in (5_000_000, 20):
        rows = mark_benchmark_overlap(table, bench, block_words=block_words).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows} == expected
    assert expected[5][2] == ["10", "b"] and not expected[5][3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    rows = mark_benchmark_overlap(documents, none).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False), (0, 0, False)]
    assert mark_benchmark_overlap(documents.limit(0), none).count() == 0
