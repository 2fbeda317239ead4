import numpy as np
import pyarrow as pa

from reviewmart.llm.packing import best_packing
from reviewmart.llm.secrets import find_secrets, fit_tagger, pattern_spans, redact


def test_patterns():
    # Credentials made up for this test.
    assert pattern_spans("Password = 'abcd1234' token: short AKIA" + "Z" * 12) == [("assign", 0, 20), ("access", 35, 51)]
    assert pattern_spans("ü " + "0af" * 11) == [("hex", 2, 35)]
    assert pattern_spans("") == []


def test_redaction(spark):
    rows = [(1, "ü api_key=abcd1234+ end"), (2, None), (3, ""), (4, "nothing here")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = fit_tagger(pa.array([], pa.string()))
    for clean in (redact(find_secrets(table, tagger)), redact(table, tagger=tagger)):
        assert {r.doc_id: r.text for r in clean.collect()} == {1: "ü [REDACTED] end", 2: None, 3: "", 4: "nothing here"}


def test_packing_uses_every_item_once():
    draw = np.random.default_rng(4)
    for _ in range(5):
        counts = np.bincount(draw.integers(1, 101, 300), minlength=101)
        used = np.zeros(101, int)
        for pattern, times in best_packing(counts):
            assert sum(pattern) <= 100
            np.add.at(used, list(pattern), times)
        assert (used == counts).all()
    assert best_packing(np.zeros(101, int)) == []


def test_packing_tries_fillings_of_small_lengths_alone():
    counts = np.zeros(1025, int)
    counts[[600, 200, 106]] = 100, 100, 400  # 600 + 4 * 106 in 100 bins and 5 * 200 in 20
    assert sum(times for _, times in best_packing(counts)) == 120
