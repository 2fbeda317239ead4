import random
import re

import pytest

from reviewmart.llm.periodic import collapse_runs
from reviewmart.llm.queries import periodic_runs


def brute_force(words):
    """Runs as (start, length, period), found by trying every period, and the collapsed text."""
    runs, dropped = [], set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at : end + period]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not shorter:
                runs.append((at, len(stretch), period))
                dropped.update(range(at + period, at + len(stretch)))
            at = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_brute_force(spark):
    pick = random.Random(8)
    texts = [None, "", " \n", "once", "a " * 5, "a " * 6, "na na na na na na na na batman"]
    for _ in range(1500):
        words = []
        while len(words) < pick.randint(1, 150):
            unit = pick.choices("abcd" if pick.random() < 0.5 else "ab", k=pick.randint(1, 12))
            words += (unit * 9)[: pick.randint(1, 80)]
        texts.append("".join(word + pick.choice([" ", "  ", "\r\n"]) for word in words))
    # No word repeats three times in a row in this sequence, though its parts look alike.
    texts.append(" ".join(str(i.bit_count() % 2) for i in range(1 << 13)))
    rows = [(i, text, "kept", 1) for i, text in enumerate(texts)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, source string, runs int").repartition(3))
    for row in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        want = brute_force(words) if len(words) < 1000 else ([], " ".join(words))
        assert ([tuple(run) for run in row.runs], row.collapsed, row.source) == (*want, "kept")


def test_long_period(spark):
    text = " ".join(str(i % 30_000) for i in range(130_000))
    (row,) = collapse_runs(spark.createDataFrame([(text,)], "text string")).collect()
    assert [tuple(run) for run in row.runs] == [(0, 130_000, 30_000)] and len(row.collapsed.split()) == 30_000


def test_digest_of_the_longest_run(spark):
    rows = [(1, "x y x y x y x y z z z z z z z z"), (2, "nothing repeats")]
    first, second = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 0, 8, 2, 4000) and tuple(second)[1:6] == (0, None, None, None, None)


def test_fewer_periods_are_refused(spark):
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], "text string"), periods=2)
