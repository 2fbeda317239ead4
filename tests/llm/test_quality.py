import numpy as np
import pyarrow as pa

from reviewmart.llm.arrays import text_slices
from reviewmart.llm.logistic import fit_logistic
from reviewmart.llm.quality import features, fit_quality, score_quality


def _texts(n, seed):
    """Texts made up for these tests; those of label 0 have more signs and repeat more words."""
    pick = np.random.default_rng(seed)
    label = (pick.random(n) < 0.6).astype(int)
    words = ["river", "stone", "of", "Walks", "under", "seven", "lamps,", "over."]
    spam = ["buy!", "now", "now", "$$", "of", "river"]
    return [
        " ".join(np.where(pick.random(size) < (0.1 if y else 0.3), pick.choice(spam, size), pick.choice(words, size)))
        for y, size in zip(label, pick.integers(5, 60, n), strict=True)
    ], label


def test_weights_come_from_all_pairs_of_labelled_texts(spark):
    texts, label = _texts(120, 3)
    texts[7] = "long and plain " * 4000
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(label)], "doc_id long, quality int")
    model = fit_quality(documents, labels, float(label.mean()), ridge=0.01)

    values = np.concatenate([features(t) for t in text_slices(pa.array(texts))])
    scaled = np.clip((values - values.mean(axis=0)) / np.where(values.std(axis=0) > 1e-9, values.std(axis=0), 1), -5, 5)
    ahead = (scaled[label == 1][:, None] - scaled[label == 0][None]).reshape(-1, scaled.shape[1])
    expected = fit_logistic(ahead, np.ones(len(ahead)), ridge=0.01 * len(ahead))
    np.testing.assert_allclose(model.weights, expected, atol=2e-3)
    strength = np.sort(scaled @ expected)
    bad = int((label == 0).sum())
    assert strength[bad - 2] - 0.01 <= model.threshold <= strength[bad + 1] + 0.01


def test_odd_ids_and_labels(spark):
    texts, label = _texts(60, 4)
    rows = [(i, int(y)) for i, y in enumerate(label)]
    documents = spark.createDataFrame([*enumerate(texts), (None, "no id"), (98, None), (99, "")], "doc_id long, text string")
    plain = fit_quality(documents, spark.createDataFrame(rows, "doc_id long, quality int"))
    odd = [*rows, *rows[:9], (99, 0), (99, 1), (98, None), (None, 1), (97, 1), (3000, 0)]
    same = fit_quality(documents, spark.createDataFrame(odd, "doc_id long, quality int"))
    np.testing.assert_allclose(same.weights, plain.weights, atol=1e-6)
    assert len(score_quality(documents, plain).where("quality between 0 and 1").collect()) == len(texts) + 3

    one_class = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    scores = score_quality(documents, fit_quality(documents, one_class)).select("quality").distinct().collect()
    assert [r.quality for r in scores] == [0.5]
