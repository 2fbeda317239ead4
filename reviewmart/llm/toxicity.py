"""Toxic documents by compression: text is toxic where a dictionary of toxic text shortens it more."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reviewmart.llm.arrays import LOWER, Texts, covered, member, mix, text_slices
from reviewmart.llm.columns import add_columns
from reviewmart.llm.logistic import fit_logistic, sigmoid, standardiser

WINDOW_BYTES = 96
#: Appended to each window. It always compresses, so zstandard never stores a window as it is.
TAIL = b" " * 64


def windows(text: bytes) -> list[bytes]:
    """The text in pieces of about WINDOW_BYTES, cut before a space where there is one."""
    pieces, start = [], 0
    while start < len(text):
        end = start + WINDOW_BYTES
        if end < len(text):
            space = text.find(b" ", end, end + WINDOW_BYTES)
            end = space if space >= 0 else end + WINDOW_BYTES
        pieces.append(text[start:end])
        start = end
    return pieces


def _lowered(texts: Texts) -> list[bytes]:
    data = LOWER[texts.data].tobytes()
    return [data[a:b] for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)]


def _grams(text: bytes, length: int) -> np.ndarray:
    """The strings of ``length`` bytes, at most 8, from each position on, as integers."""
    data = np.frombuffer(text, np.uint8)
    n = max(0, len(data) - length + 1)
    packed = np.zeros(n, np.uint64)
    for i in range(length):
        packed = (packed << np.uint64(8)) | data[i : i + n]
    return packed


def _contexts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each string of ``length`` bytes, and after how many different bytes it
    stands. Copies of a passage have the same bytes before it and count once."""
    grams, places = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for text in texts:
        grams.append(_grams(text, length))
        before = _grams(b"\0" * 8 + text, 8)[: len(grams[-1])]
        places.append(mix(before) + mix(grams[-1]))
    _, first = np.unique(np.concatenate(places), return_index=True)
    return np.unique(np.concatenate(grams)[first], return_counts=True)


def toxic_strings(
    toxic: list[bytes], ordinary: list[bytes], times: float = 10.0, one_in: int = 50, limit: int = 500
) -> list[bytes]:
    """Strings of toxic texts that ordinary ones lack, the commonest last: runs
    of strings of 4 or 7 bytes that stand in one different place for every
    ``one_in`` toxic texts, and ``times`` as often as in ordinary text."""
    telling, support = {}, max(4, len(toxic) // one_in)
    size = [max(1, sum(map(len, texts))) for texts in (toxic, ordinary)]
    for length in (4, 7):
        grams, there = _contexts(toxic, length)
        others, elsewhere = _contexts(ordinary, length)
        at = np.searchsorted(others, grams)
        at[at == len(others)] = 0
        also = np.where(others[at] == grams, elsewhere[at], 0) if len(others) else np.zeros(len(grams))
        telling[length] = grams[(there >= support) & (there / size[0] >= times * (also + 0.5) / size[1])]
    strings: Counter[bytes] = Counter()
    for text in toxic:
        marked = np.zeros(len(text), bool)
        for length, chosen in telling.items():
            marked |= covered(np.flatnonzero(member(_grams(text, length), chosen)), length, len(text))
        edge = np.diff(np.concatenate([[0], marked, [0]]).astype(np.int8))
        strings.update(text[a:b] for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True))
    return [string for string, n in sorted(strings.items(), key=lambda x: (x[1], x[0])) if n >= 3][-limit:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=16, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that turn differences in length into a chance."""

    ordinary: bytes
    toxic: bytes
    mean: np.ndarray = field(default_factory=lambda: np.zeros(5))
    spread: np.ndarray = field(default_factory=lambda: np.ones(5))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: the mean saving of its windows, the shares of windows that save
        2 and 4 bytes, the mean of the three largest savings, and the logarithm of
        how many windows save 2."""
        plain, toxic, rows = _compressor(self.ordinary).compress, _compressor(self.toxic).compress, []
        for text in texts:
            saved = np.array([len(plain(w + TAIL)) - len(toxic(w + TAIL)) for w in windows(text)] or [0])
            some = saved >= 2
            largest = np.partition(saved, -3)[-3:] if len(saved) > 3 else saved
            rows.append((saved.mean(), some.mean(), (saved >= 4).mean(), largest.mean(), np.log1p(some.sum())))
        return np.array(rows, float).reshape(-1, 5)

    def score(self, texts: list[bytes]) -> np.ndarray:
        values = (self.features(texts) - self.mean) / self.spread
        return sigmoid(np.column_stack([values, np.ones(len(values))]) @ self.weights)


def _dictionaries(texts: list[bytes], label: np.ndarray, size: int) -> ToxicityModel:
    toxic, ordinary = ([t for t, y in zip(texts, label, strict=True) if y == value] for value in (1, 0))
    pieces = [piece for text in ordinary for piece in windows(text)]
    try:
        common = zstandard.train_dictionary(size, pieces, level=3).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: keep all of it
        common = b" ".join(pieces)[-size:]
    return ToxicityModel(common, b" ".join([*toxic_strings(toxic, ordinary), common]))


def fit_toxicity(sample: pa.Table, toxic_share: float = 0.1, dictionary_bytes: int = 32768) -> ToxicityModel:
    """A model from texts with a 0 or 1 ``label``.

    The ordinary dictionary is what zstandard's trainer keeps of ordinary text.
    The toxic one holds the same, after the strings that set toxic text apart;
    in that order ordinary words cost the same with either. Savings are
    calibrated on texts that their dictionaries haven't seen: each half of the
    sample is measured with dictionaries of the other. ``toxic_share`` is the
    share of toxic documents to expect, whatever it is in the sample. With fewer
    than four examples of a class every score is ``toxic_share``."""
    texts = [text for part in text_slices(sample["text"]) for text in _lowered(part)]
    label = np.asarray(sample["label"].to_pylist(), int)
    prior = float(np.log(toxic_share / (1 - toxic_share)))
    if min((label == 1).sum(), (label == 0).sum()) < 4:
        return ToxicityModel(b"", b"", weights=np.array([0, 0, 0, 0, 0, prior]))
    half = np.zeros(len(label), bool)
    for value in (0, 1):
        half[np.flatnonzero(label == value)[::2]] = True
    values = np.zeros((len(label), 5))
    for seen in (half, ~half):
        model = _dictionaries([t for t, s in zip(texts, seen, strict=True) if s], label[seen], dictionary_bytes)
        values[~seen] = model.features([t for t, s in zip(texts, seen, strict=True) if not s])
    model = _dictionaries(texts, label, dictionary_bytes)
    model.mean, model.spread = standardiser(values)
    scaled = np.column_stack([(values - model.mean) / model.spread, np.ones(len(values))])
    model.weights = fit_logistic(scaled, label)
    drawn = label.mean()
    model.weights[-1] += prior - float(np.log(drawn / (1 - drawn)))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Documents with ``toxicity``, from 0 to 1, over every window of the whole
    text. Null and empty texts have no toxic window and score accordingly."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        parts = [shared.value.score(_lowered(texts)) for texts in text_slices(batch.column(text))]
        return {"toxicity": np.concatenate([np.empty(0), *parts])}

    return add_columns(documents, "toxicity double", lambda: score)
