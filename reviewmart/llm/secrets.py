"""Find secrets in text: three fixed patterns, and a conditional random field that learns from them."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import Texts, member, text_slices, words
from reviewmart.llm.columns import add_columns
from reviewmart.workspace import checkpoint_root

_KEYWORD = "(?:" + "|".join(
    "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)
    for word in ("password", "passwd", "secret", "token", "api_?key")
) + ")"
#: Kind, pattern, and the fewest characters of the last group, or of the match without groups.
PATTERNS = [
    ("assign", re.compile(_KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 16),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]+"), 32),
]
#: What a text must hold for any pattern to match at full length.
_ANY = _KEYWORD + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"""

TAGGED = "tagged"
_ORDER = {kind: i for i, kind in enumerate([*(p[0] for p in PATTERNS), TAGGED])}
_TOKEN = np.zeros(256, bool)
_TOKEN[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True
_TOKEN[0x80:] = True
SHAPES, GAPS, WORDS = 8 * 32, 8, 64
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns: leftmost and not overlapping within a kind; too short ones are dropped."""
    found = []
    for kind, pattern, least in PATTERNS:
        if kind == "hex":
            pattern = _LONG_HEX
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= least:
                found.append((kind, match.start(), match.end()))
    return sorted(found, key=lambda x: (x[1], _ORDER[x[0]]))


_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")


@dataclass
class Tokens:
    """Tokens of a slice of texts with what the tagger sees of each."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    shape: np.ndarray
    gap: np.ndarray
    before: np.ndarray
    dense: np.ndarray


def _flags(*groups: str) -> np.ndarray:
    """For each byte, one bit for each group of characters that it is in."""
    flags = np.zeros(256, np.uint8)
    for bit, group in enumerate(groups):
        flags[[ord(c) for c in group]] |= 1 << bit
    return flags


_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_KINDS = _flags(_LETTERS, _LETTERS.upper(), "0123456789", "+/_=-", "ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-")
_KINDS[0x80:] = 8 | 16
_SIGNS = _flags("=", ":", "\"'").astype(np.int64)
_SIZES = np.searchsorted([4, 8, 12, 16, 20, 32, 40], np.arange(64), "right") * 32


def tokens(texts: Texts) -> Tokens:
    """Runs of characters that keys are made of. A token's shape is its length and
    which of lower case, upper case, digits, other characters and characters
    that aren't hexadecimal it holds; its gap is which of ``=``, ``:`` and quotes
    stand just before it. Of the file, the tagger sees whether a tenth is digits."""
    found = words(texts, _TOKEN, lower=True)
    data, start, end, code = texts.data, found.start, found.end, found.codes
    kinds = np.bitwise_or.reduceat(_KINDS[data], start) if len(start) else np.empty(0, np.uint8)
    shape = _SIZES[np.minimum(end - start, 63)] + kinds
    signs, gap = _SIGNS[data], np.zeros(len(start), np.int64)
    for back in (1, 2, 3):
        gap |= np.where(start >= back, signs[start - back], 0)
    before = np.concatenate([np.zeros(1, np.uint64), code[:-1]]) if len(code) else code
    before[found.first[:-1][found.first[:-1] < len(code)]] = 0
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])[texts.offsets]
    dense = (np.diff(digits) * 10 > np.diff(texts.offsets)).astype(np.int64)
    return Tokens(start, end, found.first, shape, gap, before, np.repeat(dense, np.diff(found.first)))


@dataclass
class SecretTagger:
    """A linear-chain conditional random field over tokens: outside, begin or inside a secret."""

    words: np.ndarray
    emission: np.ndarray
    transition: np.ndarray

    def columns(self, found: Tokens) -> np.ndarray:
        """The rows of ``emission`` that apply to each token."""
        at = np.searchsorted(self.words, found.before)
        known = member(found.before, self.words)
        word = np.where(known, at, WORDS)
        after = np.concatenate([found.shape[1:], np.zeros(min(1, len(found.shape)), np.int64)]) // 32
        base = np.cumsum([0, SHAPES, GAPS, WORDS + 1, 8])
        return np.stack([found.shape, found.gap, word, after, found.dense], axis=1) + base

    def tag(self, found: Tokens) -> list[tuple[int, int]]:
        """Secrets as ranges of tokens, on the best path through all tokens (Viterbi).

        Where being outside beats both other tags by more than two transitions
        can make up for, the best path is outside. Only the short runs between
        such tokens are left to decode."""
        scores = sum(self.emission[column] for column in self.columns(found).T)
        reach = 2 * (self.transition.max() - self.transition.min())
        open_ = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1, initial=-np.inf) <= reach
        at = np.flatnonzero(open_)
        if not len(at):
            return []
        text = np.searchsorted(found.first, at, "right")
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
        secrets = []
        for run in np.split(at, cut):
            tags = self._best_path(scores[run])
            for i, tag in zip(run.tolist(), tags, strict=True):
                if tag == INSIDE and secrets and secrets[-1][1] == i:
                    secrets[-1] = (secrets[-1][0], i + 1)
                elif tag != OUTSIDE:
                    secrets.append((i, i + 1))
        return secrets

    def _best_path(self, scores: np.ndarray) -> list[int]:
        best, back = scores[0] + self.transition[OUTSIDE], []
        for row in scores[1:]:
            step = best[:, None] + self.transition
            back.append(step.argmax(axis=0))
            best = step.max(axis=0) + row
        path = [int((best + self.transition[:, OUTSIDE]).argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return path[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tagger(texts: pa.Array, around: int = 6, steps: int = 120, seed: int = 5) -> SecretTagger:
    """A tagger from texts in which the fixed patterns mark the secrets.

    It learns from stretches of tokens around each marked secret and as many
    others. In half of the former the word before and the signs between are
    hidden, so that it also learns what a secret looks like without them.
    Without any marked secret it tags nothing."""
    draw, parts, counts = np.random.default_rng(seed), [], {}
    for part in text_slices(texts):
        found, tags = tokens(part), None
        tags = np.zeros(len(found.start), np.int64)
        for i in range(len(part)):
            text = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode(errors="replace")
            for kind, start, end in pattern_spans(text):
                if kind == "assign":
                    start = PATTERNS[0][1].match(text, start).start(1)
                start, end = (part.offsets[i] + len(text[:x].encode()) for x in (start, end))
                inside = np.flatnonzero((found.start >= start) & (found.end <= end))
                tags[inside] = INSIDE
                tags[inside[:1]] = BEGIN
        for code in found.before[tags == BEGIN].tolist():
            counts[code] = counts.get(code, 0) + 1
        parts.append((found, tags))
    common = sorted(counts, key=lambda c: (-counts[c], c))[:WORDS]
    model = SecretTagger(np.array(sorted(set(common) - {0}), np.uint64), np.zeros((SHAPES + GAPS + WORDS + 1 + 8 + 2, 3)), np.zeros((3, 3)))
    rows, labels, width = [], [], 2 * around + 1
    for found, tags in parts:
        if len(tags) < width:
            continue
        columns, marked = model.columns(found), np.flatnonzero(tags == BEGIN)
        other = draw.integers(0, len(tags), 3 * len(marked) + 40)
        for hidden, middle in ((False, marked), (True, marked), (False, other)):
            at = np.clip(middle - around, 0, len(tags) - width)[:, None] + np.arange(width)
            x = columns[at]
            if hidden:
                x[:, :, 1], x[:, :, 2] = SHAPES, SHAPES + GAPS + WORDS
            rows.append(x)
            labels.append(tags[at])
    if not counts:
        model.emission[:SHAPES, OUTSIDE] = 10.0
        return model
    x, y = np.concatenate(rows), np.concatenate(labels)
    keep = draw.permutation(len(x))[:8000]
    _descend(model, x[keep], y[keep], steps)
    return model


def _descend(model: SecretTagger, x: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.2, ridge: float = 1e-4) -> None:
    """Maximise the likelihood of tag sequences ``y`` (forward-backward, Adam steps)."""
    n, width = y.shape
    seen_e, seen_t = np.zeros_like(model.emission), np.zeros((3, 3))
    for k in range(x.shape[2]):
        np.add.at(seen_e, (x[:, :, k], y), 1.0 / n)
    padded = np.concatenate([np.zeros((n, 1), int), y, np.zeros((n, 1), int)], axis=1)
    np.add.at(seen_t, (padded[:, :-1], padded[:, 1:]), 1.0 / n)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.emission, model.transition)]
    for step in range(1, steps + 1):
        t, scores = model.transition, model.emission[x].sum(axis=2)
        ahead, behind = np.empty((width, n, 3)), np.empty((width, n, 3))
        ahead[0] = scores[:, 0] + t[OUTSIDE]
        for i in range(1, width):
            ahead[i] = _log_sum(ahead[i - 1][:, :, None] + t, 1) + scores[:, i]
        behind[-1] = t[:, OUTSIDE]
        for i in range(width - 2, -1, -1):
            behind[i] = _log_sum(t + (behind[i + 1] + scores[:, i + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1] + behind[-1], 1)
        chance = np.exp(ahead + behind - total[:, None]).transpose(1, 0, 2)
        hoped_e = np.stack([
            sum(np.bincount(x[:, :, k].ravel(), chance[:, :, s].ravel(), len(seen_e)) for k in range(x.shape[2])) / n
            for s in range(3)
        ], axis=1)
        hoped_t = np.zeros((3, 3))
        hoped_t[OUTSIDE] += chance[:, 0].sum(axis=0) / n
        hoped_t[:, OUTSIDE] += chance[:, -1].sum(axis=0) / n
        for i in range(1, width):
            pair = ahead[i - 1][:, :, None] + t + (scores[:, i] + behind[i])[:, None, :] - total[:, None, None]
            hoped_t += np.exp(pair).sum(axis=0) / n
        slopes = (seen_e - hoped_e - ridge * model.emission, seen_t - hoped_t - ridge * t)
        for parameter, slope, (one, two) in zip((model.emission, model.transition), slopes, moments, strict=True):
            one += 0.1 * (slope - one)
            two += 0.01 * (slope**2 - two)
            parameter += rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-6)


def fit_tagger_on(documents: DataFrame, text: str = "text", max_rows: int = 1500, max_chars: int = 20_000) -> SecretTagger:
    """Fit on at most ``max_rows`` different texts of at most ``max_chars``: half of
    them with a secret that a pattern finds, half any, picked by a hash of the text.

    Hashes are picked first, so that only the chosen texts travel."""
    checkpoint_root(documents.sparkSession)
    texts = documents.where(F.length(text) <= max_chars).select(F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    marked = texts.select("hash", F.col("text").rlike(_ANY).alias("found")).distinct().checkpoint()
    picked = [marked.where(F.col("found") == kind).orderBy("hash").limit(max_rows // 2) for kind in (True, False)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]).select("hash").distinct())
    sample = texts.join(chosen, "hash").groupBy("hash").agg(F.first("text").alias("text")).orderBy("hash")
    return fit_tagger(sample.select("text").toArrow()["text"].combine_chunks())


def _finder(documents: DataFrame, tagger: SecretTagger) -> Callable[[pa.Array], list[list[dict[str, object]]]]:
    """The secrets of each text of a column."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def find(column: pa.Array) -> list[list[dict[str, object]]]:
        result = []
        likely = pc.fill_null(pc.match_substring_regex(column, _ANY), False).to_numpy(zero_copy_only=False)
        for texts in text_slices(column):
            found = tokens(texts)
            tagged: dict[int, list[tuple[int, int]]] = {}
            place = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))  # code points before each byte
            for a, b in shared.value.tag(found):
                row = int(np.searchsorted(found.first, a, "right")) - 1
                tagged.setdefault(row, []).append((int(found.start[a]), int(found.end[b - 1])))
            for row in range(len(texts)):
                spans = []
                if likely[texts.first_row + row]:
                    spans = pattern_spans(column[texts.first_row + row].as_py())
                base = texts.offsets[row]
                fixed = list(spans)
                for start, end in tagged.get(row, ()):
                    a, b = int(place[start] - place[base]), int(place[end] - place[base])
                    if not any(x < b and a < y for _, x, y in fixed):
                        spans.append((TAGGED, a, b))
                spans.sort(key=lambda x: (x[1], _ORDER[x[0]]))
                result.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
        return result

    return find


def find_secrets(documents: DataFrame, tagger: SecretTagger, text: str = "text") -> DataFrame:
    """Documents with ``secrets``: spans of code points, end exclusive, by start.

    The kinds ``assign``, ``access`` and ``hex`` are matches of the fixed
    patterns. ``tagged`` spans come from the tagger and overlap none of these.
    Null and empty texts have no secrets."""
    find = _finder(documents, tagger)
    added = "secrets array<struct<kind: string, start: long, end: long>>"
    return add_columns(documents, added, lambda: lambda batch: {"secrets": find(batch.column(text))})


def _redacted(column: pa.Array, secrets: list[list[dict[str, object]] | None], mark: str) -> list[str | None]:
    result = []
    for value, spans in zip(column, secrets, strict=True):
        value, parts, at = value.as_py(), [], 0
        for span in spans or ():
            if span["start"] >= at:
                parts += [value[at : span["start"]], mark]
            at = max(at, span["end"])
        result.append("".join([*parts, value[at:]]) if parts else value)
    return result


def redact(
    documents: DataFrame, text: str = "text", mark: str = "[REDACTED]", tagger: SecretTagger | None = None
) -> DataFrame:
    """Documents whose ``secrets`` are replaced by ``mark`` in the text; overlapping
    ones by one mark. With a ``tagger``, the secrets are those that ``find_secrets``
    finds, looked up in the same pass; a column ``secrets`` then has no part in it."""
    find = _finder(documents, tagger) if tagger else None

    def clean(batch: pa.RecordBatch) -> dict[str, object]:
        column = batch.column(text)
        return {text: _redacted(column, find(column) if find else batch.column("secrets").to_pylist(), mark)}

    order = documents.columns
    return add_columns(documents, f"`{text}` string", lambda: clean).select(*(f"`{c}`" for c in order))
