import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewmart.llm.arrays import text_slices
from reviewmart.llm.token_files import Sequences, manifest, read_token_files, write_token_files
from reviewmart.llm.tokens import ByteTokens, PieceTokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up fragments at which tokenizers could split texts in surprising ways.
FRAGMENTS = [
    "a", "the", "'s", "'", "don't", "1", "23", "!", ",", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x00", "\x85", "\xa0",
    "　", "é", "日本", "“", "😀", "<|endoftext|>", "<|", "|>", "<s>", "x" * 90,
]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    return ["", " ", *("".join(pick.choices(FRAGMENTS + [" "] * 6, k=pick.randint(1, 25))) for _ in range(6000))]


def by_table(table, texts):
    found = []
    for some in text_slices(pa.array(texts), 5000):
        ids, first = table.ids(some)
        found += [ids[a:b].tolist() for a, b in zip(first, first[1:], strict=False)]
    return found


@pytest.mark.parametrize("plain", [False, True])
def test_byte_tokens_equal_those_of_whole_texts(texts, plain):
    whole = Tokenizer.from_file(BYTES)
    whole.encode_special_tokens = plain
    assert by_table(ByteTokens(BYTES, plain), texts) == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_piece_tokens_equal_those_of_whole_texts(texts):
    texts = [text for text in texts if text]
    assert by_table(PieceTokens(PIECES), [" " + text for text in texts]) == SentencePieceProcessor(model_file=PIECES).encode(texts)


def test_round_trip(spark, tmp_path):
    rows = [(7, "seven words and a few more to fill sequences", "x"), (2, None, "x"), (5, "", None), (None, "no id", "x"),
            (3, "long " * 3000, "x"), (9, "twice", "x"), (9, "twice", "x"), (9, "thrice", "x"), (-4, "first <|endoftext|>", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    write_token_files(documents, str(tmp_path / "tokens"), BYTES, length=64)
    found = read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    whole, start, got = Tokenizer.from_file(BYTES), 0, []
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens, ids[-1]) == (start, len(ids), 0)
        got.append((row.doc_id, ids[:-1]))
        start += len(ids)
    want = [(i, whole.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    assert sorted(map(str, got)) == sorted(map(str, want))

    held = []
    for file in manifest(str(tmp_path / "tokens"))["files"]:
        sequences = Sequences(str(tmp_path / "tokens" / file["name"]))
        for i in range(len(sequences)):
            ids, mask = sequences[i]
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            held += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert held == [i for row in found for i in np.frombuffer(row.ids, "<u4").tolist()]


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id string, text string"), str(tmp_path / "none"), BYTES)
    found = read_token_files(spark, str(tmp_path / "none"))
    assert found.schema["doc_id"].dataType.simpleString() == "string" and not found.count()
