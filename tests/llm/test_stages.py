import numpy as np
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from reviewmart.llm import stages


def test_packed_pieces_hold_the_text(spark, tmp_path, monkeypatch):
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE(vocab={letter: i for i, letter in enumerate(letters)}, merges=[]))
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    tokenizer.save(str(tmp_path / "byte_bpe_50k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = {1: "one two\nthree", 2: "", 3: "ü word " * 400}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = dict.fromkeys(texts, b"")
    for row in sorted(stages.pack_sequences(spark, documents, "").collect(), key=lambda r: (r.doc_id, r.piece)):
        assert len(row.ids) == 4 * row.length
        ids[row.doc_id] += row.ids
    assert {i: tokenizer.decode(np.frombuffer(x, "<u4")[:-1].tolist()) for i, x in ids.items()} == texts


def test_one_of_repeated_rows_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (3, "other words"), (None, "a"), (None, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = stages.keep_one_of_similar(spark, documents, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a"), (0, "b"), (1, text), (3, "other words")]


def test_filters_keep_clashing_columns_and_odd_rows(spark, tmp_path):
    # Texts made up for this test: an insult that only toxic ones hold, an item of a benchmark, and a credential.
    pick = np.random.default_rng(5)

    def prose(n):
        return " ".join(pick.choice(["river", "stone", "green", "walks", "under", "seven", "lamps", "over"], n))

    item = " ".join(f"fact{i}" for i in range(20))
    texts = {i: prose(40) + (" you vile grotling scum " * 2 + prose(20) if i % 3 == 0 else "") for i in range(300)}
    labels = [(i, int(i % 3 == 0)) for i in range(290)]
    texts |= {500: None, 501: "", 502: prose(9) + " " + item, 503: prose(9) + " password=hunter2hunter2 " + prose(9)}
    columns = ["toxicity", "contaminated", "secrets", "item_ids", "n_words", "N_HIT"]
    rows = [(i, text, 7, *("own",) * len(columns)) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in columns))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (stages.drop_toxic, stages.drop_contaminated, stages.redact_secrets):
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns
        found = {r.doc_id: r for r in kept.collect()}
        assert all(r[c] == "own" for r in found.values() for c in columns)
        assert found[500].text is None and found[501].text == ""
        if stage is stages.drop_toxic:
            toxic = [i for i in range(300) if i % 3 == 0]
            assert sum(i in found for i in toxic) <= 5 and sum(i in found for i in texts) >= len(texts) - len(toxic) - 3
        elif stage is stages.drop_contaminated:
            assert set(texts) - set(found) == {502}
        else:
            assert found.keys() == texts.keys() and "hunter2" not in found[503].text and found[503].n_chars == len(found[503].text)
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
