from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from chatlens.llm import byte_bpe


def test_stages_take_effect(spark, tmp_path):
    pick = random.Random(12)
    say = lambda n: " ".join(pick.choice("rain fell on every old roof in town and nobody spoke much about it until night came down".split()) + pick.choice(["", "", "s", "ed"]) for _ in range(n))
    texts = [say(60) for _ in range(60)]
    line, item = "A notice that is at the foot of very many pages, word for word.", say(30)
    texts[:8] = [f"{t}\n{line}" for t in texts[:8]]
    texts += [texts[20], texts[21] + " end", "too short", f"{say(40)} {item} {say(40)}", None]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r["doc_id"]: r["ids"] for r in rows}
    assert set(found) <= set(range(60)) and len(found) >= 57
    bpe = byte_bpe.ByteBpe(byte_bpe.default_vocabulary())
    for i, ids in found.items():
        want = texts[i].replace(f"\n{line}", "") if i < 7 else texts[i]
        assert b"".join(bpe.vocabulary[t] for t in ids).decode() == want
    assert all(r["text"].encode() == bpe.decode(np.array(r["ids"])) for r in rows)


def test_empty_tables(spark, tmp_path):
    for name, schema in (
        ("documents", "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", "doc_id long, quality int, toxic int"),
        ("benchmark", "item_id long, text string"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
