"""The corpus pipeline on made-up rows with clashing column names, missing ids and repeated documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

NAMES = ["shard", "slot", "_id", "_row", "_copies", "_held", "verdict", "overlap", "_text", "row", "own", "_kept", "_n_words"]


def test_stages_keep_what_is_clean(spark, scratch):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(3000)]
    texts = [" ".join(draw.sample(words, 60)) + "." for _ in range(60)]
    copy, leak = texts[0], " ".join(draw.sample(words, 12))
    rows = [(i, text, "en", f"s{i % 2}") for i, text in enumerate(texts)]
    rows += [(None, copy, "en", "s0"), (None, copy + " more", "en", None), (3, texts[3], "en", "s1"), (100, None, None, None), (101, "too short", "en", "s0")]
    rows += [(None, texts[5] + f" end{i}", "en", "s0") for i in range(3)]  # near copies without ids
    rows += [(102, texts[7][:200] + " " + leak + " " + texts[9][-200:], "en", "s1"), (3, " ".join(draw.sample(words, 50)), "en", "s0")]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in NAMES)
    docs = spark.createDataFrame([(*row, *NAMES) for row in rows], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = spark.createDataFrame(stage(spark, kept, scratch).collect(), schema)
        assert kept.columns == docs.columns
    found = [r.text for r in kept.collect()]
    assert len(found) == len(set(found)) == 61  # 60 texts, one of them by a copy, and the second text of id 3
    assert sum(text.startswith(texts[5]) for text in found) == sum(text.startswith(copy) for text in found) == 1
    assert not any(leak in text for text in found)
    mixed = corpus_pipeline.mixing(spark, kept, scratch)
    sharded = corpus_pipeline.sharding(spark, spark.createDataFrame(mixed.collect(), schema), scratch)
    rows = sharded.collect()
    assert Counter(r.text for r in rows) == Counter(r.text for r in mixed.collect()) and max(Counter(r.text for r in rows).values()) == 2
    assert {r._held for r in rows} == {"_held"} and set(sharded.columns) == set(docs.columns)
    in_order = [r.text for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    beside = sum(a == b for a, b in zip(in_order, in_order[1:]))
    assert beside <= 5  # by chance
