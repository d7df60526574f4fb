"""The corpus pipeline as a whole."""

from collections import Counter

import corpus_pipeline


def test_documents_come_out_whole_and_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert out.columns == [*docs.columns, "shard", "slot"]
    given, rows = {tuple(r) for r in docs.collect()}, [tuple(r) for r in out.collect()]
    assert {r[:-2] for r in rows} <= given and len({r[0] for r in rows}) == len(rows) > len(given) / 2
    text = docs.columns.index("text")
    assert max(Counter(r[text] for r in rows if r[text] and len(r[text].split()) > 4).values()) == 1
    shards = Counter(r[-2] for r in rows)
    assert max(shards.values()) - min(shards.values()) <= 1
    assert {r[-2:] for r in rows} == {(shard, slot) for shard, n in shards.items() for slot in range(n)}
