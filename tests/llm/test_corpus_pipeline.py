import corpus_pipeline
from tests.llm.plain import ODD, frame, sha, story, words


def test_stages_take_effect_in_order(spark, tmp_path):
    clean = [" ".join(story(i, 80)) for i in range(60)]
    near = [t.rsplit(" ", 1)[0] for t in clean[:10]]
    texts = [*clean, *clean[:20], *near, *ODD, *["short text"] * 5]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        seen.append({texts[r["doc_id"]] for r in docs.collect()})
    assert all(len(words(t)) >= 50 for t in seen[0]) and set(clean) <= seen[0] and seen[1] == seen[0]
    assert len(seen[2]) == len(seen[1]) - 10
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and {r["decoded_sha256"] for r in rows} <= {sha(t) for t in seen[2]}


def test_positions_follow_the_stored_order(spark, tmp_path):
    # Later files are larger, and Spark reads the largest file first.
    texts = [" ".join(story(i, 1 + 5 * i)) for i in range(120)]
    path = str(tmp_path / "ordered")
    frame(spark, texts).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    rows = corpus_pipeline.encode(spark, spark.read.parquet(path), str(tmp_path)).collect()
    assert [r["doc_id"] for r in rows] != list(range(120))
    assert {r["doc_id"]: r["position"] for r in rows} == {i: i for i in range(120)}
