import random

import corpus_pipeline as pipeline
from salesmart.llm import packing
from salesmart.llm.common import stored


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    # Texts made up for this test.
    clean = [f"line {i} of a quiet text about number {i * 7919}\nand {i * 31} more words on {i}" for i in range(30)]
    rows = [(i, t, "en", f"s{i % 3}" if i else None, len(t)) for i, t in enumerate(clean)]
    rows += [(50, clean[4], "en", "s1", 0), (51, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = docs
    for _, stage in pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns
    assert {r.doc_id for r in found.collect()} == {*range(30), 51}
    assert {r.text for r in found.collect()} == {*clean, ""}
    packed = pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(30), 51}


def test_mix_of_sources_reaches_the_sequences(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)), "en", "big" if i % 5 else "small", 119) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = stored(pipeline.mix_sources(spark, docs, ""), "mixed", str(tmp_path))
    packed = packing.pack_in_order(mixed, pipeline.tokenizer_file(), room=256, span=100)
    order = [r.doc_id for r in packed.groupBy("doc_id").agg({"sequence_id": "min"}).orderBy("min(sequence_id)").collect()]
    # The small source has a weight of 1 to 2 until it runs out, after about 600 documents.
    for n in range(100, 501, 100):
        assert abs(sum(i % 5 == 0 for i in order[:n]) - n / 3) <= 16
