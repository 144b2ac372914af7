"""The pipeline's stages over made-up documents, each judged by what it keeps."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string"


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web", len(t or ""), "extra") for k, t in texts], SCHEMA)


def made_up_documents():
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijkl", k=rng.randint(3, 8))) for _ in range(3000)]
    return [(k, "\n".join(" ".join(rng.choices(words, k=15)) for _ in range(6))) for k in range(60)]


def test_stages_keep_columns_clean_documents_and_repeated_rows(spark, tmp_path):
    documents = made_up_documents()
    item = "what is the name of the river that runs past this made up town"
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*documents, documents[7], (100, documents[3][1]), (101, documents[4][1].replace("a", "e", 3)), (102, f"{documents[5][1][:200]}\nown words stand here and {item}"), (103, None)]
    docs = frame(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        kept = [r.doc_id for r in docs.collect()]
        assert set(range(60)) <= set(kept) and kept.count(7) == 2 and 103 not in kept, name
    assert sorted(set(kept) - set(range(60))) in ([], [102])
    assert not docs.where(F.col("text").contains("river that runs")).count()
    packed = STAGES["packing"](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)
