import os

import corpus_pipeline
from clicktrail.session import checkpoint_dir


def test_stages_take_effect_in_turn(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs, sizes = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, medium_dir).toPandas())
        sizes.append(docs.count())
        if name != "mixing":
            assert docs.columns == documents.columns
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] > sizes[4] > 0.7 * sizes[0]
    assert sizes[5] > sizes[4]

    def tables():
        folder = f"{checkpoint_dir(spark).removeprefix('file:')}/clicktrail"
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    before = tables()
    assert corpus_pipeline.run(spark, medium_dir).count() == sizes[5]
    assert [name.rpartition("-")[0] for name in tables() - before] == ["prepared-corpus"]
