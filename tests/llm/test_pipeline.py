"""The corpus pipeline over a small corpus. All texts and secrets are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the house of which they thought was there with that and from this those would about",
         "fr": "le chat est dans une maison avec les enfants qui nous vous alors toujours pour sans"}


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = np.random.default_rng(8)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang].split(), n))
    rows = [(i, text(lang, 60), lang, f"s{i % 3}") for i, lang in enumerate(["en", "fr"] * 60)]
    leaked = " ".join(f"item{i}" for i in range(30))
    copied = text("en", 80)
    rows += [(200, copied, "en", "s0"), (201, copied, "en", "s1"), (202, copied + " more", "en", "s1"),
             (203, f"{text('en', 20)} {leaked}", "en", "s0"), (204, f"{text('en', 40)} password: hunter2 end", "en", "s0"),
             (205, None, "en", "s0"), (206, "123 !?", None, None), (207, "", "fr", "s1")]
    documents = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, left = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir), "stage")
        assert docs.columns == documents.columns, name
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = {r[0] for r in rows}
    assert everything - left[0] >= {205, 206, 207} and len(left[0]) >= 120
    assert left[0] - left[1] == {201, 202}
    assert left[1] - left[2] == {203} and left[2] == left[3]
    masked = docs.where("doc_id = 204").first()
    assert masked["text"].endswith("password: <secret> end") and masked["n_chars"] == len(masked["text"])
    mix = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in mix.select("doc_id").collect()} <= left[3]
    assert mix.groupBy("doc_id").agg(F.max("copy").alias("n")).where("n > 3").isEmpty()
