"""The corpus pipeline, stage by stage and whole, on made-up documents."""

import random

import pytest

import corpus_pipeline
from starmart.llm.storage import stored

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents, insults, copies, a leaked benchmark item, a made-up key and odd rows, with their side tables."""
    rng = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    texts = {i: text() for i in range(200)}
    for i in range(0, 60):
        texts[i] += " you horrible idiot" * 3
    item = text(20)
    texts[101] = texts[100]
    texts[102] = texts[100] + " end"
    texts[110] += f" {item} and more"
    texts[120] += " password = abcdef123456"  # made up
    texts[130], texts[131] = None, ""
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, "web", "en", len(t) if t is not None else None, t) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 1) for i in texts], "doc_id long, toxic int, quality int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'kept' AS secrets")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        kept[name] = {r.doc_id for r in docs.collect()}
    clean = {*range(60, 200)}
    assert kept["toxicity"] == clean
    assert kept["near duplicates"] == clean - {101, 102}
    assert kept["benchmark decontamination"] == kept["secret scans"] == clean - {101, 102, 110}
    rows = {r.doc_id: r for r in docs.collect()}
    assert {r.secrets for r in rows.values()} == {"kept"}
    assert rows[120].text.endswith(" [SECRET]") and rows[120].n_chars == len(rows[120].text)
    assert rows[130].text is None and rows[131].text == ""


def test_whole_run_packs_what_the_stages_keep(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed == {*range(60, 200)} - {101, 102, 110}
