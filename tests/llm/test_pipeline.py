"""The corpus pipeline stage by stage on a small folder of tables."""

import pytest

import corpus_pipeline
from spokewise.llm.decontaminate import split_words
from spokewise.llm.suffix_array import cut_repeated_text
from spokewise.llm.text import table
from tests.conftest import data_dir

DOCS = "doc_id long, text string, row string, kept int, n_chars long"


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = table(spark, folder, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        found = spark.read.parquet(str(tmp_path / name))
        assert found.columns == docs.columns
        docs = found
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    assert docs.where("n_chars != length(text)").count() == 0
    items = [split_words(r["text"].encode()) for r in table(spark, folder, "benchmark").collect()]
    windows = {tuple(w[i : i + 10]) for w in items for i in range(len(w) - 9)}
    for row in docs.collect():
        words = split_words(row["text"].encode())
        assert not windows & {tuple(words[i : i + 10]) for i in range(len(words) - 9)}
    packed = corpus_pipeline.pack_into_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_cut_text_keeps_characters_whole(spark):
    shared = "".join(chr(0x100 + i) for i in range(80))
    rows = [(1, shared + "a", "r", 1, 0), (2, "ü" + shared + "b", "s", 2, 0), (3, None, None, None, None)]
    found = cut_repeated_text(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [shared + "a", "üb", ""]
    assert [r["row"] for r in found] == ["r", "s", None] and found[1]["kept"] == 2


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_tables(spark, stage):
    """Nulls, repeated rows, a clashing column and no rows at all."""
    folder = data_dir("sf0.001")
    rows = [(1, "a b", "r", 1, 3), (1, "a b", "r", 1, 3), (None, None, None, None, None), (2, "", "x", 0, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    assert stage(spark, docs, folder).count() <= 4
    assert stage(spark, docs.limit(0), folder).count() == 0
