import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.own_model import label_tokens
from quarry.plans import models


def with_texts(spark, tables, folder, texts):
    """A folder of the given tables in which ``doc_texts`` holds made-up texts."""
    for name in os.listdir(tables):
        if name != "doc_texts.parquet":
            os.symlink(f"{tables}/{name}", f"{folder}/{name}")
    rows = [(k, text, "made-up") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{folder}/doc_texts.parquet")
    return str(folder)


def test_tagger_quality_on_held_out_files(spark, data_dir):
    # At the smallest scale the held-out files hold the only SKU labels, so
    # the quality law is checked one scale up.
    out = {r.label: r for r in models.train_tagger(spark, f"{data_dir}/sf0.01").collect()}
    assert "micro" in out and out["micro"].f1 is not None and out["micro"].f1 >= 0.8


def test_embed_words_zero_for_unknown(spark, small):
    emb = models.embed_words(spark, small)
    row = emb.where(~F.col("known")).first()
    assert row is not None and set(row.vector) == {0.0} and len(row.vector) == 50
    assert emb.where("known").count() > 0


def test_token_grid_first_only_keeps_one_date(spark, small):
    grid = models.contract_token_grid(spark, small, first_only=True)
    per_doc = grid.where("date is not null").groupBy("doc_id").count()
    assert per_doc.count() > 0 and per_doc.where("count > 1").count() == 0
    assert grid.where("token is null and tag is not null").count() == 0
    assert grid.where("token is not null and tag is null").count() == 0


def test_entities_are_people_places_and_companies(spark, small):
    from quarry.plans.documents import _texts

    rows = models.recognize_entities(spark, small).collect()
    assert {r.label for r in rows} == {"ORG", "PER", "LOC"}
    texts = {r.doc_id: r.text for r in _texts(spark, small).collect()}
    assert all(texts[r.doc_id][r.begin : r.end + 1] == r.text for r in rows)


def test_files_are_split_within_each_layout(spark):
    names = [f"a/std_{i}" for i in range(6)] + ["b/tabbed_1", "b/tabbed_2"] + ["padded_x"]
    train, test = models.split_files(spark.createDataFrame([(n,) for n in names], "file_name string"), by_layout=True)
    assert sorted(row[0] for row in train.collect()) == ["a/std_0", "a/std_1", "a/std_2", "a/std_3", "b/tabbed_1", "padded_x"]
    assert sorted(row[0] for row in test.collect()) == ["a/std_4", "a/std_5", "b/tabbed_2"]


def test_token_grid_keeps_phrases_with_line_breaks(spark, small, tmp_path):
    phrase = next(r.phrase for r in spark.read.parquet(f"{small}/phrase_list.parquet").collect() if r.phrase and " " in r.phrase.strip())
    text = "Here " + phrase.strip().replace(" ", "\n") + " ends ."
    grid = models.contract_token_grid(spark, with_texts(spark, small, tmp_path, [text]))
    rows = sorted(grid.collect(), key=lambda r: r.pos)
    assert [r.token for r in rows] == text.split() and [r.pos for r in rows] == list(range(len(rows)))
    assert phrase.strip().replace(" ", "\n") in [r.phrase for r in rows]


def test_own_model_sees_whole_sentences_in_order(spark, tmp_path):
    """A made-up model that knows one word and says how long the sentence is and where each token stands."""
    (tmp_path / "one-word-model").write_text("beta")

    def load(path):
        known = open(path).read()
        return lambda tokens: [(f"{token == known} {len(tokens)}", float(i)) for i, token in enumerate(tokens)]

    rows = [(s, i, token) for s in range(40) for i, token in enumerate(["alpha", "beta", "gamma"][: s % 3 + 1])]
    tokens = spark.createDataFrame(rows, "s long, tok_idx int, token string").repartition(5)
    found = label_tokens(tokens, ["s"], str(tmp_path / "one-word-model"), load).collect()
    assert sorted(map(tuple, found)) == [(s, i, token, f"{token == 'beta'} {s % 3 + 1}", float(i)) for s, i, token in rows]
    assert label_tokens(tokens.limit(0), ["s"], str(tmp_path / "one-word-model"), load).count() == 0
