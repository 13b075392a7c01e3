"""Vector search, sharding, mixing and the pipeline on small rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hotelpulse import workspace
from hotelpulse.llm import common, mixing, sharding, vector_search


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 8)).round(2)
    vectors[100:160] = vectors[7]  # many copies of one
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [1.0]), (904, [None] + [1.0] * 7), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.embedding_neighbours(df).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        scores = (vectors @ vectors[query]).round(9)
        true = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own["score"], vectors[own["vec_id"]] @ vectors[query])
        hits += len(set(true) & set(own["vec_id"]))
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * 600
    assert vector_search.embedding_neighbours(df.limit(0)).count() == 0
    assert vector_search.embedding_neighbours(df.where("vec_id in (0, 3)")).count() == 1


def test_queries_in_small_clusters_get_all_their_neighbours(spark, monkeypatch):
    draw = np.random.default_rng(25)

    def centre():
        z = draw.normal(size=32)
        return z / np.linalg.norm(z)

    vectors = np.concatenate([centre() + draw.normal(size=(n, 32)) * 0.01 for n in [900] * 7 + [8] * 24])
    ids = [i for i in range(8000) if i % 20][:6300] + [20 * i for i in range(192)]  # the small clusters ask
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "VISITORS", 50)
    monkeypatch.setattr(vector_search, "BLOCK", 300)
    counts = {r["count"] for r in vector_search.embedding_neighbours(df).groupBy("query_id").count().collect()}
    assert counts == {20}


def test_lookup_table_is_even_and_stable():
    shards = [f"s{i}" for i in range(20)]
    table = sharding.lookup_table(shards, 2003)
    counts = Counter(table)
    assert set(counts) == set(shards) and max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.lookup_table(shards[:-1], 2003)
    moved = sum(a != b for a, b in zip(table, fewer) if a != "s19")
    assert moved < 0.1 * 2003
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 2004)


def test_every_row_gets_a_shard(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit(1)).withColumn("shard", F.lit("x"))
    got = sharding.document_shards(docs).collect()
    assert len(got) == len(rows) and len({r.slot for r in got if r.doc_id == 1}) == 1
    assert sharding.document_shards(docs.limit(0)).count() == 0


def test_budgets_go_to_siblings_first(spark):
    # The small German source can supply 40 of its 50; its sibling takes the rest, English none.
    leaves = spark.createDataFrame([("d", "de", "small", 10), ("d", "de", "large", 1000), ("d", "en", "x", 1000)], "domain string, lang string, source string, tokens long")
    even = {level: F.lit(1.0) for level in mixing.LEVELS}
    got = {r.source: r.budget for r in mixing.leaf_budgets(leaves, 200 / 2010, even).collect()}
    assert got == pytest.approx({"small": 40, "large": 60, "x": 100})
    short = leaves.where("source != 'large'")  # German as a whole is short, so English gets more
    got = {r.source: r.budget for r in mixing.leaf_budgets(short, 200 / 1010, even).collect()}
    assert got == pytest.approx({"small": 40, "x": 160})


def test_mixture_meets_its_budgets(spark, sf001):
    rows = mixing.with_leaf(common.documents(spark, sf001))
    weights = {"domain": F.lit(1.0), "lang": F.lit(1.0), "source": F.col("tokens")}
    mixed = mixing.mix(rows, 0.5, weights).select("id", "tokens", "copies", "lang").toPandas()
    total = rows.agg(F.sum("tokens")).first()[0]
    used = (mixed["tokens"] * mixed["copies"]).sum()
    assert 0.3 * total < used <= 0.5 * total + 1 and mixed["copies"].between(1, 4).all()
    again = mixing.mix(rows.repartition(5), 0.5, weights).select("id", "copies").toPandas()
    assert dict(zip(again["id"], again["copies"])) == dict(zip(mixed["id"], mixed["copies"]))
    assert mixing.mix(rows.limit(0)).count() == 0


def test_pipeline_stages_keep_columns(spark, odd):
    docs = common.documents(spark, odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns
        docs = workspace.stored(out, "test")
    assert 0 < docs.count()
    assert corpus_pipeline.run(spark, odd).where("n_tokens > 0").count() > 0


def test_a_much_copied_document_is_kept_once(spark):
    line = lambda seed: " ".join(np.random.default_rng(seed).choice(["room", "sea", "quiet", "old", "tower", "bread", "lamp", "river", "stone", "green"], 14))
    rows = [(i, "\n".join(line(100 * i + j) for j in range(8)), "en", "a", 0) for i in range(60)]
    copied = "\n".join(line(90_000 + j) for j in range(8))
    rows += [(1000 + i, copied if i % 2 else copied.replace("tower", f"tower{i}", 1), "en", "a", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.drop_boilerplate_lines, corpus_pipeline.drop_near_copies):
        docs = workspace.stored(stage(spark, docs, ""), "test")
    kept = [r.text for r in docs.where("doc_id >= 1000").collect()]
    assert len(kept) == 1 and kept[0].count("\n") == 7 and docs.count() == 61
