"""Interest tags as maps: values, statistics and vocabularies of thousands of tags."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import features, models


def test_maps_hold_counts_in_any_order_of_the_vocabulary(spark):
    df = spark.createDataFrame([(1, "b, A,a"), (2, None), (3, " ,"), (4, "b")], "id int, tags string").withColumn("t_tags", features.tag_map("tags"))
    found = df.select("id", features.counts_in_order("t_tags", ["b", "none", "a"]).alias("v"))
    assert {r.id: r.v for r in found.collect()} == {1: [1, 0, 2], 2: [0, 0, 0], 3: [0, 0, 0], 4: [1, 0, 0]}
    stats = features.tag_statistics(df, "t_tags", ["a", "b", "none"])
    assert stats == {"a": (0.5, pytest.approx(statistics.pstdev([2, 0, 0, 0]))), "b": (0.5, 0.5), "none": (0, 0)}
    assert features.tag_statistics(df.where("id = 4"), "t_tags", ["b"]) == {"b": (1, 0)}
    assert features.tag_statistics(df.where("id = 9"), "t_tags", ["b"]) == {"b": (None, None)}


def test_models_take_five_thousand_tags(spark):
    rows = spark.range(5000).select(
        F.col("id").alias("event_id"), (F.col("id") % 2).alias("click"), (F.col("id") % 7).alias("x"),
        F.concat_ws(",", F.concat(F.lit("tag"), F.col("id")), F.when(F.col("id") % 2 == 1, F.lit("bought"))).alias("tags"))
    names = features.fit_tag_vocabulary(rows, "tags")
    assert len(names) == 5001
    rows = rows.withColumn("u_tags", features.tag_map("tags")).where("event_id < 300")
    listed = ["x", *[f"u_{t}" for t in names], "flag"]
    rows = rows.withColumn("flag", F.lit(1))
    prep, model = models.fit_model(models.ModelSpec("logistic", "logistic", {"C": 1.0, "max_iter": 5}), rows, listed, ["flag"])
    assert listed[int(model.coefficients.toArray().argmax())] == "u_bought"
    first = prep.vectors(rows, scale=True).where("event_id = 1").first()["_x"]
    bought = listed.index("u_bought")
    assert first[bought] == pytest.approx(1) and first[listed.index("u_tag1")] == pytest.approx((1 - 1 / 300) / math.sqrt(299 / 300 ** 2))
    assert first[listed.index("u_tag4999")] == 0 and first[len(listed) - 1] == 1


def test_components_of_tags_equal_those_of_columns(spark):
    texts = [(i, ",".join(t for j, t in enumerate(["a", "a", "b", "c"]) if (i * 7 + j * 3) % 5 < 2) or None) for i in range(60)]
    df = spark.createDataFrame(texts, "id int, tags string")
    wide = df.select("*", *features.multi_hot("tags", ["a", "b", "c"], ""))
    by_column, by_text = features.CentredPCA.fit(wide, ["a", "b", "c"]), features.TagPCA.fit(df, "tags", ["a", "b", "c"])
    assert by_text.loadings() == [pytest.approx(row) for row in by_column.loadings()]
    found = wide.select(*by_column.projection(["x", "y"]), *by_text.projection_of("tags", ["z", "w"])).collect()
    assert all((r.x, r.y) == pytest.approx((r.z, r.w)) for r in found)


def test_components_of_many_tags(spark):
    df = spark.range(600).select(F.concat_ws(",", F.concat(F.lit("tag"), "id"), F.when(F.col("id") % 2 == 1, F.lit("common"))).alias("tags"))
    pca = features.TagPCA.fit(df, "tags", features.fit_tag_vocabulary(df, "tags"), 1)
    assert pca.cols[int(abs(pca.components[:, 0]).argmax())] == "common"


def test_projection_reads_only_the_tags_of_a_text(spark):
    # made-up interests; the components and means are chosen by hand
    pca = features.TagPCA(["a", "b", "c"], [0.5, 0.25, 0.0], np.array([[1.0, 0.0], [2.0, 1.0], [0.0, 3.0]]), [0.6, 0.4])
    rows = spark.createDataFrame([(0, "a, B,a"), (1, None), (2, "unknown,c"), (3, "")], "id int, interests string")
    columns = pca.quick_projection_of("interests", ["p", "q"])
    found = {r.id: (r.p, r.q) for r in rows.select("id", *columns).collect()}
    assert found == {r.id: (r.p, r.q) for r in rows.select("id", *pca.projection_of("interests", ["p", "q"])).collect()}
    assert found == {0: (3.0, 0.75), 1: (-1.0, -0.25), 2: (-1.0, 2.75), 3: (-1.0, -0.25)}
    # A work list as long as the vocabulary for each row is what made large event tables slow.
    assert "zip_with" not in str(columns[0])
