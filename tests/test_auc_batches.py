import numpy as np
import pandas as pd

from adlens.operators import models


def test_auc_is_exact_when_a_slice_spans_several_arrow_batches(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"score": rng.permutation(2000) / 2000.0})
    rows["y"] = (rng.random(2000) < 0.2 + 0.6 * rows["score"]).astype(int)
    ranks = rows["score"].rank()
    positives, negatives = rows["y"].sum(), (1 - rows["y"]).sum()
    expected = (ranks[rows["y"] == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = models.roc_auc(spark.createDataFrame(rows), "y", "score", slices=3)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert abs(found - expected) < 1e-12
