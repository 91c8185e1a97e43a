import os

import numpy as np
import pyarrow as pa
import pytest

from oddslake.llm import language_model, parcels
from oddslake.llm.tables import RunTables
from tests.llm.plain import frame, story


@pytest.mark.parametrize("keys", [[], [5], [3, 1, 2, 1, 3], [1 << 63, (1 << 63) + 1, 1 << 63, 7]])
def test_order_is_that_of_argsort(keys):
    keys = np.array(keys, np.uint64)
    assert parcels.order_of(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_parcels_return_what_was_packed():
    keys = np.sort(np.random.default_rng(3).integers(0, 2**64, 5000, dtype=np.uint64))
    value = np.linspace(-9, 9, 5000)
    bucket, size, *columns = parcels.parcels(parcels.buckets_of(keys, 7), [keys, value], [6, 8])
    assert bucket.to_pylist() == list(range(7))
    rows = pa.table([size, *columns], ["size", "key", "value"])
    low, same = parcels.opened(rows, ["key", "value"], [np.uint64, np.float64], [6, 8])
    assert (low == keys & np.uint64((1 << 48) - 1)).all() and (same == value).all()


def test_only_scores_stay_on_disk(spark, monkeypatch):
    made = []
    monkeypatch.setattr(language_model, "RunTables", lambda session: made.append(RunTables(session)) or made[-1])
    docs = frame(spark, [" ".join(story(i % 9, 40)) for i in range(40)])
    scores = language_model.score_texts(docs)
    paths = {f.removeprefix("file:").removeprefix("//").rpartition("/")[0] for f in scores.inputFiles()}
    folder = made[0].folder.removeprefix("file:").removeprefix("//")
    assert scores.count() == 40 and {f"{folder}/{name}" for name in os.listdir(folder)} >= paths
    assert all(name.startswith("scores-") for name in os.listdir(folder))


def test_finished_steps_leave_no_tables(spark):
    tables = RunTables(spark)
    tables.save(spark.range(3), "first")
    second = tables.save(spark.range(4), "second")
    tables.drop("first", "unknown")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{tables.folder}/first")
    assert second.count() == 4
