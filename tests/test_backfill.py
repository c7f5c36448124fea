"""Daily loads caught up in one go or in parts."""

from __future__ import annotations

import os

import pytest

from postlens.operators.backfill import backfill, stored_runs
from postlens.operators.messages import typed_batch
from postlens.plans.published import LakeWarehouse
from postlens.plans.warehouse import MessageWarehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_in_parts_equals_the_whole_load(spark, data_root, scratch, folder):
    w = LakeWarehouse(spark, os.path.join(data_root, folder))
    batch = typed_batch(w.normalized, w.run_time)
    whole = sorted(map(tuple, backfill(w.raw, batch, f"{scratch}/whole").collect()))
    halfway = whole[len(whole) // 2][0]
    part = backfill(w.raw, batch, f"{scratch}/parts", until=halfway)
    assert sorted(map(tuple, part.collect())) == whole[:len(whole) // 2 + 1]
    for _ in range(2):  # the second time there is nothing left to load
        assert sorted(map(tuple, backfill(w.raw, batch, f"{scratch}/parts").collect())) == whole

    wanted = MessageWarehouse(spark, w.base_dir).raw.drop("loaded_at")
    for root in ("whole", "parts"):
        table = stored_runs(spark, f"{scratch}/{root}")[0].select(*wanted.columns)
        assert table.exceptAll(wanted).isEmpty() and wanted.exceptAll(table).isEmpty()
        assert table.count() == whole[-1][-1]
