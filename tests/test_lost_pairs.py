"""Pairs that only deleted files held."""

import share_fixture

from netfold.operators import analytics
from netfold.plans import combine as cb
from netfold.sources.logs import ShareLogs


def test_lost_pairs_come_from_one_reading(spark, monkeypatch):
    readings = []

    def logs(*args, **kwargs):
        readings.append(args)
        return ShareLogs(*args, **kwargs)

    for module in (cb, analytics):
        monkeypatch.setattr(module, "ShareLogs", logs)
    lost = cb.pairs_lost_by_removal(share_fixture.build(spark)).collect()
    assert [tuple(r) for r in lost] == [("1.0.0.0", "Asia Prod", share_fixture.REMOVED[9], 1)]
    assert len(readings) == 1
