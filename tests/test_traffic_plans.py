"""How the work of traffic analytics is dealt out to tasks."""

import share_fixture

from netfold.operators.analytics import traffic_outlier_scores
from netfold.operators.flows import environment_flows
from netfold.sources.logs import ShareLogs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_leave_addresses_of_an_environment_apart(spark):
    plan = _plan(traffic_outlier_scores(ShareLogs(share_fixture.build(spark))))
    assert "BroadcastHashJoin" in plan and "hashpartitioning(environment" not in plan


def test_flows_are_dealt_out_before_they_are_counted(spark):
    plan = _plan(environment_flows(ShareLogs(share_fixture.build(spark), carry=("modified_at",))))
    assert "REPARTITION_BY_NUM" in plan
