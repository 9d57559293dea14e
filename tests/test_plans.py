"""Every job equals its DuckDB statement at sf0.01 (and on the odd tables for a few), and key
plans keep the shape they are designed for."""

import importlib
import re

import pytest

from tests.oracle import assert_same

MODULES = ["history", "purchases", "leads", "reports", "subscribers", "applicants", "profiles"]


def jobs_with_sql():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"leadline.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if hasattr(mod, fn):
                    out.append((m, fn))
    return sorted(out)


@pytest.mark.parametrize("module,name", jobs_with_sql())
def test_job_equals_statement(spark, sf001, module, name):
    mod = importlib.import_module(f"leadline.plans.{module}")
    assert_same(getattr(mod, name)(spark, sf001), sf001, getattr(mod, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("module,name", [("history", "dialer_block_list"), ("profiles", "call_to_purchase_attribution")])
def test_job_equals_statement_on_odd_rows(spark, odd, module, name):
    mod = importlib.import_module(f"leadline.plans.{module}")
    assert_same(getattr(mod, name)(spark, odd), odd, getattr(mod, f"{name.upper()}_SQL"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_block_list_limits_rows_per_phone_before_the_shuffle(spark, sf001):
    from leadline.plans import history
    p = history.dialer_block_list(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in p


def test_scans_prune_columns_and_push_filters(spark, sf001):
    from leadline.plans import history
    p = plan(history.dialer_block_list(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*start_agent_date", p)
    scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "tablename" not in scan and "loaded_at" not in scan


def test_core_jobs_stay_in_the_jvm(spark, sf001):
    from leadline.plans import leads, purchases
    for df in (leads.clean_leads(spark, sf001), purchases.recent_purchases(spark, sf001)):
        p = plan(df)
        assert "PythonEval" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize("module,name", [("profiles", "call_to_purchase_attribution"), ("leads", "clean_leads"),
                                         ("leads", "flag_leads"), ("purchases", "purchase_integrity_check"),
                                         ("profiles", "contact_history_360"), ("analytics", "identity_resolution"),
                                         ("leads", "suppression_funnel_counts"), ("reports", "dialer_outcome_share")])
def test_no_pairwise_joins(spark, sf001, module, name):
    mod = importlib.import_module(f"leadline.plans.{module}")
    p = plan(getattr(mod, name)(spark, sf001))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p
