"""Every report with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

PAIRS = [
    ("shoppulse.plans.devices", "shoppulse.plans.devices_sql"),
    ("shoppulse.plans.orders", "shoppulse.plans.orders_sql"),
    ("shoppulse.plans.reports", "shoppulse.plans.reports_sql"),
    ("shoppulse.plans.change_log", "shoppulse.plans.change_log_sql"),
    ("shoppulse.plans.sales", "shoppulse.plans.sales_sql"),
    ("shoppulse.plans.jobs", "shoppulse.plans.jobs_sql"),
    ("shoppulse.plans.compaction", "shoppulse.plans.compaction_sql"),
    ("shoppulse.plans.quality", "shoppulse.plans.quality_sql"),
]


def _cases():
    for plan_name, sql_name in PAIRS:
        try:
            plans = importlib.import_module(plan_name)
            sqls = importlib.import_module(sql_name)
        except ImportError:
            continue
        for const in sorted(vars(sqls)):
            func = getattr(plans, const.lower(), None)
            if const.isupper() and callable(func):
                yield pytest.param(func, getattr(sqls, const), id=const.lower())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", list(_cases()))
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    df = query(spark, data_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir), sql, df))
