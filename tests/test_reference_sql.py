"""Every report with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from erario.plans import file_reports, ledger_reports
from erario.plans.reference_sql import reference_sql
from tests.compare import diff, duck
from tests.conftest import data_dir

NAMES = sorted(reference_sql())
# Writing jobs are checked at the smallest scale only, to keep the suite quick.
FOLDERS = ["sf0.001", "odd"]


def report(name):
    return getattr(ledger_reports, name, None) or getattr(file_reports, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    df = report(name)(spark, root)
    con = duck(root)
    expected = con.execute(reference_sql()[name]).fetchall()
    ref_columns = [d[0] for d in con.description]
    assert df.columns == ref_columns
    problems = diff(df.collect(), expected, df.columns, rel=1e-6, abs_=1e-6)
    assert not problems, "\n".join(problems)
