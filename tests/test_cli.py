"""The command line runs a named report and writes it."""

from __future__ import annotations

import os

from erario.__main__ import main


def test_writes_a_report(spark, sf0001, scratch):
    out = os.path.join(scratch, "bounds")
    main(["year_bounds", sf0001, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].ano_inicio <= rows[0].ano_fim
