"""Repeated keys are found and marked alike, however many there are and whatever is broadcast. Rows are made up."""

from __future__ import annotations

import pytest

from erario.operators import quality
from erario.schema import LEDGER_SCHEMA


@pytest.fixture()
def ledger(spark):
    def row(city, account, year=2020, amount="1.00"):
        return (f"Vila {city}", city, "QX", 100, "Despesas Pagas", account, "id", amount, year, "10", "Saúde", None, None)

    rows = [row(c, "10 - Saúde", 2020 + c % 3) for c in range(1, 30)] + [row(c, "10 - Saúde", 2020 + c % 3, "2.00") for c in (3, 4, 5)]
    rows += [row(7, None), row(7, None), row(8, None)]
    schema = ", ".join(f"{f.name} {'string' if f.name == 'valor' else f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("valor", df.valor.cast("decimal(18,2)"))


@pytest.mark.parametrize(("rows", "hashes"), [(100_000, 3_000_000), (0, 3_000_000), (0, 0)])
def test_every_copy_of_a_key_is_marked(ledger, monkeypatch, rows, hashes):
    monkeypatch.setattr(quality, "DEFAULT_BROADCAST_ROWS", rows)
    monkeypatch.setattr(quality, "BROADCAST_HASHES", hashes)
    found = quality.failing_checks(ledger).select("cod_ibge", "conta", "motivos").collect()
    assert len(found) == 35
    marked = sorted((r.cod_ibge, r.conta or "") for r in found if "unique" in r.motivos)
    assert marked == [(3, "10 - Saúde")] * 2 + [(4, "10 - Saúde")] * 2 + [(5, "10 - Saúde")] * 2 + [(7, "")] * 2


def test_more_than_a_few_repeated_keys_do_not_shuffle_the_ledger(ledger, monkeypatch):
    monkeypatch.setattr(quality, "DEFAULT_BROADCAST_ROWS", 0)
    plan = quality.failing_checks(ledger)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "LeftAnti" in plan


def test_keys_are_counted_by_hash_first(ledger):
    plan = quality.key_counts(ledger)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "xxhash64" in plan
