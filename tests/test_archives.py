"""Landing archives: expansion, the archive ingest job and its failure contract.

Archive contents, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime
import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from erario.errors import ContractError, IngestError
from erario.plans import ingest
from erario.sources import archives, folders, tables

HEADER = "Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor"


def zip_bytes(members: dict[str, bytes], folders=()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for folder in folders:
            zf.writestr(zipfile.ZipInfo(folder), b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def report(year: int, rows: list[str], eol: str = "\n") -> bytes:
    lines = [f"Exercício: {year}", "Escopo: teste", "Tabela: teste", HEADER, *rows]
    return (eol.join(lines) + eol).encode("latin-1")


def listing(spark, files: dict[str, bytes]):
    data = [(p, datetime.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(data, "path string, modificationTime timestamp, length bigint, content binary")


def test_expand_keeps_lines_folders_and_members_apart(spark):
    a = zip_bytes({"dados/r.csv": b"um\r\ndois\r\n\r\ntr\xeas", "leia.txt": b"x\n"}, folders=["dados/"])
    b = zip_bytes({"dados/r.csv": b"outro\n"})
    got = sorted(tuple(r) for r in archives.archive_expand(listing(spark, {"p/a b [1].zip": a, "p/b.zip": b})).collect())
    assert got == [
        ("p/a b [1].zip", "dados/r.csv", 1, "um"),
        ("p/a b [1].zip", "dados/r.csv", 2, "dois"),
        ("p/a b [1].zip", "dados/r.csv", 3, ""),
        ("p/a b [1].zip", "dados/r.csv", 4, "três"),
        ("p/a b [1].zip", "leia.txt", 1, "x"),
        ("p/b.zip", "dados/r.csv", 1, "outro"),
    ]


def test_expand_round_trips_the_bronze_lines(spark, odd):
    lines = pd.read_parquet(os.path.join(odd, "filing_lines.parquet")).sort_values(["archive", "member", "line_no"])
    files = {}
    for archive, group in lines.groupby("archive"):
        members = {m: ("\n".join(g.line) + "\n").encode("latin-1") for m, g in group.groupby("member")}
        files[archive] = zip_bytes(members)
    got = sorted(tuple(r) for r in archives.archive_expand(listing(spark, files)).collect())
    want = sorted((r.archive, r.member, r.line_no, r.line.removesuffix("\r")) for r in lines.itertuples())
    assert got == want


def test_unreadable_archive_fails_naming_it(spark):
    with pytest.raises(Exception, match="broken.zip"):
        archives.archive_expand(listing(spark, {"in/broken.zip": b"not a zip"})).collect()


def test_archive_scan_lists_only_zip_files(spark):
    files = listing(spark, {"r/2020/a.zip": zip_bytes({"a.csv": b""}), "r/nota.txt": b"x", "r/b.ZIP": b""})
    assert [r.path for r in archives.archive_scan(files).collect()] == ["r/2020/a.zip"]


def _catalog(spark):
    return spark.createDataFrame([("10", "Saúde")], "cod_funcao string, nome_funcao string")


def _landing(folder: str, files: dict[str, bytes]) -> str:
    for rel, data in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return folder


ROW = "Prefeitura Municipal de Vila Serena - QX;90417733;{uf};48.211;Despesas Pagas;{conta};id;7.310,25"


def test_ingest_two_archives_writes_partitioned_silver(spark, scratch):
    folder = _landing(
        os.path.join(scratch, "landing"),
        {
            "2025/a.zip": zip_bytes({"despesas.csv": report(2025, [ROW.format(uf="QX", conta="10 - Saúde"), ROW.format(uf="QX", conta="10.301 - Atenção Básica")])}),
            "2026/b b.zip": zip_bytes({"dados/despesas.csv": report(2026, [ROW.format(uf="QX", conta="10 - Saúde"), ROW.format(uf="QX", conta="Despesas Exceto Intraorçamentárias")], eol="\r\n")}),
        },
    )
    silver = os.path.join(scratch, "silver")
    result = ingest.ingest_folder(spark, folder, _catalog(spark), silver)
    assert (result.archives, result.reports, result.rows) == (2, 2, 4)
    assert sorted(d for d in os.listdir(silver) if d.startswith("ano_")) == ["ano_exercicio=2025", "ano_exercicio=2026"]
    rows = ingest.read_silver(spark, silver).orderBy("ano_exercicio", "conta").collect()
    assert [(r.ano_exercicio, r.conta, r.cod_funcao, r.nome_funcao, r.cod_subfuncao, float(r.valor)) for r in rows] == [
        (2025, "10 - Saúde", "10", "Saúde", None, 7310.25),
        (2025, "10.301 - Atenção Básica", "10", "Saúde", "10.301", 7310.25),
        (2026, "10 - Saúde", "10", "Saúde", None, 7310.25),
        (2026, "Despesas Exceto Intraorçamentárias", None, None, None, 7310.25),
    ]


def test_no_archives_writes_nothing(spark, scratch):
    silver = os.path.join(scratch, "silver")
    for folder in (os.path.join(scratch, "missing"), _landing(os.path.join(scratch, "empty"), {"x.txt": b"x"})):
        result = ingest.ingest_folder(spark, folder, _catalog(spark), silver)
        assert result.silver_path is None and not os.path.exists(silver)


@pytest.mark.parametrize(
    "files, column",
    [
        ({"a.zip": zip_bytes({"leia.txt": b"nota\n"})}, None),
        ({"a.zip": zip_bytes({"r.csv": report(2026, [ROW.format(uf="QXX", conta="10 - Saúde")])})}, "uf"),
    ],
)
def test_contract_failure_writes_nothing(spark, scratch, files, column):
    folder = _landing(os.path.join(scratch, "landing"), files)
    silver = os.path.join(scratch, "silver")
    with pytest.raises(ContractError) as err:
        ingest.ingest_folder(spark, folder, _catalog(spark), silver)
    if column:
        assert column in str(err.value)
    assert not os.path.exists(silver)


def test_sample_archives_ingest(spark, sf0001, scratch):
    silver = os.path.join(scratch, "silver")
    result = ingest.ingest_archives(tables.filing_archives(spark, sf0001), tables.function_catalog(spark, sf0001), silver)
    assert result.rows == ingest.read_silver(spark, silver).count() > 0
    lines = archives.archive_expand(tables.filing_archives(spark, sf0001).where(F.col("path").endswith(".zip")))
    assert result.reports == lines.where(F.col("member").endswith(".csv")).select("archive", "member").distinct().count()


@pytest.mark.parametrize(
    "files, message",
    [
        ({"in/broken.zip": b"not a zip"}, "broken.zip"),
        ({"in/a.zip": zip_bytes({"r.csv": b"sem ano\nx\ny\n" + HEADER.encode("latin-1") + b"\n"
                                          + ROW.format(uf="QX", conta="10 - Sa\u00fade").encode("latin-1") + b"\n"})}, "r.csv"),
    ],
)
def test_unreadable_inputs_raise_ingest_errors(spark, scratch, files, message):
    # Made-up broken inputs: a text file named .zip and a report without a year line.
    silver = os.path.join(scratch, "silver")
    with pytest.raises(IngestError, match=message):
        ingest.ingest_archives(listing(spark, files), _catalog(spark), silver)
    assert not os.path.exists(silver)


def test_empty_zip_in_landing_fails(spark, scratch):
    folder = _landing(os.path.join(scratch, "landing"), {"2026/vazio.zip": b"", "2026/a.zip": zip_bytes({"r.csv": report(2026, [])})})
    with pytest.raises(IngestError, match="vazio.zip"):
        ingest.ingest_folder(spark, folder, _catalog(spark), os.path.join(scratch, "silver"))


def test_metrics_survive_a_contract_failure(spark, scratch):
    # Made-up archive whose single row has a three-letter state code.
    files = listing(spark, {"a.zip": zip_bytes({"r.csv": report(2026, [ROW.format(uf="QXX", conta="10 - Saúde")])})})
    with pytest.raises(ContractError) as err:
        ingest.ingest_archives(files, _catalog(spark), os.path.join(scratch, "silver"))
    assert (err.value.result.archives, err.value.result.reports, err.value.result.rows) == (1, 1, 0)


def test_damaged_data_names_the_archive(spark, scratch):
    # A made-up archive whose compressed data are overwritten in the middle.
    data = bytearray(zip_deflated({"r.csv": report(2026, [ROW.format(uf="QX", conta=f"10 - {i}") for i in range(500)])}))
    data[200:260] = b"\xff" * 60
    with pytest.raises(IngestError, match="cannot read member r.csv of archive in/damaged.zip"):
        ingest.ingest_archives(listing(spark, {"in/damaged.zip": bytes(data)}), _catalog(spark), os.path.join(scratch, "silver"))


def zip_deflated(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, content in members.items():
            zf.writestr(name, content)
    return buf.getvalue()


@pytest.mark.parametrize("name", ["_a.zip", ".a.zip", "_lote/a b [1].zip"])
def test_archives_that_sources_skip_are_read(spark, scratch, name):
    row = ROW.format(uf="QX", conta="10 - Saúde")
    folder = _landing(os.path.join(scratch, "landing"), {name: zip_bytes({"r.csv": report(2026, [row])}), "b.zip": zip_bytes({})})
    result = ingest.ingest_folder(spark, folder, _catalog(spark), os.path.join(scratch, "silver"))
    assert (result.archives, result.reports, result.rows) == (2, 1, 1)


def test_members_of_one_archive_are_unpacked_apart(spark, scratch, monkeypatch):
    """Lines equal those of whole archives, whatever the piece size, and several tasks share the work."""
    long = report(2025, [ROW.format(uf="QX", conta=f"10 - {i}") for i in range(900)], eol="\r\n")
    members = {f"d{i}/r.csv": long[: len(long) - i] for i in range(12)} | {"vazio.txt": b"", "sem fim.txt": b"a\r\r\nb"}
    folder = _landing(os.path.join(scratch, "landing"), {"a.zip": zip_deflated(members)})
    files = folders.list_files(spark, folder, ".zip")
    whole = archives.archive_expand(listing(spark, {files.first()["path"]: zip_deflated(members)}))
    monkeypatch.setattr(archives, "PIECE_BYTES", 777)
    apart = archives.expand_files(files)
    assert sorted(apart.collect()) == sorted(whole.collect())
    assert apart.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("damage, message", [(b"\xff" * 40, "cannot read member r.csv"), (None, "checksum")])
def test_damaged_members_are_named(spark, scratch, damage, message):
    # Made-up damage: overwritten data, or a wrong checksum in the archive's directory.
    data = bytearray(zip_deflated({"r.csv": report(2026, [ROW.format(uf="QX", conta=f"10 - {i}") for i in range(500)])}))
    if damage:
        data[200 : 200 + len(damage)] = damage
    else:
        entry = data.index(b"PK\x01\x02")
        data[entry + 16] ^= 1
    folder = _landing(os.path.join(scratch, "landing"), {"a.zip": bytes(data)})
    silver = os.path.join(scratch, "silver")
    with pytest.raises(IngestError, match=message):
        ingest.ingest_folder(spark, folder, _catalog(spark), silver)
    assert not os.path.exists(silver)


def test_all_failures_stay_readable(spark, scratch):
    rows = [ROW.format(uf=f"Q{i}Z", conta=f"10 - Conta {i}") for i in range(30)]
    with pytest.raises(ContractError) as err:
        ingest.ingest_archives(listing(spark, {"a.zip": zip_bytes({"r.csv": report(2026, rows)})}), _catalog(spark), os.path.join(scratch, "silver"))
    assert err.value.failures.where("coluna = 'uf'").count() == 30


def test_archives_are_expanded_by_several_tasks(spark):
    files = listing(spark, {f"{i}.zip": zip_bytes({"r.csv": b"x\n"}) for i in range(40)}).coalesce(1)
    tasks = archives.archive_expand(files).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
