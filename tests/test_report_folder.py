"""A folder of loose reports: large files are read as several splits, and every file keeps its own header.

Reports, entities and amounts are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from erario.errors import IngestError
from erario.plans import ingest
from erario.sources import report_folder

HEADER = "Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor"
REORDERED = "Valor;Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Observação"


def report(year, header, rows, eol="\n") -> bytes:
    return "".join(line + eol for line in (f"Exercício: {year}", "a", "b", header, *rows)).encode("latin-1")


def write(folder: str, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)
    return folder


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([("10", "Saúde")], "cod_funcao string, nome_funcao string")


@pytest.fixture()
def folder(scratch) -> str:
    plain = [f'"Vila São;{i}";90417733;QX;100;Despesas Pagas;10 - Saúde;id;{i},50' for i in range(200)]
    return write(f"{scratch}/in", {
        "2025/grande [1] 50% + x.csv": report(2025, HEADER, plain, "\r\n"),
        "2024/b.zip/dados/r.csv": report(2024, REORDERED, ["7,25;Vila;90417733;QX;100;Despesas Pagas;10.301 - X;id;nota", ""]),
        "_2023/.oculto.csv": report(2023, HEADER, ["Vila;90417733;QX;100;Despesas Pagas;Outros;id;NA"] * 2),
        "leia-me.txt": b"x",
    })


def test_rows_follow_their_own_file(spark, folder, catalog, scratch):
    rows = ingest.consolidate_folder(spark, folder, catalog, f"{scratch}/out").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.arquivo, []).append(r)
    assert {f: len(found) for f, found in by_file.items()} == {
        "2025/grande [1] 50% + x.csv": 200, "2024/b.zip/dados/r.csv": 1, "_2023/.oculto.csv": 2}
    assert {r.ano_exercicio for r in by_file["2025/grande [1] 50% + x.csv"]} == {2025}
    assert sorted(r.instituicao for r in by_file["2025/grande [1] 50% + x.csv"])[0] == "Vila São;0"
    (moved,) = by_file["2024/b.zip/dados/r.csv"]
    assert (float(moved.valor), moved.cod_subfuncao, moved.nome_funcao) == (7.25, "10.301", "Saúde")
    assert {r.valor for r in by_file["_2023/.oculto.csv"]} == {None}


@pytest.mark.parametrize("split_bytes", [40, 300, 5000])
def test_splits_do_not_change_the_lines(spark, folder, split_bytes):
    whole = sorted(report_folder.folder_lines(spark, folder).collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        assert sorted(report_folder.folder_lines(spark, folder).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line_no for r in whole if r.member.startswith("2025")] == list(range(1, 205))


@pytest.mark.parametrize("data", [b"", b"sem ano\n", "Exercício: x\n".encode("latin-1")])
def test_a_report_without_a_year_is_named(spark, scratch, catalog, data):
    folder = write(f"{scratch}/in", {"ruim.csv": data})
    with pytest.raises(IngestError, match="ruim.csv"):
        ingest.consolidate_folder(spark, folder, catalog, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_no_reports_give_no_rows(spark, scratch, catalog):
    assert ingest.consolidate_folder(spark, write(f"{scratch}/in", {"a.txt": b"x"}), catalog, f"{scratch}/out").count() == 0
