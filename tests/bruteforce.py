"""Plain-Python statements of the report-line rules, used as test references.

They read whole tables into memory and are meant for the small test tables only.
"""

from __future__ import annotations

import re
from collections import defaultdict

HEADERS = {
    "Instituição": "instituicao",
    "Cod.IBGE": "cod_ibge",
    "UF": "uf",
    "População": "populacao",
    "Coluna": "etapa_despesa",
    "Conta": "conta",
    "Identificador da Conta": "identificador_conta",
    "Valor": "valor",
}
WS = "[ \t\n\x0b\f\r]"
SUB = re.compile(rf"([0-9]{{2}}[.][0-9]{{3}}){WS}*-{WS}*(.*)", re.S)
FUN = re.compile(rf"([0-9]{{2}}){WS}*-{WS}*(.*)", re.S)


def split_fields(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def number(text, integer=False):
    if text is None:
        return None
    t = text.replace(".", "").replace(",", ".").strip()
    if integer:
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
        return None
    return round(float(t), 2)


def files(lines_pdf):
    """(archive, member) -> {line_no: line} for report members."""
    out = defaultdict(dict)
    for r in lines_pdf.itertuples(index=False):
        if r.member.endswith(".csv"):
            out[(r.archive, r.member)][r.line_no] = r.line
    return out


def year_of(first: str) -> int:
    text = first.split(":", 1)[1].strip(" \t\n\r\f\x0b")
    return int(text)


def report_rows(lines_pdf) -> dict:
    """(archive, member, line_no) -> dict of parsed columns (with ``fields`` and ``header``)."""
    received = {(r.archive, r.member): r.received_at for r in lines_pdf.itertuples(index=False)}
    out = {}
    for (archive, member), lines in files(lines_pdf).items():
        year = year_of(lines[1])
        header = split_fields(lines.get(4, "").removesuffix("\r"))
        for no, line in lines.items():
            if no <= 4:
                continue
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = split_fields(text)
            row = {}
            for h, c in HEADERS.items():
                row[c] = fields[header.index(h)] if h in header and header.index(h) < len(fields) else None
            row["cod_ibge"] = number(row["cod_ibge"], True)
            row["populacao"] = number(row["populacao"], True)
            row["valor"] = number(row["valor"])
            row["ano_exercicio"] = year
            row["received_at"] = received[(archive, member)]
            row["n_fields"], row["n_header"] = len(fields), len(header)
            out[(archive, member, no)] = row
    return out


def classify(conta, catalog: dict):
    if conta is None:
        return None, None, None, None
    m = SUB.fullmatch(conta)
    if m:
        return conta[:2], catalog.get(conta[:2]), m.group(1), m.group(2)
    m = FUN.fullmatch(conta)
    if m:
        return m.group(1), catalog.get(m.group(1)), None, None
    return None, None, None, None
