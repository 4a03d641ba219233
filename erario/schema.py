"""Data contract of the spending ledger and the fixed vocabulary of the filings.

Column names are Portuguese because they are the contract of the published
data; everything else in the package is named in English.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Ledger key: one amount per fiscal year, entity, account and stage.
KEY = ("ano_exercicio", "cod_ibge", "conta", "etapa_despesa")

MONEY = T.DecimalType(18, 2)

# Silver ledger, in physical order: the eight report columns, the fiscal year
# from the report preamble, then the four columns derived from the account.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("instituicao", T.StringType()),
        T.StructField("cod_ibge", T.LongType()),
        T.StructField("uf", T.StringType()),
        T.StructField("populacao", T.LongType()),
        T.StructField("etapa_despesa", T.StringType()),
        T.StructField("conta", T.StringType()),
        T.StructField("identificador_conta", T.StringType()),
        T.StructField("valor", MONEY),
        T.StructField("ano_exercicio", T.IntegerType()),
        T.StructField("cod_funcao", T.StringType()),
        T.StructField("nome_funcao", T.StringType()),
        T.StructField("cod_subfuncao", T.StringType()),
        T.StructField("nome_subfuncao", T.StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
GOLD_COLUMNS = LEDGER_COLUMNS + ["valor_nominal", "valor_real"]

# Spending stages as they are filed, each with the column it becomes in the
# wide (one column per stage) tables: committed, verified, paid, carried over
# before verification, carried over after verification.
STAGES = (
    ("Despesas Empenhadas", "valor_empenhado"),
    ("Despesas Liquidadas", "valor_liquidado"),
    ("Despesas Pagas", "valor_pago"),
    ("Inscrição de Restos a Pagar Não Processados", "valor_restos_a_pagar_nao_processados"),
    ("Inscrição de Restos a Pagar Processados", "valor_restos_a_pagar_processados"),
)
STAGE_NAMES = tuple(name for name, _ in STAGES)
COMMITTED, VERIFIED, PAID, CARRY_UNVERIFIED, CARRY_VERIFIED = STAGE_NAMES

# Header of a report file mapped to the ledger column it fills.
REPORT_HEADERS = {
    "Instituição": "instituicao",
    "Cod.IBGE": "cod_ibge",
    "UF": "uf",
    "População": "populacao",
    "Coluna": "etapa_despesa",
    "Conta": "conta",
    "Identificador da Conta": "identificador_conta",
    "Valor": "valor",
}
REPORT_COLUMNS = list(REPORT_HEADERS.values())

# Account patterns: a function is "NN - name", a subfunction "NN.NNN - name".
# They match the whole text, line breaks in the name included.
FUNCTION_PATTERN = r"(?s)^([0-9]{2})\s*-\s*(.*)\z"
SUBFUNCTION_PATTERN = r"(?s)^([0-9]{2}[.][0-9]{3})\s*-\s*(.*)\z"
# City name inside a filer name such as "Prefeitura Municipal de Recife - PE".
MUNICIPALITY_PATTERN = r"Prefeitura Municipal (?:de|do|da) (.*) - [A-Z]{2}"

# Functions that the descriptive reports focus on: health, education, culture.
FOCUS_FUNCTIONS = ("Saúde", "Educação", "Cultura")
HEALTH = "Saúde"
# Label of the peer series in the focus-city comparison.
PEERS_LABEL = "Média das Demais Capitais"
# Number of states that must file for a year to count as complete.
EXPECTED_STATES = 26
# Entity code of the default focus city in the peer comparison.
FOCUS_ENTITY = 90000000

# Valid fiscal years in the data contract.
YEAR_RANGE = (1990, 2080)

# Columns whose frequencies the category report accepts.
CATEGORY_COLUMNS = ("etapa_despesa", "nome_funcao", "nome_subfuncao")

FILING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FILING_ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PRICE_INDEX_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("NC", "NN", "MC", "MN", "V", "D1C", "D1N", "D2C", "D2N", "D3C", "D3N")]
)

FUNCTION_CATALOG_SCHEMA = T.StructType(
    [T.StructField("cod_funcao", T.StringType()), T.StructField("nome_funcao", T.StringType())]
)

TABLE_SCHEMAS = {
    "ledger_entries": LEDGER_SCHEMA,
    "filing_lines": FILING_LINES_SCHEMA,
    "filing_archives": FILING_ARCHIVES_SCHEMA,
    "state_archives": FILING_ARCHIVES_SCHEMA,
    "price_index_months": PRICE_INDEX_SCHEMA,
    "function_catalog": FUNCTION_CATALOG_SCHEMA,
}
