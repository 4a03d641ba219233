"""Reference SQL (DuckDB dialect) stating what each report returns.

Each statement runs over the tables registered as views under their names
(``ledger_entries``, ``price_index_months``, ``function_catalog``,
``filing_lines``, ``filing_archives``) and is written straight from the
report's definition, independently of the Spark operators, so the tests can
compare the two. Shared building blocks are prefixed as CTEs.
"""

from __future__ import annotations

# Years in which all 26 states filed.
COMPLETE_YEARS_CTE = """
complete_years AS (
  SELECT ano_exercicio FROM ledger_entries GROUP BY ano_exercicio HAVING count(DISTINCT uf) = 26
)"""

# December index between the ledger's year bounds, and the factor to the last year.
DEFLATOR_CTE = """
bounds AS (SELECT min(ano_exercicio) AS lo, max(ano_exercicio) AS hi FROM ledger_entries),
december AS (
  SELECT TRY_CAST(right(D2N, 4) AS INTEGER) AS ano, TRY_CAST(V AS DOUBLE) AS numero_indice
  FROM price_index_months WHERE lower(D2N) LIKE '%dezembro%'
),
kept AS (SELECT d.* FROM december d, bounds b WHERE d.ano BETWEEN b.lo AND b.hi),
deflator AS (
  SELECT ano, numero_indice,
         (SELECT k.numero_indice FROM kept k, bounds b WHERE k.ano = b.hi) / numero_indice AS deflacao
  FROM kept
)"""

# Ledger rows with valor_nominal and valor_real.
GOLD_CTE = (
    DEFLATOR_CTE
    + """,
gold AS (
  SELECT l.*, l.valor AS valor_nominal,
         CAST(round(CAST(l.valor AS DOUBLE) * d.deflacao, 2) AS DECIMAL(18,2)) AS valor_real
  FROM ledger_entries l LEFT JOIN deflator d ON l.ano_exercicio = d.ano
)"""
)

# Gold rows of the complete years, and the wide stage table of health, education and culture.
PIVOT_CTE = (
    GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """,
cgold AS (SELECT * FROM gold WHERE ano_exercicio IN (SELECT ano_exercicio FROM complete_years)),
wide_focus AS (
  SELECT instituicao, uf, ano_exercicio, cod_funcao, nome_funcao, cod_subfuncao, nome_subfuncao, populacao,
    CAST(sum(CASE WHEN etapa_despesa = 'Despesas Empenhadas' THEN valor_real END) AS DECIMAL(28,2)) AS valor_empenhado,
    CAST(sum(CASE WHEN etapa_despesa = 'Despesas Liquidadas' THEN valor_real END) AS DECIMAL(28,2)) AS valor_liquidado,
    CAST(sum(CASE WHEN etapa_despesa = 'Despesas Pagas' THEN valor_real END) AS DECIMAL(28,2)) AS valor_pago,
    CAST(sum(CASE WHEN etapa_despesa = 'Inscrição de Restos a Pagar Não Processados' THEN valor_real END)
         AS DECIMAL(28,2)) AS valor_restos_a_pagar_nao_processados,
    CAST(sum(CASE WHEN etapa_despesa = 'Inscrição de Restos a Pagar Processados' THEN valor_real END)
         AS DECIMAL(28,2)) AS valor_restos_a_pagar_processados
  FROM cgold WHERE nome_funcao IN ('Saúde', 'Educação', 'Cultura')
  GROUP BY ALL
)"""
)

MUNICIPIO = "regexp_extract(instituicao, 'Prefeitura Municipal (?:de|do|da) (.*) - [A-Z]{2}', 1)"

COMPLETENESS_SQL = """
SELECT ano_exercicio, count(DISTINCT uf) AS qtd_capitais FROM ledger_entries GROUP BY ano_exercicio
"""

COMPLETE_YEARS_SQL = "WITH" + COMPLETE_YEARS_CTE + " SELECT ano_exercicio FROM complete_years"

ALWAYS_REPORTING_SQL = f"""
SELECT {MUNICIPIO} AS municipio, uf FROM ledger_entries
GROUP BY ALL
HAVING count(DISTINCT ano_exercicio) = (SELECT count(DISTINCT ano_exercicio) FROM ledger_entries)
"""

MISSING_FILERS_SQL = """
WITH y AS (SELECT max(ano_exercicio) AS hi FROM ledger_entries)
SELECT cod_ibge, max(uf) AS uf FROM ledger_entries, y
WHERE ano_exercicio = y.hi - 1
  AND cod_ibge NOT IN (SELECT cod_ibge FROM ledger_entries, y WHERE ano_exercicio = y.hi)
GROUP BY cod_ibge
"""

FILING_HISTORY_SQL = """
WITH e AS (
  SELECT cod_ibge, max(uf) AS uf, count(DISTINCT ano_exercicio) AS anos,
         min(ano_exercicio) AS primeiro_ano, max(ano_exercicio) AS ultimo_ano,
         list(DISTINCT ano_exercicio) AS filed
  FROM ledger_entries GROUP BY cod_ibge
)
SELECT cod_ibge, uf, anos, primeiro_ano, ultimo_ano,
       CAST(list_sort(list_filter(range(primeiro_ano, ultimo_ano + 1), lambda y: NOT list_contains(filed, y)))
            AS INTEGER[]) AS lacunas
FROM e
"""

ENTITIES_PER_STATE_YEAR_SQL = """
SELECT uf, ano_exercicio, count(DISTINCT cod_ibge) AS entidades, count(*) AS linhas
FROM ledger_entries GROUP BY uf, ano_exercicio
"""

MUNICIPALITY_NAMES_SQL = f"""
SELECT DISTINCT instituicao, {MUNICIPIO} AS municipio FROM ledger_entries
"""

NAMESAKE_ENTITIES_SQL = f"""
SELECT {MUNICIPIO} AS municipio, count(DISTINCT cod_ibge) AS entidades, count(DISTINCT uf) AS ufs
FROM ledger_entries WHERE instituicao IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT cod_ibge) > 1
"""

YEAR_BOUNDS_SQL = """
SELECT min(ano_exercicio) AS ano_inicio, max(ano_exercicio) AS ano_fim FROM ledger_entries
"""

DEFLATOR_SQL = "WITH" + DEFLATOR_CTE + " SELECT ano, numero_indice, deflacao FROM deflator"

ACCOUNT_CLASSIFICATION_SQL = """
WITH a AS (SELECT DISTINCT conta FROM ledger_entries),
c AS (
  SELECT conta,
    CASE WHEN regexp_full_match(conta, '([0-9]{2}[.][0-9]{3})\\s*-\\s*(.*)') THEN substr(conta, 1, 2)
         WHEN regexp_full_match(conta, '([0-9]{2})\\s*-\\s*(.*)')
           THEN regexp_extract(conta, '^([0-9]{2})\\s*-\\s*(.*)$', 1) END AS cod_funcao,
    CASE WHEN regexp_full_match(conta, '([0-9]{2}[.][0-9]{3})\\s*-\\s*(.*)')
           THEN regexp_extract(conta, '^([0-9]{2}[.][0-9]{3})\\s*-\\s*(.*)$', 1) END AS cod_subfuncao,
    CASE WHEN regexp_full_match(conta, '([0-9]{2}[.][0-9]{3})\\s*-\\s*(.*)')
           THEN regexp_extract(conta, '^([0-9]{2}[.][0-9]{3})\\s*-\\s*(.*)$', 2) END AS nome_subfuncao
  FROM a
)
SELECT c.conta, c.cod_funcao, f.nome_funcao, c.cod_subfuncao, c.nome_subfuncao
FROM c LEFT JOIN function_catalog f ON c.cod_funcao = f.cod_funcao
"""

FUNCTION_NAME_MISMATCH_SQL = """
SELECT l.cod_funcao, l.nome_funcao, f.nome_funcao AS nome_catalogo, count(*) AS n
FROM ledger_entries l LEFT JOIN function_catalog f ON l.cod_funcao = f.cod_funcao
WHERE l.cod_funcao IS NOT NULL AND l.nome_funcao IS DISTINCT FROM f.nome_funcao
GROUP BY ALL
"""

DUPLICATE_KEYS_SQL = """
SELECT ano_exercicio, cod_ibge, conta, etapa_despesa, count(*) AS n, count(DISTINCT valor) AS valores
FROM ledger_entries GROUP BY ALL HAVING count(*) > 1
"""

HIERARCHY_CONSISTENCY_SQL = """
WITH f AS (
  SELECT ano_exercicio, cod_ibge, etapa_despesa, cod_funcao, sum(valor) AS valor_funcao
  FROM ledger_entries WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
  GROUP BY ALL
),
p AS (
  SELECT f.ano_exercicio, f.cod_ibge, f.etapa_despesa, f.cod_funcao, sum(l.valor) AS partes
  FROM f JOIN ledger_entries l
    ON l.ano_exercicio = f.ano_exercicio AND l.cod_ibge = f.cod_ibge AND l.etapa_despesa = f.etapa_despesa
   AND ((l.cod_subfuncao IS NOT NULL AND l.cod_funcao = f.cod_funcao) OR starts_with(l.conta, 'FU' || f.cod_funcao))
  GROUP BY ALL
)
SELECT f.ano_exercicio, f.cod_ibge, f.etapa_despesa, f.cod_funcao,
       CAST(f.valor_funcao AS DECIMAL(28,2)) AS valor_funcao,
       CAST(coalesce(p.partes, 0) AS DECIMAL(28,2)) AS soma_partes,
       CAST(f.valor_funcao - coalesce(p.partes, 0) AS DECIMAL(29,2)) AS diferenca
FROM f LEFT JOIN p USING (ano_exercicio, cod_ibge, etapa_despesa, cod_funcao)
"""

STAGE_ORDER_CHECK_SQL = """
WITH g AS (
  SELECT ano_exercicio, cod_ibge, conta,
         sum(CASE WHEN etapa_despesa = 'Despesas Empenhadas' THEN valor END) AS empenhado,
         sum(CASE WHEN etapa_despesa = 'Despesas Pagas' THEN valor END) AS pago
  FROM ledger_entries GROUP BY ALL
)
SELECT ano_exercicio, cod_ibge, conta, CAST(empenhado AS DECIMAL(28,2)) AS empenhado,
       CAST(pago AS DECIMAL(28,2)) AS pago
FROM g WHERE pago > empenhado
"""

VALIDATION_REPORT_SQL = """
WITH f AS (
  SELECT 'instituicao' AS coluna, 'not_null' AS verificacao, NULL AS valor_falho FROM ledger_entries WHERE instituicao IS NULL
  UNION ALL SELECT 'cod_ibge', 'not_null', NULL FROM ledger_entries WHERE cod_ibge IS NULL
  UNION ALL SELECT 'uf', 'not_null', NULL FROM ledger_entries WHERE uf IS NULL
  UNION ALL SELECT 'populacao', 'not_null', NULL FROM ledger_entries WHERE populacao IS NULL
  UNION ALL SELECT 'etapa_despesa', 'not_null', NULL FROM ledger_entries WHERE etapa_despesa IS NULL
  UNION ALL SELECT 'conta', 'not_null', NULL FROM ledger_entries WHERE conta IS NULL
  UNION ALL SELECT 'identificador_conta', 'not_null', NULL FROM ledger_entries WHERE identificador_conta IS NULL
  UNION ALL SELECT 'valor', 'not_null', NULL FROM ledger_entries WHERE valor IS NULL
  UNION ALL SELECT 'ano_exercicio', 'not_null', NULL FROM ledger_entries WHERE ano_exercicio IS NULL
  UNION ALL SELECT 'ano_exercicio', 'in_range', CAST(ano_exercicio AS VARCHAR) FROM ledger_entries
    WHERE ano_exercicio NOT BETWEEN 1990 AND 2080
  UNION ALL SELECT 'uf', 'str_length', uf FROM ledger_entries WHERE length(uf) <> 2
  UNION ALL SELECT 'populacao', 'greater_than', CAST(populacao AS VARCHAR) FROM ledger_entries WHERE populacao <= 0
  UNION ALL SELECT 'etapa_despesa', 'isin', etapa_despesa FROM ledger_entries
    WHERE etapa_despesa NOT IN ('Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
      'Inscrição de Restos a Pagar Não Processados', 'Inscrição de Restos a Pagar Processados')
  UNION ALL SELECT 'cod_funcao', 'str_matches', cod_funcao FROM ledger_entries
    WHERE NOT regexp_full_match(cod_funcao, '[0-9]{2}')
  UNION ALL SELECT 'cod_subfuncao', 'str_matches', cod_subfuncao FROM ledger_entries
    WHERE NOT regexp_full_match(cod_subfuncao, '[0-9]{2}[.][0-9]{3}')
),
d AS (
  SELECT 'ano_exercicio,cod_ibge,conta,etapa_despesa' AS coluna, 'unique' AS verificacao,
         concat_ws('|', ano_exercicio, cod_ibge, conta, etapa_despesa) AS valor_falho, count(*) AS n
  FROM ledger_entries GROUP BY ano_exercicio, cod_ibge, conta, etapa_despesa HAVING count(*) > 1
)
SELECT coluna, verificacao, valor_falho, count(*) AS n FROM f GROUP BY ALL
UNION ALL
SELECT coluna, verificacao, valor_falho, CAST(sum(n) AS BIGINT) FROM d GROUP BY ALL
"""

CATEGORY_FREQUENCY_SQL = """
SELECT nome_funcao AS categoria, count(*) AS contagem,
       round(count(*) * 100.0 / (SELECT count(*) FROM ledger_entries), 2)::DOUBLE AS percentual
FROM ledger_entries WHERE nome_funcao IS NOT NULL GROUP BY nome_funcao
"""

TOP_CATEGORIES_SQL = """
SELECT nome_subfuncao AS categoria, count(*) AS contagem,
       round(count(*) * 100.0 / (SELECT count(*) FROM ledger_entries), 2)::DOUBLE AS percentual
FROM ledger_entries WHERE nome_subfuncao IS NOT NULL GROUP BY nome_subfuncao
ORDER BY contagem DESC, categoria LIMIT 15
"""

_PAID_TOTALS = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """
SELECT ano_exercicio, CAST(sum(valor) AS DECIMAL(28,2)) AS total_nominal,
       CAST(sum(valor_real) AS DECIMAL(28,2)) AS total_real
FROM gold
WHERE etapa_despesa = 'Despesas Pagas' AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years) {extra}
GROUP BY ano_exercicio"""
)

NOMINAL_VS_REAL_SQL = _PAID_TOTALS.format(extra="")
NOMINAL_VS_REAL_FUNCTIONS_SQL = _PAID_TOTALS.format(extra="AND cod_funcao IS NOT NULL AND cod_subfuncao IS NULL")

REAL_TOTALS_BILLIONS_SQL = f"""
WITH t AS ({NOMINAL_VS_REAL_SQL})
SELECT ano_exercicio, CAST(total_nominal AS DOUBLE) / 1e9 AS valor_nominal_bi,
       CAST(total_real AS DOUBLE) / 1e9 AS valor_real_bi FROM t
"""

REAL_PAID_CHANGE_SQL = f"""
WITH t AS ({NOMINAL_VS_REAL_FUNCTIONS_SQL}),
w AS (SELECT ano_exercicio, total_real, lag(total_real) OVER (ORDER BY ano_exercicio) AS prev FROM t)
SELECT ano_exercicio, total_real, CAST(total_real - prev AS DECIMAL(29,2)) AS variacao,
       CASE WHEN prev <> 0 THEN 100.0 * CAST(total_real - prev AS DOUBLE) / CAST(prev AS DOUBLE) END
         AS variacao_percentual
FROM w
"""

FUNCTION_TREND_SQL = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """
SELECT ano_exercicio, cod_funcao, CAST(sum(valor) AS DECIMAL(28,2)) AS total_nominal,
       CAST(sum(valor_real) AS DECIMAL(28,2)) AS total_real
FROM gold
WHERE etapa_despesa = 'Despesas Pagas' AND cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
  AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years)
GROUP BY ALL"""
)

FUNCTION_REAL_CHANGE_SQL = f"""
WITH t AS ({FUNCTION_TREND_SQL}),
w AS (SELECT ano_exercicio, cod_funcao, total_real,
             lag(total_real) OVER (PARTITION BY cod_funcao ORDER BY ano_exercicio) AS prev FROM t)
SELECT ano_exercicio, cod_funcao, total_real, CAST(total_real - prev AS DECIMAL(29,2)) AS variacao,
       CASE WHEN prev <> 0 THEN 100.0 * CAST(total_real - prev AS DOUBLE) / CAST(prev AS DOUBLE) END
         AS variacao_percentual
FROM w
"""

STAGE_TOTALS_SQL = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """,
g AS (
  SELECT etapa_despesa, CAST(sum(valor_real) AS DOUBLE) AS s, sum(populacao) AS p
  FROM gold WHERE ano_exercicio IN (SELECT ano_exercicio FROM complete_years) GROUP BY etapa_despesa
)
SELECT etapa_despesa, round(s, 2) AS total_valor_real, round(s / 1e6, 2) AS total_valor_milhoes,
       round(CASE WHEN p <> 0 THEN s / CAST(p AS DOUBLE) END, 2) AS despesa_per_capita
FROM g"""
)

FUNCTION_PER_CAPITA_SQL = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """
SELECT cod_funcao, nome_funcao,
  round(CAST(sum(valor_real) AS DOUBLE) / nullif(CAST(sum(populacao) AS DOUBLE), 0), 2) AS total_valor_per_capta,
  round(avg(CASE WHEN populacao <> 0 THEN CAST(valor_real AS DOUBLE) / populacao END), 2) AS media_valor_per_capta
FROM gold
WHERE etapa_despesa = 'Despesas Pagas' AND cod_funcao IS NOT NULL
  AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years)
GROUP BY cod_funcao, nome_funcao"""
)

TOP_FUNCTIONS_SQL = f"""
SELECT * FROM ({FUNCTION_PER_CAPITA_SQL})
ORDER BY media_valor_per_capta DESC NULLS LAST, cod_funcao NULLS LAST, nome_funcao NULLS LAST LIMIT 3
"""

_PAID_FUNCTION_ROWS = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """,
pf AS (
  SELECT * FROM gold
  WHERE etapa_despesa = 'Despesas Pagas' AND cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
    AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years)
)"""
)

PER_CAPITA_BY_FUNCTION_YEAR_SQL = (
    _PAID_FUNCTION_ROWS
    + """,
pop AS (
  SELECT cod_ibge, ano_exercicio, max(populacao) AS pop FROM ledger_entries
  WHERE ano_exercicio IN (SELECT ano_exercicio FROM complete_years) GROUP BY ALL
),
e AS (SELECT cod_ibge, ano_exercicio, cod_funcao, sum(valor_real) AS s FROM pf GROUP BY ALL)
SELECT e.ano_exercicio, e.cod_funcao, CAST(sum(e.s) AS DECIMAL(28,2)) AS total_real,
       CAST(sum(pop.pop) AS BIGINT) AS populacao_total,
       CASE WHEN sum(pop.pop) > 0 THEN CAST(sum(e.s) AS DOUBLE) / CAST(sum(pop.pop) AS DOUBLE) END AS per_capita
FROM e LEFT JOIN pop USING (cod_ibge, ano_exercicio)
GROUP BY e.ano_exercicio, e.cod_funcao"""
)

TOP_ENTITIES_PER_FUNCTION_SQL = (
    _PAID_FUNCTION_ROWS
    + """,
x AS (
  SELECT cod_ibge, ano_exercicio, cod_funcao,
         CAST(sum(valor_real) AS DOUBLE) / CAST(max(populacao) AS DOUBLE) AS per_capita
  FROM pf WHERE populacao > 0 GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ano_exercicio, cod_funcao
                               ORDER BY per_capita DESC NULLS LAST, cod_ibge) AS posicao
  FROM x
)
SELECT ano_exercicio, cod_funcao, CAST(posicao AS INTEGER) AS posicao, cod_ibge, per_capita
FROM r WHERE posicao <= 5"""
)

CARRYOVER_BY_YEAR_SQL = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """,
g AS (
  SELECT ano_exercicio, cod_funcao,
    sum(CASE WHEN etapa_despesa = 'Despesas Empenhadas' THEN valor_real END) AS empenhado,
    coalesce(sum(CASE WHEN etapa_despesa IN ('Inscrição de Restos a Pagar Não Processados',
                                             'Inscrição de Restos a Pagar Processados') THEN valor_real END), 0) AS restos
  FROM gold
  WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
    AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years)
  GROUP BY ALL
)
SELECT ano_exercicio, cod_funcao, CAST(empenhado AS DECIMAL(28,2)) AS empenhado,
       CAST(restos AS DECIMAL(28,2)) AS restos,
       CASE WHEN empenhado > 0 THEN CAST(restos AS DOUBLE) / CAST(empenhado AS DOUBLE) END AS taxa_restos
FROM g"""
)

STATE_TOTALS_SQL = (
    "WITH"
    + GOLD_CTE
    + """
SELECT uf, ano_exercicio,
  CAST(sum(CASE WHEN etapa_despesa = 'Despesas Empenhadas' THEN valor_real END) AS DECIMAL(28,2)) AS empenhado,
  CAST(sum(CASE WHEN etapa_despesa = 'Despesas Pagas' THEN valor_real END) AS DECIMAL(28,2)) AS pago,
  count(DISTINCT cod_ibge) AS entidades
FROM gold WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
GROUP BY uf, ano_exercicio"""
)

ENTITY_YEAR_SUMMARY_SQL = """
WITH g AS (
  SELECT cod_ibge, ano_exercicio, count(DISTINCT conta) AS contas,
    sum(CASE WHEN cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
              AND etapa_despesa = 'Despesas Empenhadas' THEN valor END) AS empenhado,
    sum(CASE WHEN cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
              AND etapa_despesa = 'Despesas Pagas' THEN valor END) AS pago,
    max(populacao) AS populacao
  FROM ledger_entries GROUP BY cod_ibge, ano_exercicio
)
SELECT cod_ibge, ano_exercicio, contas, CAST(empenhado AS DECIMAL(28,2)) AS empenhado,
       CAST(pago AS DECIMAL(28,2)) AS pago, populacao,
       CASE WHEN populacao > 0 THEN CAST(pago AS DOUBLE) / CAST(populacao AS DOUBLE) END AS pago_per_capita
FROM g
"""

EXECUTION_RATE_BY_ENTITY_SQL = """
WITH g AS (
  SELECT cod_ibge, ano_exercicio, cod_funcao,
    sum(CASE WHEN etapa_despesa = 'Despesas Empenhadas' THEN valor END) AS empenhado,
    sum(CASE WHEN etapa_despesa = 'Despesas Pagas' THEN valor END) AS pago
  FROM ledger_entries
  WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
    AND etapa_despesa IN ('Despesas Empenhadas', 'Despesas Pagas')
  GROUP BY ALL
)
SELECT cod_ibge, ano_exercicio, cod_funcao, CAST(empenhado AS DECIMAL(28,2)) AS empenhado,
       CAST(pago AS DECIMAL(28,2)) AS pago,
       CASE WHEN empenhado > 0 THEN 100.0 * CAST(pago AS DOUBLE) / CAST(empenhado AS DOUBLE) END AS taxa_execucao
FROM g
"""

FUNCTION_SHARE_OF_TOTAL_SQL = """
WITH g AS (
  SELECT cod_ibge, ano_exercicio, cod_funcao, sum(valor) AS valor FROM ledger_entries
  WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL AND etapa_despesa = 'Despesas Pagas'
  GROUP BY ALL
),
t AS (SELECT *, sum(valor) OVER (PARTITION BY cod_ibge, ano_exercicio) AS total FROM g)
SELECT cod_ibge, ano_exercicio, cod_funcao, CAST(valor AS DECIMAL(28,2)) AS valor,
       CASE WHEN total > 0 THEN 100.0 * CAST(valor AS DOUBLE) / CAST(total AS DOUBLE) END AS participacao
FROM t
"""

SUBFUNCTION_SHARE_ALL_SQL = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """,
g AS (
  SELECT ano_exercicio, cod_funcao, nome_subfuncao, sum(valor_real) AS valor FROM gold
  WHERE cod_subfuncao IS NOT NULL AND etapa_despesa = 'Despesas Pagas'
    AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years)
  GROUP BY ALL HAVING sum(valor_real) > 0
)
SELECT ano_exercicio, cod_funcao, nome_subfuncao, CAST(valor AS DECIMAL(28,2)) AS valor,
       100.0 * CAST(valor AS DOUBLE) / CAST(sum(valor) OVER (PARTITION BY ano_exercicio, cod_funcao) AS DOUBLE)
         AS participacao_percentual
FROM g"""
)

SUBFUNCTION_SHARE_BY_CODE_SQL = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """,
g AS (
  SELECT ano_exercicio, cod_funcao, cod_subfuncao, sum(valor_real) AS valor FROM gold
  WHERE cod_subfuncao IS NOT NULL AND etapa_despesa = 'Despesas Pagas'
    AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years)
  GROUP BY ALL HAVING sum(valor_real) > 0
)
SELECT ano_exercicio, cod_funcao, cod_subfuncao, CAST(valor AS DECIMAL(28,2)) AS valor,
       100.0 * CAST(valor AS DOUBLE) / CAST(sum(valor) OVER (PARTITION BY ano_exercicio, cod_funcao) AS DOUBLE)
         AS participacao_percentual
FROM g"""
)

WIDE_LEDGER_SQL = (
    "WITH"
    + GOLD_CTE
    + """
SELECT ano_exercicio, cod_ibge, instituicao, uf, populacao, conta, cod_funcao, nome_funcao, cod_subfuncao,
       nome_subfuncao,
  CAST(sum(CASE WHEN etapa_despesa = 'Despesas Empenhadas' THEN valor_real END) AS DECIMAL(28,2)) AS valor_empenhado,
  CAST(sum(CASE WHEN etapa_despesa = 'Despesas Liquidadas' THEN valor_real END) AS DECIMAL(28,2)) AS valor_liquidado,
  CAST(sum(CASE WHEN etapa_despesa = 'Despesas Pagas' THEN valor_real END) AS DECIMAL(28,2)) AS valor_pago,
  CAST(sum(CASE WHEN etapa_despesa = 'Inscrição de Restos a Pagar Não Processados' THEN valor_real END)
       AS DECIMAL(28,2)) AS valor_restos_a_pagar_nao_processados,
  CAST(sum(CASE WHEN etapa_despesa = 'Inscrição de Restos a Pagar Processados' THEN valor_real END)
       AS DECIMAL(28,2)) AS valor_restos_a_pagar_processados
FROM gold GROUP BY ALL"""
)

STAGE_PIVOT_SQL = "WITH" + PIVOT_CTE + " SELECT * FROM wide_focus"

EXECUTION_RATE_SQL = (
    "WITH"
    + PIVOT_CTE
    + """,
t AS (
  SELECT ano_exercicio, nome_funcao, CAST(sum(valor_empenhado) AS DECIMAL(38,2)) AS total_empenhado,
         CAST(sum(valor_pago) AS DECIMAL(38,2)) AS total_pago
  FROM wide_focus WHERE cod_subfuncao IS NULL GROUP BY ALL
)
SELECT *, CASE WHEN total_empenhado > 0
               THEN (CAST(total_pago AS DOUBLE) / CAST(total_empenhado AS DOUBLE)) * 100 ELSE 0 END AS taxa_execucao
FROM t"""
)

_PAYMENT_VS_CARRYOVER = (
    "WITH"
    + PIVOT_CTE
    + f""",
pvc AS (
  SELECT municipio, nome_funcao, CAST(p AS DOUBLE) / CAST(e AS DOUBLE) AS indice_pagamento,
         CAST(r AS DOUBLE) / CAST(e AS DOUBLE) AS taxa_residual
  FROM (
    SELECT {MUNICIPIO} AS municipio, uf, nome_funcao, sum(valor_empenhado) AS e, sum(valor_pago) AS p,
           sum(coalesce(valor_restos_a_pagar_nao_processados, 0) + coalesce(valor_restos_a_pagar_processados, 0)) AS r
    FROM wide_focus WHERE cod_subfuncao IS NULL GROUP BY ALL
  ) WHERE e > 0
)"""
)

PAYMENT_VS_CARRYOVER_SQL = _PAYMENT_VS_CARRYOVER + " SELECT * FROM pvc"

PAYMENT_RANKING_SQL = (
    _PAYMENT_VS_CARRYOVER
    + """
SELECT municipio, indice_pagamento, taxa_residual, coalesce(indice_pagamento >= 1, false) AS paga_tudo,
  CASE WHEN indice_pagamento IS NOT NULL THEN
    ' ' || printf('%.1f', indice_pagamento * 100) || '% (Restos: '
        || coalesce(printf('%.1f', taxa_residual * 100), '0.0') || '%)' END AS rotulo
FROM pvc WHERE nome_funcao = 'Saúde'
ORDER BY indice_pagamento DESC NULLS LAST"""
)

PAYMENT_RANKING_BY_FUNCTION_SQL = (
    _PAYMENT_VS_CARRYOVER
    + """
SELECT nome_funcao, municipio, indice_pagamento, taxa_residual, coalesce(indice_pagamento >= 1, false) AS paga_tudo,
       CAST(rank() OVER (PARTITION BY nome_funcao ORDER BY indice_pagamento DESC NULLS LAST) AS INTEGER) AS posicao
FROM pvc WHERE nome_funcao IN ('Saúde', 'Educação', 'Cultura')"""
)

_ENTITY_PER_CAPITA = (
    "WITH"
    + PIVOT_CTE
    + f""",
epc AS (
  SELECT nome_funcao, {MUNICIPIO} AS municipio, ano_exercicio,
         CAST(sum(coalesce(valor_pago, 0)) AS DOUBLE) / CAST(max(populacao) AS DOUBLE) AS valor_per_capita
  FROM wide_focus WHERE populacao > 0 AND cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
  GROUP BY ALL
),
focus AS (
  SELECT regexp_extract(instituicao, 'Prefeitura Municipal (?:de|do|da) (.*) - [A-Z]{{2}}', 1) AS name
  FROM (SELECT instituicao, count(*) AS n FROM ledger_entries
        WHERE cod_ibge = 90000000 AND instituicao IS NOT NULL GROUP BY instituicao
        ORDER BY n DESC, instituicao LIMIT 1)
),
fvp AS (
  SELECT nome_funcao, ano_exercicio,
         CASE WHEN municipio = (SELECT name FROM focus) THEN municipio ELSE 'Média das Demais Capitais' END AS grupo,
         avg(valor_per_capita) AS valor_per_capita
  FROM epc WHERE municipio IS NOT NULL GROUP BY ALL
)"""
)

ENTITY_PER_CAPITA_SQL = (
    _ENTITY_PER_CAPITA + " SELECT municipio, ano_exercicio, valor_per_capita FROM epc WHERE nome_funcao = 'Saúde'"
)
FOCUS_VS_PEERS_SQL = (
    _ENTITY_PER_CAPITA + " SELECT ano_exercicio, grupo, valor_per_capita FROM fvp WHERE nome_funcao = 'Saúde'"
)
FOCUS_VS_PEERS_BY_FUNCTION_SQL = _ENTITY_PER_CAPITA + " SELECT nome_funcao, ano_exercicio, grupo, valor_per_capita FROM fvp"

_SUBFUNCTION_SHARE = (
    "WITH"
    + PIVOT_CTE
    + """,
ss AS (
  SELECT nome_funcao, ano_exercicio, nome_subfuncao,
         CAST(sum(coalesce(valor_pago, 0)) AS DECIMAL(38,2)) AS valor_pago_subfuncao
  FROM wide_focus GROUP BY ALL
  HAVING nome_subfuncao IS NOT NULL AND sum(coalesce(valor_pago, 0)) > 0
),
sh AS (
  SELECT *, CAST(valor_pago_subfuncao AS DOUBLE)
            / CAST(sum(valor_pago_subfuncao) OVER (PARTITION BY nome_funcao, ano_exercicio) AS DOUBLE) * 100
            AS participacao_percentual
  FROM ss
)"""
)

SUBFUNCTION_SHARE_SQL = (
    _SUBFUNCTION_SHARE
    + " SELECT ano_exercicio, nome_subfuncao, valor_pago_subfuncao, participacao_percentual FROM sh"
    + " WHERE nome_funcao = 'Saúde'"
)
SUBFUNCTION_SHARE_BY_FUNCTION_SQL = (
    _SUBFUNCTION_SHARE
    + " SELECT nome_funcao, ano_exercicio, nome_subfuncao, valor_pago_subfuncao, participacao_percentual FROM sh"
)

BUILD_GOLD_SQL = (
    "WITH"
    + GOLD_CTE
    + """
SELECT instituicao, cod_ibge, uf, populacao, etapa_despesa, conta, identificador_conta, valor, ano_exercicio,
       cod_funcao, nome_funcao, cod_subfuncao, nome_subfuncao, valor_nominal, valor_real
FROM gold"""
)

QUARANTINE_SPLIT_SQL = """
WITH dup AS (
  SELECT ano_exercicio, cod_ibge, conta, etapa_despesa FROM ledger_entries GROUP BY ALL HAVING count(*) > 1
)
SELECT l.* FROM ledger_entries l
WHERE instituicao IS NOT NULL AND cod_ibge IS NOT NULL AND uf IS NOT NULL AND populacao IS NOT NULL
  AND etapa_despesa IS NOT NULL AND conta IS NOT NULL AND identificador_conta IS NOT NULL AND valor IS NOT NULL
  AND ano_exercicio IS NOT NULL AND ano_exercicio BETWEEN 1990 AND 2080 AND length(uf) = 2 AND populacao > 0
  AND etapa_despesa IN ('Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
      'Inscrição de Restos a Pagar Não Processados', 'Inscrição de Restos a Pagar Processados')
  AND (cod_funcao IS NULL OR regexp_full_match(cod_funcao, '[0-9]{2}'))
  AND (cod_subfuncao IS NULL OR regexp_full_match(cod_subfuncao, '[0-9]{2}[.][0-9]{3}'))
  AND NOT EXISTS (
    SELECT 1 FROM dup d WHERE d.ano_exercicio IS NOT DISTINCT FROM l.ano_exercicio
      AND d.cod_ibge IS NOT DISTINCT FROM l.cod_ibge AND d.conta IS NOT DISTINCT FROM l.conta
      AND d.etapa_despesa IS NOT DISTINCT FROM l.etapa_despesa)
"""

ARCHIVE_SCAN_SQL = """
SELECT path, modificationTime, length FROM filing_archives WHERE suffix(path, '.zip')
"""

PREAMBLE_YEARS_SQL = """
SELECT archive, member,
       CAST(trim(substr(line, strpos(line, ':') + 1), E' \\t\\n\\r\\f\\x0B') AS INTEGER) AS ano_exercicio
FROM filing_lines WHERE suffix(member, '.csv') AND line_no = 1
"""

STAGE_FUNNEL_SQL = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """,
g AS (
  SELECT ano_exercicio, cod_funcao,
    sum(CASE WHEN etapa_despesa = 'Despesas Empenhadas' THEN valor_real END) AS empenhado,
    sum(CASE WHEN etapa_despesa = 'Despesas Liquidadas' THEN valor_real END) AS liquidado,
    sum(CASE WHEN etapa_despesa = 'Despesas Pagas' THEN valor_real END) AS pago
  FROM gold
  WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
    AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years)
    AND etapa_despesa IN ('Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas')
  GROUP BY ALL
)
SELECT ano_exercicio, cod_funcao, CAST(empenhado AS DECIMAL(28,2)) AS empenhado,
       CAST(liquidado AS DECIMAL(28,2)) AS liquidado, CAST(pago AS DECIMAL(28,2)) AS pago,
       CASE WHEN empenhado > 0 THEN 100.0 * CAST(liquidado AS DOUBLE) / CAST(empenhado AS DOUBLE) END AS taxa_liquidacao,
       CASE WHEN liquidado > 0 THEN 100.0 * CAST(pago AS DOUBLE) / CAST(liquidado AS DOUBLE) END AS taxa_pagamento
FROM g"""
)

FILING_DELAYS_SQL = """
WITH f AS (
  SELECT archive, member, min(received_at) AS recebido,
         CAST(trim(substr(max(CASE WHEN line_no = 1 THEN line END),
                          strpos(max(CASE WHEN line_no = 1 THEN line END), ':') + 1), E' \t\n\r\f\x0B') AS INTEGER)
           AS ano_exercicio
  FROM filing_lines WHERE suffix(member, '.csv') GROUP BY archive, member
)
SELECT archive, member, ano_exercicio, recebido,
       CAST(date_diff('day', make_date(ano_exercicio + 1, 1, 1), CAST(recebido AS DATE)) AS INTEGER) AS dias_apos_exercicio
FROM f
"""

# Typed rows of every report line (each field by the position of its name in the
# file's own header), and the version of each key that was received last.
VERSIONS_CTE = r"""
heads AS (
  SELECT archive, member,
    CAST(trim(substr(max(line) FILTER (line_no = 1), strpos(max(line) FILTER (line_no = 1), ':') + 1), E' \t\n\r\f\x0B')
         AS INTEGER) AS ano_exercicio,
    string_split(rtrim(max(line) FILTER (line_no = 4), E'\r'), ';') AS header
  FROM filing_lines WHERE suffix(member, '.csv') AND line_no IN (1, 4) GROUP BY archive, member
),
split AS (
  SELECT archive, member, line_no, received_at,
    list_transform(regexp_extract_all(';' || regexp_replace(line, E'\r$', ''), ';((?:[^;"]|"[^"]*(?:"|$))*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND prefix(f, '"') AND suffix(f, '"')
                     THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM filing_lines WHERE suffix(member, '.csv') AND line_no > 4 AND regexp_replace(line, E'\r$', '') <> ''
),
fields AS (
  SELECT s.archive, s.member, s.line_no, s.received_at, h.ano_exercicio,
    fields[list_position(header, 'Instituição')] AS instituicao,
    TRY_CAST(replace(replace(fields[list_position(header, 'Cod.IBGE')], '.', ''), ',', '.') AS BIGINT) AS cod_ibge,
    fields[list_position(header, 'UF')] AS uf,
    TRY_CAST(replace(replace(fields[list_position(header, 'População')], '.', ''), ',', '.') AS BIGINT) AS populacao,
    fields[list_position(header, 'Coluna')] AS etapa_despesa,
    fields[list_position(header, 'Conta')] AS conta,
    fields[list_position(header, 'Identificador da Conta')] AS identificador_conta,
    TRY_CAST(replace(replace(fields[list_position(header, 'Valor')], '.', ''), ',', '.') AS DECIMAL(18,2)) AS valor
  FROM split s JOIN heads h USING (archive, member)
),
coded AS (
  SELECT f.*,
    CASE WHEN regexp_matches(conta, '^[0-9]{2}([.][0-9]{3})?\s*-') THEN substr(conta, 1, 2) END AS cod_funcao,
    CASE WHEN regexp_matches(conta, '^[0-9]{2}[.][0-9]{3}\s*-') THEN substr(conta, 1, 6) END AS cod_subfuncao,
    CASE WHEN regexp_matches(conta, '^[0-9]{2}[.][0-9]{3}\s*-')
         THEN regexp_extract(conta, '^[0-9]{2}[.][0-9]{3}\s*-\s*(.*)$', 1) END AS nome_subfuncao
  FROM fields f
),
versions AS (
  SELECT instituicao, cod_ibge, uf, populacao, etapa_despesa, conta, identificador_conta, valor, ano_exercicio,
         c.cod_funcao, k.nome_funcao, cod_subfuncao, nome_subfuncao, received_at, archive, member, line_no
  FROM coded c LEFT JOIN function_catalog k ON c.cod_funcao = k.cod_funcao
),
silver AS (
  SELECT * FROM versions
  WHERE ano_exercicio IS NOT NULL AND cod_ibge IS NOT NULL AND conta IS NOT NULL AND etapa_despesa IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ano_exercicio, cod_ibge, conta, etapa_despesa
                             ORDER BY received_at DESC, archive DESC, line_no DESC) = 1
)"""

REPAIR_LEDGER_SQL = (
    r"""
WITH stages AS (
  SELECT unnest(['Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
    'Inscrição de Restos a Pagar Não Processados', 'Inscrição de Restos a Pagar Processados']) AS name
),
bare AS (
  SELECT * REPLACE (regexp_replace(etapa_despesa, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS etapa_despesa,
                    regexp_replace(conta, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS conta)
  FROM ledger_entries
),
formed AS (
  SELECT b.* REPLACE (coalesce(s.name, etapa_despesa) AS etapa_despesa,
    regexp_replace(conta, '^([0-9]{2}([.][0-9]{3})?)[\s\x{A0}]*-[\s\x{A0}]*', '\1 - ') AS conta)
  FROM bare b LEFT JOIN stages s ON lower(s.name) = lower(etapa_despesa)
),
mended AS (
  SELECT DISTINCT f.* REPLACE (
    CASE WHEN regexp_matches(conta, '^[0-9]{2}([.][0-9]{3})? - ') THEN substr(conta, 1, 2) END AS cod_funcao,
    c.nome_funcao AS nome_funcao,
    CASE WHEN regexp_matches(conta, '^[0-9]{2}[.][0-9]{3} - ') THEN substr(conta, 1, 6) END AS cod_subfuncao,
    CASE WHEN regexp_matches(conta, '^[0-9]{2}[.][0-9]{3} - ') THEN substr(conta, 10) END AS nome_subfuncao)
  FROM formed f LEFT JOIN function_catalog c
    ON c.cod_funcao = CASE WHEN regexp_matches(conta, '^[0-9]{2}([.][0-9]{3})? - ') THEN substr(conta, 1, 2) END
)"""
    + QUARANTINE_SPLIT_SQL.replace("WITH dup", ", dup", 1).replace("ledger_entries", "mended")
)

GOLD_FROM_REFILINGS_SQL = (
    "WITH"
    + VERSIONS_CTE
    + ","
    + DEFLATOR_CTE.replace("ledger_entries", "silver")
    + """
SELECT instituicao, cod_ibge, uf, populacao, etapa_despesa, conta, identificador_conta, valor, ano_exercicio,
       cod_funcao, nome_funcao, cod_subfuncao, nome_subfuncao, valor AS valor_nominal,
       CAST(round(CAST(valor AS DOUBLE) * deflacao, 2) AS DECIMAL(18,2)) AS valor_real
FROM silver LEFT JOIN deflator ON ano_exercicio = ano"""
)

FILING_PROGRESS_SQL = (
    "WITH"
    + VERSIONS_CTE
    + """,
firsts AS (
  SELECT ano_exercicio, cod_ibge, CAST(date_trunc('month', min(received_at)) AS DATE) AS mes
  FROM versions WHERE cod_ibge IS NOT NULL GROUP BY ALL
),
months AS (SELECT ano_exercicio, mes, count(*) AS novas FROM firsts GROUP BY ALL)
SELECT *, estados = 26 AS completo FROM (SELECT ano_exercicio, mes, novas,
  (SELECT count(*) FROM firsts f WHERE f.ano_exercicio = m.ano_exercicio AND f.mes <= m.mes) AS acumuladas,
  (SELECT count(DISTINCT uf) FROM versions v
   WHERE v.ano_exercicio = m.ano_exercicio AND v.received_at < m.mes + INTERVAL 1 MONTH) AS estados
  FROM months m)"""
)

SPENDING_OUTLIERS_SQL = """
WITH p AS (
  SELECT cod_ibge, ano_exercicio, cod_funcao, CAST(sum(valor) AS DOUBLE) / CAST(max(populacao) AS DOUBLE) AS per_capita
  FROM ledger_entries
  WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL AND etapa_despesa = 'Despesas Pagas'
  GROUP BY ALL HAVING sum(valor) IS NOT NULL AND max(populacao) > 0
),
q AS (
  SELECT ano_exercicio, cod_funcao, quantile_cont(per_capita, 0.25) AS q25, quantile_cont(per_capita, 0.75) AS q75
  FROM p GROUP BY ALL
)
SELECT cod_ibge, ano_exercicio, cod_funcao, per_capita,
       q25 - 1.5 * (q75 - q25) AS limite_inferior, q75 + 1.5 * (q75 - q25) AS limite_superior
FROM p JOIN q USING (ano_exercicio, cod_funcao)
WHERE per_capita < limite_inferior OR per_capita > limite_superior
"""

STAGE_TOTALS_ONCE_SQL = (
    "WITH"
    + GOLD_CTE
    + ","
    + COMPLETE_YEARS_CTE
    + """,
f AS (
  SELECT * FROM gold WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL
    AND ano_exercicio IN (SELECT ano_exercicio FROM complete_years)
),
people AS (SELECT cod_ibge, ano_exercicio, max(populacao) AS pop FROM ledger_entries GROUP BY ALL),
s AS (SELECT etapa_despesa, CAST(sum(valor_real) AS DOUBLE) AS s FROM f GROUP BY ALL),
p AS (
  SELECT etapa_despesa, CAST(sum(pop) AS DOUBLE) AS p
  FROM (SELECT DISTINCT etapa_despesa, cod_ibge, ano_exercicio FROM f) JOIN people USING (cod_ibge, ano_exercicio)
  GROUP BY ALL
)
SELECT etapa_despesa, round(s * 100) / 100 AS total_valor_real, round(s / 1e6 * 100) / 100 AS total_valor_milhoes,
       CASE WHEN p > 0 THEN round(s / p * 100) / 100 END AS despesa_per_capita
FROM s JOIN p USING (etapa_despesa)"""
)

STEADY_FILERS_TREND_SQL = (
    "WITH"
    + GOLD_CTE
    + """,
panel AS (
  SELECT cod_ibge FROM ledger_entries GROUP BY cod_ibge
  HAVING count(DISTINCT ano_exercicio) = (SELECT count(DISTINCT ano_exercicio) FROM ledger_entries)
),
people AS (
  SELECT ano_exercicio, CAST(sum(pop) AS DOUBLE) AS pop
  FROM (SELECT ano_exercicio, cod_ibge, max(populacao) AS pop FROM ledger_entries SEMI JOIN panel USING (cod_ibge) GROUP BY ALL)
  GROUP BY ALL
),
t AS (
  SELECT ano_exercicio, cod_funcao,
    CAST(sum(CASE WHEN etapa_despesa = 'Despesas Empenhadas' THEN valor_real END) AS DECIMAL(28,2)) AS empenhado,
    CAST(sum(CASE WHEN etapa_despesa = 'Despesas Pagas' THEN valor_real END) AS DECIMAL(28,2)) AS pago
  FROM gold SEMI JOIN panel USING (cod_ibge)
  WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL GROUP BY ALL
)
SELECT ano_exercicio, cod_funcao, empenhado, pago,
       CASE WHEN empenhado > 0 THEN 100.0 * CAST(pago AS DOUBLE) / CAST(empenhado AS DOUBLE) END AS taxa_execucao,
       CASE WHEN pop > 0 THEN CAST(pago AS DOUBLE) / pop END AS pago_per_capita
FROM t JOIN people USING (ano_exercicio)"""
)

UNACCOUNTED_COMMITMENTS_SQL = """
WITH s AS (
  SELECT ano_exercicio, cod_ibge, cod_funcao,
    coalesce(sum(valor) FILTER (etapa_despesa = 'Despesas Empenhadas'), 0) AS e,
    coalesce(sum(valor) FILTER (etapa_despesa = 'Despesas Liquidadas'), 0) AS l,
    coalesce(sum(valor) FILTER (etapa_despesa = 'Despesas Pagas'), 0) AS p,
    coalesce(sum(valor) FILTER (etapa_despesa = 'Inscrição de Restos a Pagar Não Processados'), 0) AS n,
    coalesce(sum(valor) FILTER (etapa_despesa = 'Inscrição de Restos a Pagar Processados'), 0) AS r
  FROM ledger_entries WHERE cod_funcao IS NOT NULL AND cod_subfuncao IS NULL GROUP BY ALL
)
SELECT ano_exercicio, cod_ibge, cod_funcao, e AS empenhado, e - l - n AS nao_liquidado, l - p - r AS nao_pago FROM s
"""

ENTITY_AND_REPORT_SQL = {
    "account_classification": ACCOUNT_CLASSIFICATION_SQL,
    "always_reporting": ALWAYS_REPORTING_SQL,
    "archive_scan": ARCHIVE_SCAN_SQL,
    "build_gold": BUILD_GOLD_SQL,
    "carryover_by_year": CARRYOVER_BY_YEAR_SQL,
    "category_frequency": CATEGORY_FREQUENCY_SQL,
    "complete_years": COMPLETE_YEARS_SQL,
    "completeness": COMPLETENESS_SQL,
    "deflator": DEFLATOR_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "entities_per_state_year": ENTITIES_PER_STATE_YEAR_SQL,
    "entity_per_capita": ENTITY_PER_CAPITA_SQL,
    "entity_year_summary": ENTITY_YEAR_SUMMARY_SQL,
    "execution_rate": EXECUTION_RATE_SQL,
    "execution_rate_by_entity": EXECUTION_RATE_BY_ENTITY_SQL,
    "filing_history": FILING_HISTORY_SQL,
    "focus_vs_peers": FOCUS_VS_PEERS_SQL,
    "focus_vs_peers_by_function": FOCUS_VS_PEERS_BY_FUNCTION_SQL,
    "function_name_mismatch": FUNCTION_NAME_MISMATCH_SQL,
    "function_per_capita": FUNCTION_PER_CAPITA_SQL,
    "function_real_change": FUNCTION_REAL_CHANGE_SQL,
    "function_share_of_total": FUNCTION_SHARE_OF_TOTAL_SQL,
    "function_trend": FUNCTION_TREND_SQL,
    "hierarchy_consistency": HIERARCHY_CONSISTENCY_SQL,
    "missing_filers": MISSING_FILERS_SQL,
    "municipality_names": MUNICIPALITY_NAMES_SQL,
    "namesake_entities": NAMESAKE_ENTITIES_SQL,
    "nominal_vs_real": NOMINAL_VS_REAL_SQL,
    "nominal_vs_real_functions": NOMINAL_VS_REAL_FUNCTIONS_SQL,
    "payment_ranking": PAYMENT_RANKING_SQL,
    "payment_ranking_by_function": PAYMENT_RANKING_BY_FUNCTION_SQL,
    "payment_vs_carryover": PAYMENT_VS_CARRYOVER_SQL,
    "per_capita_by_function_year": PER_CAPITA_BY_FUNCTION_YEAR_SQL,
    "preamble_years": PREAMBLE_YEARS_SQL,
    "quarantine_split": QUARANTINE_SPLIT_SQL,
    "real_paid_change": REAL_PAID_CHANGE_SQL,
    "real_totals_billions": REAL_TOTALS_BILLIONS_SQL,
    "stage_funnel": STAGE_FUNNEL_SQL,
    "filing_delays": FILING_DELAYS_SQL,
    "filing_progress": FILING_PROGRESS_SQL,
    "gold_from_refilings": GOLD_FROM_REFILINGS_SQL,
    "repair_ledger": REPAIR_LEDGER_SQL,
    "spending_outliers": SPENDING_OUTLIERS_SQL,
    "stage_totals_once": STAGE_TOTALS_ONCE_SQL,
    "steady_filers_trend": STEADY_FILERS_TREND_SQL,
    "unaccounted_commitments": UNACCOUNTED_COMMITMENTS_SQL,
    "stage_order_check": STAGE_ORDER_CHECK_SQL,
    "stage_pivot": STAGE_PIVOT_SQL,
    "stage_totals": STAGE_TOTALS_SQL,
    "state_totals": STATE_TOTALS_SQL,
    "subfunction_share": SUBFUNCTION_SHARE_SQL,
    "subfunction_share_all": SUBFUNCTION_SHARE_ALL_SQL,
    "subfunction_share_by_function": SUBFUNCTION_SHARE_BY_FUNCTION_SQL,
    "subfunction_share_by_code": SUBFUNCTION_SHARE_BY_CODE_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "top_entities_per_function": TOP_ENTITIES_PER_FUNCTION_SQL,
    "top_functions": TOP_FUNCTIONS_SQL,
    "validation_report": VALIDATION_REPORT_SQL,
    "wide_ledger": WIDE_LEDGER_SQL,
    "year_bounds": YEAR_BOUNDS_SQL,
}


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL stating its result."""
    return dict(ENTITY_AND_REPORT_SQL)
