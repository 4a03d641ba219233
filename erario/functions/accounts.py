"""Account classification and filer names.

An account text is a total (``Despesas Exceto Intraorçamentárias``), a
function (``10 - Saúde``), a subfunction (``10.301 - Atenção Básica``) or a
residual (``FU10 - Demais Subfunções``). Totals contain functions and
functions contain subfunctions and residuals, so reports must pick one level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.schema import FUNCTION_PATTERN, MUNICIPALITY_PATTERN, SUBFUNCTION_PATTERN
from erario.session import bounded_broadcast

# Columns that follow from the account text.
DERIVED_COLUMNS = ("cod_funcao", "nome_funcao", "cod_subfuncao", "nome_subfuncao")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subfunction_code(conta="conta") -> Column:
    c = _col(conta)
    return F.when(c.rlike(SUBFUNCTION_PATTERN), F.regexp_extract(c, SUBFUNCTION_PATTERN, 1))


def subfunction_name(conta="conta") -> Column:
    c = _col(conta)
    return F.when(c.rlike(SUBFUNCTION_PATTERN), F.regexp_extract(c, SUBFUNCTION_PATTERN, 2))


def function_code(conta="conta") -> Column:
    """Function code of a function or subfunction account, else NULL.

    A subfunction's function is its first two digits.
    """
    c = _col(conta)
    return F.when(c.rlike(SUBFUNCTION_PATTERN), F.substring(c, 1, 2)).when(
        c.rlike(FUNCTION_PATTERN), F.regexp_extract(c, FUNCTION_PATTERN, 1)
    )


def is_function_row(cod_funcao="cod_funcao", cod_subfuncao="cod_subfuncao") -> Column:
    """Rows at function level: a function code and no subfunction code."""
    return _col(cod_funcao).isNotNull() & _col(cod_subfuncao).isNull()


def municipality(instituicao="instituicao") -> Column:
    """City name inside a filer name; ``''`` when the name misses the pattern."""
    return F.regexp_extract(_col(instituicao), MUNICIPALITY_PATTERN, 1)


def classify(df: DataFrame, catalog: DataFrame, conta: str = "conta") -> DataFrame:
    """Derive ``cod_funcao, nome_funcao, cod_subfuncao, nome_subfuncao`` from ``conta``.

    The function name always comes from the catalog (NULL for an unknown
    code); the name written in the account text is not used. Any existing
    derived columns of ``df`` are replaced. The catalog is a small dimension
    and is broadcast after a size check.
    """
    out = df.drop(*[c for c in DERIVED_COLUMNS if c in df.columns]).withColumns(
        {
            "cod_funcao": function_code(conta),
            "cod_subfuncao": subfunction_code(conta),
            "nome_subfuncao": subfunction_name(conta),
        }
    )
    names = catalog.select(
        F.col("cod_funcao").alias("_cat_cod"), F.col("nome_funcao").alias("nome_funcao")
    ).dropDuplicates(["_cat_cod"])
    out = out.join(bounded_broadcast(names), out["cod_funcao"] == F.col("_cat_cod"), "left").drop("_cat_cod")
    return out
