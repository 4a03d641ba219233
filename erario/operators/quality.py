"""Data-quality checks of the ledger.

The contract: nine mandatory columns; a fiscal year within 1990-2080; a
two-character state; a positive population; one of the five stage texts;
function codes ``NN`` and subfunction codes ``NN.NNN``; and a unique key
``(ano_exercicio, cod_ibge, conta, etapa_despesa)``. Duplicates are reported,
never dropped. All value checks run in one pass over the rows: each row
yields an array of its failures, which is exploded and counted, so the
failure table is built with one shuffle of already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.accounts import classify, is_function_row
from erario.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, stage
from erario.schema import COMMITTED, KEY, LEDGER_COLUMNS, PAID, STAGE_NAMES, YEAR_RANGE

MANDATORY = (
    "instituicao",
    "cod_ibge",
    "uf",
    "populacao",
    "etapa_despesa",
    "conta",
    "identificador_conta",
    "valor",
    "ano_exercicio",
)
CODE_PATTERNS = {"cod_funcao": r"^[0-9]{2}\z", "cod_subfuncao": r"^[0-9]{2}[.][0-9]{3}\z"}
KEY_LABEL = ",".join(KEY)
# Hashes of repeated keys that may be sent to every task: some 150 MB.
BROADCAST_HASHES = 3_000_000
FAILURE_SCHEMA = "coluna string, verificacao string, valor_falho string, n bigint"


def _failure(cond: Column, column: str, check: str, value: Column | None) -> Column:
    text = F.lit(None).cast("string") if value is None else value.cast("string")
    return F.when(
        cond,
        F.struct(F.lit(column).alias("coluna"), F.lit(check).alias("verificacao"), text.alias("valor_falho")),
    )


def any_failure(df: DataFrame) -> Column:
    """True for a row failing at least one value check (the same checks as ``row_failures``)."""
    conds = [F.coalesce(c, F.lit(False)) for c in _failure_conditions(df)]
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _failure_conditions(df: DataFrame) -> list[Column]:
    cols = set(df.columns)
    conds = [F.col(c).isNull() for c in MANDATORY if c in cols]
    if "ano_exercicio" in cols:
        conds.append(~F.col("ano_exercicio").between(*YEAR_RANGE))
    if "uf" in cols:
        conds.append(F.length("uf") != 2)
    if "populacao" in cols:
        conds.append(F.col("populacao") <= 0)
    if "etapa_despesa" in cols:
        conds.append(~F.col("etapa_despesa").isin(list(STAGE_NAMES)))
    conds += [~F.col(c).rlike(p) for c, p in CODE_PATTERNS.items() if c in cols]
    return conds


def row_failures(df: DataFrame) -> Column:
    """Array of ``(coluna, verificacao, valor_falho)`` or NULL, one slot per value check.

    A slot is NULL when the row passes that check. Value checks skip NULLs;
    missing mandatory values fail ``not_null``. Columns absent from ``df``
    are skipped (they are reported by the column check).
    """
    cols = set(df.columns)
    checks: list[Column] = []
    for c in MANDATORY:
        if c in cols:
            checks.append(_failure(F.col(c).isNull(), c, "not_null", None))
    if "ano_exercicio" in cols:
        y = F.col("ano_exercicio")
        checks.append(_failure(~y.between(*YEAR_RANGE), "ano_exercicio", "in_range", y))
    if "uf" in cols:
        checks.append(_failure(F.length("uf") != 2, "uf", "str_length", F.col("uf")))
    if "populacao" in cols:
        checks.append(_failure(F.col("populacao") <= 0, "populacao", "greater_than", F.col("populacao")))
    if "etapa_despesa" in cols:
        stage = F.col("etapa_despesa")
        checks.append(_failure(~stage.isin(list(STAGE_NAMES)), "etapa_despesa", "isin", stage))
    for c, pattern in CODE_PATTERNS.items():
        if c in cols:
            checks.append(_failure(~F.col(c).rlike(pattern), c, "str_matches", F.col(c)))
    return F.array(*checks)


def key_counts(df: DataFrame) -> DataFrame:
    """Rows per key, for the keys held by more than one row.

    Hashes of the keys are counted first, which takes a task a third of the
    memory, and then only the rows whose hash repeats are counted by key. Both
    count in each task before the shuffle, so a hot key costs no more than any other.
    """
    hashes, _ = stage(df.groupBy(F.xxhash64(*KEY).alias("_hash")).count().where("count > 1").select("_hash"), "key-hashes")
    df = df.select(*KEY).join(bounded_broadcast(hashes, BROADCAST_HASHES), F.xxhash64(*KEY) == F.col("_hash"), "left_semi")
    return df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def validation_report(df: DataFrame) -> DataFrame:
    """``coluna, verificacao, valor_falho, n``: every contract failure, counted.

    Rows passing every value check are dropped by one boolean filter first,
    so only failing rows are exploded into their failures. Empty when the
    ledger passes.
    """
    value_failures = (
        df.where(any_failure(df))
        .select(F.explode(row_failures(df)).alias("f"))
        .where(F.col("f").isNotNull())
        .select("f.*")
        .groupBy("coluna", "verificacao", "valor_falho")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if not set(KEY) <= set(df.columns):
        return value_failures
    dup = key_counts(df).select(
        F.lit(KEY_LABEL).alias("coluna"),
        F.lit("unique").alias("verificacao"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in KEY]).alias("valor_falho"),
        F.col("n"),
    )
    # Two keys may print alike (e.g. when a part is NULL); count them together.
    dup = dup.groupBy("coluna", "verificacao", "valor_falho").agg(F.sum("n").alias("n"))
    return value_failures.unionByName(dup)


def column_failures(df: DataFrame, expected_columns) -> list[tuple]:
    """Rows for columns missing from or extra to the contract (no data is read)."""
    have, want = list(df.columns), list(expected_columns)
    out = [(c, "column_in_schema", None, 1) for c in have if c not in want]
    out += [(c, "column_in_dataframe", None, 1) for c in want if c not in have]
    return out


def type_failures(df: DataFrame, schema=None) -> DataFrame:
    """``coluna, verificacao='dtype', valor_falho, n`` for values that do not fit the declared type.

    A column already of its declared type passes without reading data; any
    other column is checked value by value with ``try_cast`` (NULLs skip the
    check), so a text column of amounts reports each value that is not a
    number. Columns the contract does not declare are left to ``column_failures``.
    """
    from erario.schema import LEDGER_SCHEMA

    declared = {f.name: f.dataType for f in (schema or LEDGER_SCHEMA).fields}
    checks = [
        _failure(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), c, "dtype", F.col(c))
        for c, t in declared.items()
        if c in df.columns and df.schema[c].dataType != t
    ]
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], FAILURE_SCHEMA)
    return (
        df.select(F.explode(F.array(*checks)).alias("f"))
        .where(F.col("f").isNotNull())
        .select("f.*")
        .groupBy("coluna", "verificacao", "valor_falho")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _failed_check_names(df: DataFrame) -> list[Column]:
    """One ``when(failed, name)`` per check, in alphabetical order of the names."""
    cols = set(df.columns)
    out = []
    if "populacao" in cols:
        out.append(F.when(F.col("populacao") <= 0, F.lit("greater_than")))
    if "ano_exercicio" in cols:
        out.append(F.when(~F.col("ano_exercicio").between(*YEAR_RANGE), F.lit("in_range")))
    if "etapa_despesa" in cols:
        out.append(F.when(~F.col("etapa_despesa").isin(list(STAGE_NAMES)), F.lit("isin")))
    missing = [F.col(c).isNull() for c in MANDATORY if c in cols]
    if missing:
        any_missing = missing[0]
        for m in missing[1:]:
            any_missing = any_missing | m
        out.append(F.when(any_missing, F.lit("not_null")))
    if "uf" in cols:
        out.append(F.when(F.length("uf") != 2, F.lit("str_length")))
    bad_codes = [~F.col(c).rlike(p) for c, p in CODE_PATTERNS.items() if c in cols]
    if bad_codes:
        any_bad = F.coalesce(bad_codes[0], F.lit(False))
        for b in bad_codes[1:]:
            any_bad = any_bad | F.coalesce(b, F.lit(False))
        out.append(F.when(any_bad, F.lit("str_matches")))
    return out


def failing_checks(df: DataFrame) -> DataFrame:
    """``df`` with ``motivos``: sorted distinct names of the checks each row fails.

    Empty text for a passing row. A row whose key is repeated fails
    ``unique`` (every copy): the repeated keys are found by aggregation and
    joined back with null-safe equality, broadcast when few enough. Of more
    keys only the hashes are broadcast, and just the rows that match one are
    shuffled. Beyond ``BROADCAST_HASHES`` all rows are, in a join that adaptive
    execution splits for hot keys.
    The names are built with ``concat_ws`` in alphabetical order, so the
    whole step stays in generated code without arrays.
    """
    # Written once, as the size check and the join both read them.
    repeated, _ = stage(key_counts(df).select(*[F.col(k).alias(f"_dup_{k}") for k in KEY], F.lit(True).alias("_dup")), "repeated-keys")
    found = repeated.count()
    cond = None
    for k in KEY:
        c = F.col(k).eqNullSafe(F.col(f"_dup_{k}"))
        cond = c if cond is None else cond & c
    flagged = lambda rows, dups: rows.join(dups, cond, "left").drop(*[f"_dup_{k}" for k in KEY])
    if DEFAULT_BROADCAST_ROWS < found <= BROADCAST_HASHES:
        hashes = F.broadcast(repeated.select(F.xxhash64(*[f"_dup_{k}" for k in KEY]).alias("_hash")).distinct())
        same = F.xxhash64(*KEY) == F.col("_hash")
        joined = flagged(df.join(hashes, same, "left_semi"), repeated).unionByName(
            df.join(hashes, same, "left_anti").withColumn("_dup", F.lit(None).cast("boolean")))
    else:
        joined = flagged(df, F.broadcast(repeated) if found <= DEFAULT_BROADCAST_ROWS else repeated)
    names = [*_failed_check_names(df), F.when(F.col("_dup"), F.lit("unique"))]
    return joined.withColumn("motivos", F.concat_ws(",", *names)).drop("_dup")


def account_classification(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct account text with the codes and names derived from it."""
    accounts = ledger.select("conta").distinct()
    return classify(accounts, catalog).select("conta", "cod_funcao", "nome_funcao", "cod_subfuncao", "nome_subfuncao")


def function_name_mismatch(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """``cod_funcao, nome_funcao, nome_catalogo, n`` for names that disagree with the catalog.

    The ledger is first reduced to one row per (code, name), so the catalog
    lookup touches only those few rows.
    """
    pairs = (
        ledger.where(F.col("cod_funcao").isNotNull())
        .groupBy("cod_funcao", "nome_funcao")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = catalog.select(F.col("cod_funcao").alias("_cod"), F.col("nome_funcao").alias("nome_catalogo"))
    joined = pairs.join(names, pairs["cod_funcao"] == F.col("_cod"), "left")
    return joined.where(~F.col("nome_funcao").eqNullSafe(F.col("nome_catalogo"))).select(
        "cod_funcao", "nome_funcao", "nome_catalogo", "n"
    )


def duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Keys held by more than one row, with their row count and distinct amounts."""
    return (
        ledger.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("valor").alias("valores"))
        .where(F.col("n") > 1)
    )


def hierarchy_consistency(ledger: DataFrame) -> DataFrame:
    """Each function amount against the sum of its subfunctions and residual.

    Parts belong to a function code through their own ``cod_funcao`` (a
    subfunction row) or through the residual account text ``FU<code>...``.
    A residual row is offered under its prefixes (after ``FU``) of every
    length that a function code has (usually just 2), so the match is an
    equi-join on the code; both sides are aggregated per (year, entity,
    stage, code) before the join.
    """
    keys = ["ano_exercicio", "cod_ibge", "etapa_despesa"]
    functions = (
        ledger.where(is_function_row())
        .groupBy(*keys, "cod_funcao")
        .agg(F.sum("valor").alias("valor_funcao"))
    )
    # Distinct code lengths (a handful of small integers), from a two-column scan.
    lengths = sorted(
        r[0] for r in ledger.where(is_function_row()).select(F.length("cod_funcao")).distinct().collect()
    )
    conta = F.col("conta")
    rest = F.substring(conta, 3, 1 << 20)
    prefixes = F.array(*[F.substring(rest, 1, n) for n in lengths]) if lengths else F.array().cast("array<string>")
    residual_codes = F.when(conta.startswith("FU"), prefixes).otherwise(F.array().cast("array<string>"))
    sub_code = F.when(F.col("cod_subfuncao").isNotNull() & F.col("cod_funcao").isNotNull(), F.array(F.col("cod_funcao")))
    codes = F.array_distinct(F.concat(F.coalesce(sub_code, F.array().cast("array<string>")), residual_codes))
    parts = (
        ledger.where(F.col("cod_subfuncao").isNotNull() | conta.startswith("FU"))
        .select(*keys, "valor", F.explode(codes).alias("cod_funcao"))
        .groupBy(*keys, "cod_funcao")
        .agg(F.sum("valor").alias("_partes"))
    )
    joined = functions.join(parts, [*keys, "cod_funcao"], "left")
    soma = F.coalesce(F.col("_partes"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    return joined.select(
        *keys,
        "cod_funcao",
        "valor_funcao",
        soma.alias("soma_partes"),
        (F.col("valor_funcao") - soma).alias("diferenca"),
    )


def stage_order_check(ledger: DataFrame) -> DataFrame:
    """Accounts whose paid amount exceeds the committed amount (nominal, per year and entity)."""
    stage = F.col("etapa_despesa")
    grouped = (
        ledger.where(stage.isin(COMMITTED, PAID))
        .groupBy("ano_exercicio", "cod_ibge", "conta")
        .agg(
            F.sum(F.when(stage == COMMITTED, F.col("valor"))).alias("empenhado"),
            F.sum(F.when(stage == PAID, F.col("valor"))).alias("pago"),
        )
    )
    return grouped.where(F.col("pago") > F.col("empenhado"))


# Any white space, also non-breaking and other Unicode spaces and separator control characters.
_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"


def _strip(text) -> Column:
    return F.regexp_replace(text, rf"\A{_SPACE}+|{_SPACE}+\z", "")


def repaired(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """``df`` with the ledger faults mended that have one certain correction, and ``_repaired``.

    Stages in another letter case or with outer white space get their known
    name; accounts that start with a code get the form ``code - name``; the
    four code and name columns are derived anew from the account. Repairing
    the result again changes nothing.
    """
    stage = _strip("etapa_despesa")
    names = F.create_map(*[F.lit(x) for name in STAGE_NAMES for x in (name.lower(), name)])
    account = _strip("conta")
    coded = rf"(?s)\A([0-9]{{2}}(?:[.][0-9]{{3}})?){_SPACE}*-(.*)\z"
    form = F.when(
        account.rlike(coded), F.concat(F.regexp_extract(account, coded, 1), F.lit(" - "), _strip(F.regexp_extract(account, coded, 2)))
    ).otherwise(account)
    before = F.struct(*[F.col(c) for c in LEDGER_COLUMNS])
    mended = df.select(
        *[c for c in LEDGER_COLUMNS if c not in ("etapa_despesa", "conta")], before.alias("_before"),
        F.coalesce(F.try_element_at(names, F.lower(stage)), stage).alias("etapa_despesa"), form.alias("conta"),
    )
    return classify(mended, catalog).select(*LEDGER_COLUMNS, (~F.struct(*LEDGER_COLUMNS).eqNullSafe(F.col("_before"))).alias("_repaired"))
