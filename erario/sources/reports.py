"""Yearly report files as text lines -> typed rows.

A report member (name ending ``.csv``) has the fiscal year on line 1
(``Exercício: 2020``), two more preamble lines, a header on line 4 and then
``;``-separated data lines with optional double quotes, decimal commas and
thousands dots. Fields bind to columns by header name, so files may order
their columns differently or carry extra ones.

Each file is reduced to one metadata row (year and header) by an aggregation
over its lines 1 and 4; data lines are joined to it on ``(archive, member)``.
The metadata is broadcast after a size check, otherwise the join is a shuffle
join that adaptive execution splits when one file holds most of the lines.
Splitting, unquoting and number parsing are built-in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.numbers import locale_decimal, locale_long
from erario.schema import REPORT_HEADERS
from erario.session import spread

FILE_KEY = ["archive", "member"]
HEADER_LINE = 4
# A ';' and the field after it: text without ';', in which a quoted part may
# hold any. A quote that is never closed runs to the end of the line. The
# possessive repetitions never step back, so a field may be of any length.
FIELD_PATTERN = r';((?:[^;"]++|"[^"]*+(?:"|\z))*+)'
# Largest number of files whose metadata is broadcast to the line scan.
MAX_BROADCAST_FILES = 100_000


def strip_cr(c) -> Column:
    """Remove one trailing carriage return."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line) -> Column:
    """Split a report line at ``;`` outside quotes and unquote each field.

    A field wrapped in double quotes loses them and its doubled quotes
    become single; other fields are kept as they are (no trimming). Lines
    without any quote take a plain split.
    """
    line = F.col(line) if isinstance(line, str) else line
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), 1),
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ";", -1))


def report_members(lines: DataFrame) -> DataFrame:
    """Lines of report members (name ending ``.csv``)."""
    return lines.where(F.col("member").endswith(".csv"))


def _year_of(first_line: Column, archive: Column, member: Column) -> Column:
    has_colon = F.instr(first_line, ":") > 0
    after = F.substring(first_line, F.instr(first_line, ":") + 1, 1 << 30)
    text = F.regexp_replace(after, r"^\s+|\s+$", "")
    year = F.when(has_colon, text.try_cast("int"))
    error = F.raise_error(F.concat(F.lit("report file has no fiscal year on line 1: "), archive, F.lit(" :: "), member))
    return F.coalesce(year, error.cast("int"))


def file_metadata(lines: DataFrame) -> DataFrame:
    """One row per report file: ``archive, member, ano_exercicio, header``.

    ``header`` is the unquoted header fields. A file whose first line has no
    ``:`` or no integer after it fails the job, naming the file.
    """
    firsts = (
        report_members(lines)
        .where(F.col("line_no").isin(1, HEADER_LINE))
        .groupBy(*FILE_KEY)
        .agg(
            F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_first"),
            F.max(F.when(F.col("line_no") == HEADER_LINE, F.col("line"))).alias("_header"),
        )
    )
    return firsts.select(
        *FILE_KEY,
        _year_of(F.col("_first"), F.col("archive"), F.col("member")).alias("ano_exercicio"),
        split_fields(strip_cr(F.col("_header"))).alias("header"),
    )


def preamble_years(lines: DataFrame) -> DataFrame:
    """``archive, member, ano_exercicio`` of every report file."""
    return file_metadata(lines).select(*FILE_KEY, "ano_exercicio")


def data_lines(lines: DataFrame, extra=()) -> DataFrame:
    """Data lines of report files (after the header, ``\\r`` removed, blank ones skipped)."""
    body = report_members(lines).where(F.col("line_no") > HEADER_LINE)
    body = body.select(*FILE_KEY, "line_no", *extra, strip_cr("line").alias("line"))
    return body.where(F.col("line") != "")


def _with_metadata(lines: DataFrame, extra=()) -> DataFrame:
    # Each file has exactly one line 1, so counting those rows (two narrow
    # columns) sizes the metadata without computing it twice.
    n_files = report_members(lines).where(F.col("line_no") == 1).limit(MAX_BROADCAST_FILES + 1).count()
    meta = file_metadata(lines)
    meta = F.broadcast(meta) if n_files <= MAX_BROADCAST_FILES else meta
    body = spread(data_lines(lines, extra), keys=[*FILE_KEY, "line_no"]).withColumn("fields", split_fields("line"))
    return body.join(meta, FILE_KEY, "inner")


def _field(header_name: str) -> Column:
    pos = F.array_position(F.col("header"), header_name).cast("int")
    return F.get(F.col("fields"), pos - 1)


def bind_columns() -> dict[str, Column]:
    """Report columns from the fields, bound by header name; numbers parsed."""
    text = {column: _field(header) for header, column in REPORT_HEADERS.items()}
    return {
        "instituicao": text["instituicao"],
        "cod_ibge": locale_long(text["cod_ibge"]),
        "uf": text["uf"],
        "populacao": locale_long(text["populacao"]),
        "etapa_despesa": text["etapa_despesa"],
        "conta": text["conta"],
        "identificador_conta": text["identificador_conta"],
        "valor": locale_decimal(text["valor"]),
    }


def report_rows(lines: DataFrame, extra=()) -> DataFrame:
    """Typed rows of every data line, stamped with the file's fiscal year.

    Returns ``archive, member, line_no``, the eight report columns,
    ``ano_exercicio`` and any ``extra`` line columns (e.g. ``received_at``).
    """
    bound = bind_columns()
    return _with_metadata(lines, extra).select(
        *FILE_KEY, "line_no", *[bound[c].alias(c) for c in bound], "ano_exercicio", *extra
    )


def malformed_report_lines(lines: DataFrame) -> DataFrame:
    """``archive, member, line_no, motivo`` for data lines that do not parse cleanly.

    Reasons: ``field_count`` (not as many fields as the header),
    ``bad_amount`` (Valor empty or not a number) and ``bad_integer``
    (Cod.IBGE or População empty or not an integer).
    """
    bound = bind_columns()
    reasons = F.array(
        F.when(F.size("fields") != F.size("header"), F.lit("field_count")),
        F.when(bound["valor"].isNull(), F.lit("bad_amount")),
        F.when(bound["cod_ibge"].isNull() | bound["populacao"].isNull(), F.lit("bad_integer")),
    )
    return (
        _with_metadata(lines)
        .select(*FILE_KEY, "line_no", F.explode(reasons).alias("motivo"))
        .where(F.col("motivo").isNotNull())
    )


def extra_headers(lines: DataFrame) -> DataFrame:
    """``coluna``: header names, across all report files, outside the eight known ones."""
    meta = file_metadata(lines).select(F.explode("header").alias("coluna"))
    return meta.where(~F.col("coluna").isin(list(REPORT_HEADERS))).distinct()


def filing_delays(lines: DataFrame) -> DataFrame:
    """``archive, member, ano_exercicio, recebido, dias_apos_exercicio`` per report file.

    ``recebido`` is the file's arrival time and ``dias_apos_exercicio`` the
    whole days between the end of its fiscal year (1 January of the next
    year, UTC) and that arrival, so late filers stand out.
    """
    arrived = report_members(lines).groupBy(*FILE_KEY).agg(F.min("received_at").alias("recebido"))
    years = preamble_years(lines)
    joined = arrived.join(years, FILE_KEY, "inner")
    # Epoch seconds, so the count does not depend on the session time zone.
    year_end = F.unix_seconds(
        F.make_timestamp(F.col("ano_exercicio") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    )
    days = F.floor((F.unix_seconds("recebido") - year_end) / F.lit(86400)).cast("int")
    return joined.select(*FILE_KEY, "ano_exercicio", "recebido", days.alias("dias_apos_exercicio"))
