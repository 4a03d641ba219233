"""Named reports over the spending ledger.

Each function takes ``(spark, root)``, reads the tables of ``root`` and
returns a lazy DataFrame with the report's columns. ``root`` may also be a
``LedgerInputs``, so a job can run many reports over one ledger while its
deflator and complete years are computed once. Reports in constant money
use the December price index with the latest fiscal year as base; reports
over "complete years" keep the years in which all states filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.operators import coverage, indicators, outliers, profile, quality, shares, totals
from erario.operators.deflation import year_bounds as _year_bounds
from erario.plans.inputs import LedgerInputs
from erario.schema import FOCUS_ENTITY, FOCUS_FUNCTIONS, HEALTH


def _inputs(spark: SparkSession, root) -> LedgerInputs:
    return LedgerInputs.of(spark, root)


# --- coverage -------------------------------------------------------------


def completeness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct filing states per fiscal year."""
    return coverage.completeness(_inputs(spark, root).ledger)


def complete_years(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal years in which all 26 states filed."""
    return coverage.complete_years(_inputs(spark, root).ledger)


def always_reporting(spark: SparkSession, root: str) -> DataFrame:
    """Cities that filed in every fiscal year of the ledger."""
    return coverage.always_reporting(_inputs(spark, root).ledger)


def missing_filers(spark: SparkSession, root: str) -> DataFrame:
    """Entities that filed the year before the latest but not yet the latest."""
    return coverage.missing_filers(_inputs(spark, root).ledger)


def filing_history(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: years filed, first and last year, and gaps."""
    return coverage.filing_history(_inputs(spark, root).ledger)


def entities_per_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Filing entities and ledger rows per state and year."""
    return coverage.entities_per_state_year(_inputs(spark, root).ledger)


def municipality_names(spark: SparkSession, root: str) -> DataFrame:
    """City name of each distinct filer name."""
    return coverage.municipality_names(_inputs(spark, root).ledger)


def namesake_entities(spark: SparkSession, root: str) -> DataFrame:
    """City names shared by more than one entity code."""
    return coverage.namesake_entities(_inputs(spark, root).ledger)


# --- deflation ------------------------------------------------------------


def year_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last fiscal year; the last is the base year of real values."""
    return _year_bounds(_inputs(spark, root).ledger)


def deflator(spark: SparkSession, root: str) -> DataFrame:
    """One deflation factor per year, relative to the latest ledger year."""
    return _inputs(spark, root).deflator.frame(spark)


# --- classification and quality --------------------------------------------


def account_classification(spark: SparkSession, root: str) -> DataFrame:
    """Codes and canonical names derived from each distinct account text."""
    i = _inputs(spark, root)
    return quality.account_classification(i.ledger, i.catalog)


def function_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Ledger function names that disagree with the catalog."""
    i = _inputs(spark, root)
    return quality.function_name_mismatch(i.ledger, i.catalog)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ledger keys held by more than one row."""
    return quality.duplicate_keys(_inputs(spark, root).ledger)


def hierarchy_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Function amounts against the sum of their subfunctions and residual."""
    return quality.hierarchy_consistency(_inputs(spark, root).ledger)


def stage_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that paid more than they committed."""
    return quality.stage_order_check(_inputs(spark, root).ledger)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every failure of the ledger against the data contract."""
    return quality.validation_report(_inputs(spark, root).ledger)


# --- frequencies -----------------------------------------------------------


def category_frequency(spark: SparkSession, root: str, column: str = "nome_funcao") -> DataFrame:
    """Rows per function name and their share of all rows."""
    return shares.category_frequency(_inputs(spark, root).ledger, column)


def top_categories(spark: SparkSession, root: str, column: str = "nome_subfuncao", n: int = 15) -> DataFrame:
    """The 15 most frequent subfunction names."""
    return shares.top_categories(_inputs(spark, root).ledger, column, n)


# --- yearly totals -----------------------------------------------------------


def nominal_vs_real(spark: SparkSession, root: str) -> DataFrame:
    """Paid totals per complete year over all account levels (money counted several times)."""
    return totals.nominal_vs_real(_inputs(spark, root).complete_gold())


def nominal_vs_real_functions(spark: SparkSession, root: str) -> DataFrame:
    """Paid totals per complete year, counted once at function level."""
    return totals.nominal_vs_real(_inputs(spark, root).complete_gold(), function_level=True)


def real_totals_billions(spark: SparkSession, root: str) -> DataFrame:
    """Yearly paid totals (all levels, as published) in billions."""
    return totals.in_billions(nominal_vs_real(spark, _inputs(spark, root)))


def real_paid_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of real paid function-level spending."""
    t = nominal_vs_real_functions(spark, _inputs(spark, root)).select("ano_exercicio", "total_real")
    return totals.year_over_year(t, "total_real")


def function_trend(spark: SparkSession, root: str) -> DataFrame:
    """Nominal and real paid spending per function and complete year."""
    return totals.function_trend(_inputs(spark, root).complete_gold())


def function_real_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of real paid spending per function."""
    t = function_trend(spark, _inputs(spark, root)).select("ano_exercicio", "cod_funcao", "total_real")
    return totals.year_over_year(t, "total_real", by=("cod_funcao",))


def stage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Real spending per stage over complete years (all levels, as published)."""
    return totals.stage_totals(_inputs(spark, root).complete_gold())


def stage_totals_once(spark: SparkSession, root: str) -> DataFrame:
    """Real spending per stage over complete years, money and inhabitants counted once."""
    return totals.stage_totals(_inputs(spark, root).complete_gold(), level="function", population="entity_year")


def steady_filers_trend(spark: SparkSession, root: str) -> DataFrame:
    """Real spending per year and function of the entities that filed in every year."""
    i = _inputs(spark, root)
    return totals.steady_filers_trend(i.gold(), coverage.steady_filers(i.ledger))


def unaccounted_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Money committed but neither paid nor carried over to the next year."""
    return totals.unaccounted_commitments(_inputs(spark, root).ledger)


def spending_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose paid spending per inhabitant lies far outside that of their peers."""
    return outliers.spending_outliers(_inputs(spark, root).ledger)


def function_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Paid real spending per inhabitant by function (as published)."""
    return totals.function_per_capita(_inputs(spark, root).complete_gold())


def top_functions(spark: SparkSession, root: str) -> DataFrame:
    """The three functions with the highest mean per-capita paid spending."""
    return totals.top_functions(function_per_capita(spark, _inputs(spark, root)), 3)


def per_capita_by_function_year(spark: SparkSession, root: str) -> DataFrame:
    """Per-capita paid spending by function and year, each entity counted once."""
    i = _inputs(spark, root)
    return totals.per_capita_by_function_year(i.complete_gold(), i.complete())


def per_capita_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of entities' per-capita spending."""
    return totals.per_capita_quantiles(_inputs(spark, root).complete_gold())


def top_entities_per_function(spark: SparkSession, root: str) -> DataFrame:
    """Five entities with the highest per-capita paid spending per function and year."""
    return totals.top_entities_per_function(_inputs(spark, root).complete_gold(), 5)


def carryover_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Carried-over over committed real spending per complete year and function."""
    return indicators.carryover_by_year(_inputs(spark, root).complete_gold())


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Committed, verified and paid real spending per complete year and function, with conversion rates."""
    return indicators.stage_funnel(_inputs(spark, root).complete_gold())


def state_totals(spark: SparkSession, root: str) -> DataFrame:
    """Committed and paid real function-level spending per state and year."""
    return indicators.state_totals(_inputs(spark, root).gold())


def entity_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accounts filed and nominal committed and paid spending per entity and year."""
    return indicators.entity_year_summary(_inputs(spark, root).ledger)


def execution_rate_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Nominal paid over committed per entity, year and function."""
    return indicators.execution_rate_by_entity(_inputs(spark, root).ledger)


def function_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each function's share of an entity's paid function-level spending."""
    return shares.function_share_of_total(_inputs(spark, root).ledger)


def subfunction_share_all(spark: SparkSession, root: str) -> DataFrame:
    """Each subfunction's share of its function's paid real spending."""
    return shares.subfunction_share_all(_inputs(spark, root).complete_gold())


def subfunction_share_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Each subfunction's share, by code, of its function's paid real spending."""
    return shares.subfunction_share_all(_inputs(spark, root).complete_gold(), by="cod_subfuncao")


def wide_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The whole gold ledger with one real amount column per stage."""
    return indicators.wide_ledger(_inputs(spark, root).gold())


# --- health, education and culture ----------------------------------------------


def stage_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide real amounts by stage for health, education and culture in complete years."""
    return indicators.stage_pivot(_inputs(spark, root).complete_gold(), FOCUS_FUNCTIONS)


def _pivot(spark: SparkSession, root) -> DataFrame:
    return stage_pivot(spark, _inputs(spark, root))


def execution_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of committed spending paid, per year and function (the flagship report)."""
    return indicators.execution_rate(_pivot(spark, root))


def payment_vs_carryover(spark: SparkSession, root: str) -> DataFrame:
    """Paid and carried-over amounts as fractions of committed, per city and function."""
    return indicators.payment_vs_carryover(_pivot(spark, root))


def payment_ranking(spark: SparkSession, root: str, function: str = HEALTH) -> DataFrame:
    """Cities ranked by health payment index, with labels for display."""
    return indicators.payment_ranking(payment_vs_carryover(spark, _inputs(spark, root)), function)


def payment_ranking_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Payment-index ranks of cities for health, education and culture."""
    return indicators.payment_ranking_by_function(payment_vs_carryover(spark, _inputs(spark, root)), FOCUS_FUNCTIONS)


def entity_per_capita(spark: SparkSession, root: str, function: str = HEALTH) -> DataFrame:
    """Real health spending paid per inhabitant, by city and year."""
    return indicators.entity_per_capita(_pivot(spark, root), (function,))


def focus_vs_peers(spark: SparkSession, root: str, focus_entity: int = FOCUS_ENTITY, function: str = HEALTH) -> DataFrame:
    """One city's per-capita health spending against the mean of the others."""
    i = _inputs(spark, root)
    per_capita = indicators.entity_per_capita(indicators.stage_pivot(i.complete_gold()), (function,))
    focus = indicators.focus_municipality(i.ledger, focus_entity)
    return indicators.focus_vs_peers(per_capita, focus)


def focus_vs_peers_by_function(spark: SparkSession, root: str, focus_entity: int = FOCUS_ENTITY) -> DataFrame:
    """The focus comparison for health, education and culture at once."""
    i = _inputs(spark, root)
    pivot = indicators.stage_pivot(i.complete_gold(), FOCUS_FUNCTIONS)
    per_capita = indicators.entity_per_capita(pivot, FOCUS_FUNCTIONS, by_function=True)
    focus = indicators.focus_municipality(i.ledger, focus_entity)
    return indicators.focus_vs_peers(per_capita, focus, by_function=True)


def subfunction_share(spark: SparkSession, root: str, function: str = HEALTH) -> DataFrame:
    """Share of each health subfunction in the year's paid real health spending."""
    return shares.subfunction_share(_pivot(spark, root), (function,))


def subfunction_share_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Subfunction shares for health, education and culture at once."""
    return shares.subfunction_share(_pivot(spark, root), FOCUS_FUNCTIONS, by_function=True)



# --- profiles --------------------------------------------------------------------


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Approximate profile of every ledger column."""
    return profile.profile_summary(_inputs(spark, root).ledger)


def profile_describe(spark: SparkSession, root: str) -> DataFrame:
    """Exact descriptive profile of every ledger column."""
    return profile.profile_describe(_inputs(spark, root).ledger)
