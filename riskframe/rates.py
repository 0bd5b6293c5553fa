"""Deduplicated lookup tables built from the manually maintained product and factor sheets."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.curves import fit_polynomials
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import can_broadcast
from riskframe.session import run_concurrently
from riskframe.sources.literals import literal_table
from riskframe.sources.schemas import DOUBLE, INT, schema
from riskframe.sources.scratch import materialize

TERM_FACTORS = ("factor_pow7", "factor_others")

# Sheet name -> (key column, value columns).
SHEETS = {
    "product_index": ("code", ("productcode",)),
    "marketing_types": ("code", ("pmkt_component_type",)),
    "code_factors": ("code", ("factor_2",)),
    "term_factors": ("benefit_term", TERM_FACTORS),
}

# Benefit terms, in years, that are sold but exceed the range of the term factor sheet.
EXTENDED_TERMS = range(48, 78)
CURVE_DEGREE = 3


@dataclass(frozen=True)
class ExposureFactors:
    """Coverage weighting lookups, by term (see :func:`build_term_factor_curve`) and by code."""

    by_term: DataFrame
    by_code: DataFrame


def filter_complete_rows(sheets: DataFrame, *names: str) -> DataFrame:
    """Return rows from the named sheets whose key and value columns are all non-null."""
    conditions = (
        (F.col("sheet") == name) & all_not_null(SHEETS[name][0], *SHEETS[name][1])
        for name in names
    )
    return sheets.where(reduce(or_, conditions))


def sheet(sheets: DataFrame, name: str) -> DataFrame:
    """Return one sheet as a lookup table, deduplicated by taking the maximum values per key."""
    key_col, value_cols = SHEETS[name]
    return (
        filter_complete_rows(sheets, name)
        .groupBy(key_col)
        .agg(*(F.max(c).alias(c) for c in value_cols))
    )


def union_sheet_entries(sheets: DataFrame) -> DataFrame:
    """Combine every :func:`sheet` lookup into one table, with a source row count per key."""
    key_exprs, max_exprs = [], []
    for name, (key_col, value_cols) in SHEETS.items():
        in_sheet = F.col("sheet") == name
        key_exprs.append(F.when(in_sheet, F.col(key_col).cast("string")))
        max_exprs += [F.max(F.when(in_sheet, F.col(c))).alias(c) for c in value_cols]
    return (
        filter_complete_rows(sheets, *SHEETS)
        .groupBy("sheet", F.coalesce(*key_exprs).alias("entry"))
        .agg(*max_exprs, F.count("*").alias("source_rows"))
    )


def build_term_factor_curve(
    sheets: DataFrame, extended_terms: range = EXTENDED_TERMS
) -> DataFrame:
    """Extrapolate the term factors to ``extended_terms`` using least-squares cubic fits.

    Terms listed in the sheet keep their original factors and have ``predicted`` = 0.
    """
    points_df = filter_complete_rows(sheets, "term_factors").select(
        "benefit_term", *TERM_FACTORS
    )
    curves = fit_polynomials(points_df, "benefit_term", TERM_FACTORS, CURVE_DEGREE)
    predictions_df = literal_table(
        sheets.sparkSession,
        [
            (term, *(float(c(term)) for c in curves.values()))
            for term in extended_terms
            if curves
        ],
        schema(benefit_term=INT, factor_pow7=DOUBLE, factor_others=DOUBLE),
    )
    return _merge_with_precedence(
        points_df, predictions_df, "benefit_term", "predicted"
    )


def code_factors_with_aliases(sheets: DataFrame) -> DataFrame:
    """Return exposure factors for each code and its aliases in the product index.

    A code's own factor takes precedence over inherited ones. Aliases are not transitive.
    """
    factors_df = sheet(sheets, "code_factors")
    bidirectional_pairs = F.array(
        F.struct(F.col("code"), F.col("productcode").alias("partner")),
        F.struct(F.col("productcode").alias("code"), F.col("code").alias("partner")),
    )
    pairs_df = sheet(sheets, "product_index").select(F.inline(bidirectional_pairs))
    alias_df = pairs_df.join(factors_df, "code").select(
        F.col("partner").alias("code"), "factor_2"
    )
    return _merge_with_precedence(factors_df, alias_df, "code", "is_alias")


class RateCard:
    """Sheet lookups for joining to large tables, broadcast when the row count is small enough.

    Each lookup has at most a few rows per source row, so a single count bounds them all. Above
    the broadcast threshold, they are joined without a broadcast hint.
    """

    def __init__(self, sheets: DataFrame) -> None:
        self._small = can_broadcast(sheets)
        # Coalesce small sheets to one partition so they can be cleaned without a shuffle.
        self._sheets = sheets.coalesce(1) if self._small else sheets

    @property
    def product_index(self) -> DataFrame:
        """Lookup from contract type ``code`` to ``productcode``."""
        return self._for_joining(sheet(self._sheets, "product_index"))

    @property
    def marketing_types(self) -> DataFrame:
        """Lookup from ``code`` to ``pmkt_component_type``."""
        return self._for_joining(sheet(self._sheets, "marketing_types"))

    def exposure_factors(self) -> ExposureFactors:
        """Materialize the factor lookups up front so they do not block the large joins."""
        steps = [
            lambda: materialize(build_term_factor_curve(self._sheets), "term-factors"),
            lambda: materialize(
                code_factors_with_aliases(self._sheets), "code-factors"
            ),
        ]
        materialized_dfs = run_concurrently(self._sheets.sparkSession, steps)
        return ExposureFactors(*map(self._for_joining, materialized_dfs))

    def _for_joining(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self._small else df


def _merge_with_precedence(
    primary_df: DataFrame, fallback_df: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    """Take per-key maximums from ``primary_df``, else from ``fallback_df`` (``flag_col`` = 1)."""
    value_cols = [name for name in primary_df.columns if name != key_col]
    is_primary = F.col(flag_col) == 0
    return (
        primary_df.withColumn(flag_col, F.lit(0))
        .unionByName(fallback_df.withColumn(flag_col, F.lit(1)))
        .groupBy(key_col)
        .agg(
            *(
                F.coalesce(F.max(F.when(is_primary, F.col(c))), F.max(c)).alias(c)
                for c in value_cols
            ),
            F.min(flag_col).alias(flag_col),
        )
    )
