"""Queries on the product and factor sheets."""

from pyspark.sql import DataFrame, SparkSession

from riskframe import rates
from riskframe.sources.extracts import Extracts


def rate_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four manually maintained sheets, cleaned and deduplicated to one row per entry."""
    return rates.union_sheet_entries(Extracts(spark, data_dir).product_sheets)


RATE_SHEET_LOAD_SQL = """
SELECT sheet, entry, productcode, pmkt_component_type, factor_2, factor_pow7, factor_others,
    source_rows
FROM (
    SELECT sheet, code AS entry, max(productcode) AS productcode, count(*) AS source_rows
    FROM product_sheets
    WHERE sheet = 'product_index' AND code IS NOT NULL AND productcode IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT sheet, code AS entry, max(pmkt_component_type) AS pmkt_component_type,
        count(*) AS source_rows
    FROM product_sheets
    WHERE sheet = 'marketing_types' AND code IS NOT NULL AND pmkt_component_type IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT sheet, code AS entry, max(factor_2) AS factor_2, count(*) AS source_rows
    FROM product_sheets
    WHERE sheet = 'code_factors' AND code IS NOT NULL AND factor_2 IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT sheet, benefit_term::TEXT AS entry, max(factor_pow7) AS factor_pow7,
        max(factor_others) AS factor_others, count(*) AS source_rows
    FROM product_sheets
    WHERE sheet = 'term_factors' AND benefit_term + factor_pow7 + factor_others IS NOT NULL
    GROUP BY ALL
)
"""


def extend_factor_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate both term-factor curves to benefit terms 48-77 with least-squares cubic fits."""
    return rates.build_term_factor_curve(Extracts(spark, data_dir).product_sheets)


# Fit by projecting onto polynomials p1 to p3, orthogonalized over the observed points (weight w = 1).
EXTEND_FACTOR_CURVE_SQL = """
WITH points AS (
    SELECT benefit_term AS x, factor_pow7 AS y, factor_others AS z, 1 AS w
    FROM product_sheets
    WHERE sheet = 'term_factors' AND benefit_term + factor_pow7 + factor_others IS NOT NULL
), terms AS (
    FROM points
    UNION ALL
    SELECT x::INT, 0, 0, 0 FROM range(48, 78) r(x)
    WHERE x NOT IN (SELECT x FROM points) AND (SELECT count(DISTINCT x) FROM points) >= 4
), linear AS (
    SELECT *, x - sum(w * x) OVER () / sum(w) OVER () AS p1 FROM terms
), quadratic AS (
    SELECT *, p1 ^ 2 - sum(w * p1 ^ 2) OVER () / sum(w) OVER ()
        - p1 * sum(w * p1 ^ 3) OVER () / sum(w * p1 ^ 2) OVER () AS p2
    FROM linear
), cubic AS (
    SELECT *, p1 * p2 - p2 * sum(w * p1 * p2 ^ 2) OVER () / sum(w * p2 ^ 2) OVER ()
        - p1 * sum(w * p2 ^ 2) OVER () / sum(w * p1 ^ 2) OVER () AS p3
    FROM quadratic
), fitted AS (
    SELECT x, w,
        if(w = 1, y, sum(y) OVER () / sum(w) OVER ()
            + p1 * sum(y * p1) OVER () / sum(w * p1 ^ 2) OVER ()
            + p2 * sum(y * p2) OVER () / sum(w * p2 ^ 2) OVER ()
            + p3 * sum(y * p3) OVER () / sum(w * p3 ^ 2) OVER ()) AS y_fit,
        if(w = 1, z, sum(z) OVER () / sum(w) OVER ()
            + p1 * sum(z * p1) OVER () / sum(w * p1 ^ 2) OVER ()
            + p2 * sum(z * p2) OVER () / sum(w * p2 ^ 2) OVER ()
            + p3 * sum(z * p3) OVER () / sum(w * p3 ^ 2) OVER ()) AS z_fit
    FROM cubic
)
SELECT x AS benefit_term, max(y_fit) AS factor_pow7, max(z_fit) AS factor_others,
    1 - w AS predicted
FROM fitted GROUP BY x, w
"""


def expand_code_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposure factor under both its contract type and its product code."""
    return rates.code_factors_with_aliases(Extracts(spark, data_dir).product_sheets)


EXPAND_CODE_ALIASES_SQL = f"""
WITH entries AS ({RATE_SHEET_LOAD_SQL}),
own AS (SELECT entry AS code, factor_2 FROM entries WHERE sheet = 'code_factors'),
pairs AS (
    SELECT entry AS giver, productcode AS taker FROM entries WHERE sheet = 'product_index'
    UNION SELECT productcode, entry FROM entries WHERE sheet = 'product_index'
)
SELECT code, factor_2, 0 AS is_alias FROM own
UNION ALL
SELECT taker, max(factor_2), 1 FROM pairs JOIN own ON code = giver
WHERE taker NOT IN (SELECT code FROM own)
GROUP BY taker
"""
