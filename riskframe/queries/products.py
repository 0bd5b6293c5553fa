"""Queries on the covers requested in applications and held by clients."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.lapse.coverage import snapshot
from riskframe.operators.grouping import all_not_null
from riskframe.operators.statistics import with_approx_deciles
from riskframe.queries.applications import APPLICATIONS_SQL
from riskframe.queries.coverage import COVERAGE_SNAPSHOT_SQL
from riskframe.queries.parameters import RUN_DATE
from riskframe.queries.rates import (
    EXPAND_CODE_ALIASES_SQL,
    EXTEND_FACTOR_CURVE_SQL,
    RATE_SHEET_LOAD_SQL,
)
from riskframe.rates import ExposureFactors, RateCard
from riskframe.session import run_concurrently
from riskframe.sources.extracts import Extracts
from riskframe.underwriting import baskets, products
from riskframe.underwriting.applications import (
    APPLICATION_KEY,
    get_current_applications,
)


def _load_applications(extracts: Extracts) -> DataFrame:
    return products.materialize_with_basic_component(
        get_current_applications(extracts), extracts.components
    )


def _load_applications_and_covers(
    extracts: Extracts, distinct: bool = True
) -> tuple[DataFrame, DataFrame]:
    applications = _load_applications(extracts)
    rates = RateCard(extracts.product_sheets)
    return applications, products.build_life_covers(
        applications, extracts.components, rates, distinct
    )


def _load_exposure_inputs(
    extracts: Extracts,
) -> tuple[DataFrame, DataFrame, ExposureFactors]:
    rates = RateCard(extracts.product_sheets)
    loaders = [lambda: _load_applications(extracts), rates.exposure_factors]
    applications, factors = run_concurrently(extracts.spark, loaders)
    return (
        applications,
        products.build_life_covers(applications, extracts.components, rates),
        factors,
    )


def total_sum_assured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each application's sum assured over riders and, for the main life, the basic cover."""
    extracts = Extracts(spark, data_dir)
    applications = products.with_basic_component(
        get_current_applications(extracts), extracts.components
    )
    totals = products.with_total_sum_assured(applications, extracts.components)
    return totals.select(*APPLICATION_KEY, "total_sa")


TOTAL_SUM_ASSURED_SQL = f"""
SELECT proposal_num, life_seq, if(basic_component_id IS NULL, NULL,
    (SELECT coalesce(sum(sum_assured), 0) FROM components c WHERE c.la_info_id = a.la_info_id)
    + if(life_seq = 1,
        (SELECT sum_assured FROM components WHERE component_id = basic_component_id), 0)
) AS total_sa
FROM ({APPLICATIONS_SQL}) a
"""


def component_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's distinct covers with product codes and marketing types."""
    ledger = products.build_component_ledger(
        *_load_applications_and_covers(Extracts(spark, data_dir))
    )
    cover_cols = ("component_code", "sum_assured", "premium_term")
    return ledger.select(
        *APPLICATION_KEY, *cover_cols, "frequence", "pmkt_component_type"
    )


COMPONENT_LEDGER_SQL = f"""
WITH apps AS ({APPLICATIONS_SQL}), entries AS ({RATE_SHEET_LOAD_SQL}),
covers AS (
    SELECT proposal_num, life_seq, component_code AS sold, sum_assured, premium_term, frequence
    FROM apps JOIN components USING (la_info_id)
    UNION
    SELECT proposal_num, life_seq, component_code, sum_assured, premium_term, frequence
    FROM apps JOIN components ON component_id = basic_component_id
)
SELECT proposal_num, life_seq, coalesce(i.productcode, sold) AS component_code, sum_assured,
    premium_term, frequence, m.pmkt_component_type
FROM covers
LEFT JOIN entries i ON i.sheet = 'product_index' AND i.entry = sold
LEFT JOIN entries m ON m.sheet = 'marketing_types' AND m.entry = coalesce(i.productcode, sold)
WHERE sold IS NOT NULL
"""


def weighted_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's factor-weighted sum assured across its covers."""
    exposures = products.with_weighted_exposure(
        *_load_exposure_inputs(Extracts(spark, data_dir))
    )
    return exposures.select(*APPLICATION_KEY, "manually_uab")


_RATED_LEDGER_SQL = f"""
SELECT *, regexp_matches(component_code, 'OPW[0-9]|UCW[0-9]|DSR[0-9]') AS special,
    CASE WHEN NOT special THEN factor_2 * sum_assured
        WHEN component_code = 'OPW7' THEN factor_pow7 * frequence * sum_assured
        ELSE factor_others * frequence * sum_assured END AS amount
FROM ({COMPONENT_LEDGER_SQL})
LEFT JOIN ({EXTEND_FACTOR_CURVE_SQL}) ON benefit_term = premium_term
LEFT JOIN ({EXPAND_CODE_ALIASES_SQL}) ON code = component_code
"""

WEIGHTED_EXPOSURE_SQL = f"""
SELECT proposal_num, life_seq, manually_uab
FROM ({APPLICATIONS_SQL})
LEFT JOIN (
    SELECT proposal_num, life_seq, coalesce(sum(amount), 0) AS manually_uab
    FROM ({_RATED_LEDGER_SQL}) GROUP BY proposal_num, life_seq
) USING (proposal_num, life_seq)
"""


def unrated_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sold covers that are silently excluded from weighted exposure, with the reason."""
    applications, covers, factors = _load_exposure_inputs(Extracts(spark, data_dir))
    return products.find_unrated_covers(
        products.build_component_ledger(applications, covers), factors
    )


UNRATED_COMPONENTS_SQL = f"""
SELECT component_code,
    CASE WHEN special AND benefit_term IS NULL THEN 'no_term_factor'
        WHEN NOT special AND code IS NULL THEN 'no_code_factor'
        WHEN sum_assured IS NULL THEN 'no_amount' ELSE 'no_frequence' END AS reason,
    count(*) AS ledger_rows, count(DISTINCT (proposal_num, life_seq)) AS applications,
    coalesce(sum(sum_assured), 0) AS sum_assured
FROM ({_RATED_LEDGER_SQL}) WHERE amount IS NULL GROUP BY 1, 2
"""


def approx_exposure_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket applications with covers into approximate deciles of weighted exposure."""
    exposures = weighted_exposure(spark, data_dir).where(all_not_null("manually_uab"))
    return with_approx_deciles(exposures, "manually_uab")


def health_product_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each application's marketing types and flag health or critical illness products."""
    extracts = Extracts(spark, data_dir)
    applications = products.with_marketing_types(
        *_load_applications_and_covers(extracts, distinct=False)
    )
    return applications.select(*APPLICATION_KEY, "pmkt_component_type", "ds_ps_ismedci")


HEALTH_PRODUCT_FLAG_SQL = f"""
SELECT proposal_num, life_seq, listed AS pmkt_component_type,
    regexp_matches(listed, 'CI|Health')::INT AS ds_ps_ismedci
FROM ({APPLICATIONS_SQL})
LEFT JOIN (
    SELECT proposal_num, life_seq,
        string_agg(DISTINCT pmkt_component_type, ',' ORDER BY pmkt_component_type) AS listed
    FROM ({COMPONENT_LEDGER_SQL}) GROUP BY proposal_num, life_seq
) USING (proposal_num, life_seq)
"""


def application_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product combination requested in each application."""
    baskets_df = baskets.with_basket(
        *_load_applications_and_covers(Extracts(spark, data_dir)), how="inner"
    )
    return baskets_df.select(*APPLICATION_KEY, "basket", "cover_count")


APPLICATION_BASKETS_SQL = f"""
SELECT proposal_num, life_seq, string_agg(component_code, ',' ORDER BY component_code) AS basket,
    count(*) AS cover_count
FROM ({COMPONENT_LEDGER_SQL}) GROUP BY proposal_num, life_seq
"""


def approx_frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product combinations that account for approximately 1% or more of applications."""
    return baskets.find_frequent_baskets(application_baskets(spark, data_dir))


def client_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all covers held by each insured client in the latest snapshot."""
    baskets_df = baskets.build_client_baskets(
        snapshot(Extracts(spark, data_dir).coverages, RUN_DATE)
    )
    return baskets_df.select("client_code", "basket", "cover_count")


CLIENT_BASKETS_SQL = f"""
SELECT lifcnum AS client_code, string_agg(crtable, ',' ORDER BY crtable) AS basket,
    count(*) AS cover_count
FROM ({COVERAGE_SNAPSHOT_SQL}) WHERE lifcnum IS NOT NULL GROUP BY lifcnum
"""
