"""Product features per application: covers, sum assured, weighted exposure and marketing types."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.functions.text import contains_any
from riskframe.functions.values import or_zero, total
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import lookup
from riskframe.rates import ExposureFactors, RateCard
from riskframe.sources.scratch import materialize
from riskframe.underwriting.applications import APPLICATION_KEY
from riskframe.underwriting.baskets import basket_columns_from_codes

# Waiver and disability riders, which pay per premium and are weighted by their term.
TERM_RATED_CODE_PATTERN = "(OPW|UCW|DSR)[0-9]"
# The only term-rated rider with its own factor curve.
OWN_CURVE_CODE = "OPW7"
# Marketing type substrings that indicate critical-illness or health cover.
HEALTH_TYPES = ("CI", "Health")

_EXPOSURE_COLUMNS = ("exposure_per_payment", "exposure_outright")
_COVER_COLUMNS = ("component_code", "sum_assured", "premium_term")
BASIC_COLUMNS = tuple(f"basic_{name}" for name in _COVER_COLUMNS)


def with_basic_component(applications: DataFrame, components: DataFrame) -> DataFrame:
    """Add the code, sum assured and premium term of the proposal's basic component."""
    basic_components = components.select(
        *(
            F.col(name).alias(f"basic_{name}")
            for name in ("component_id", *_COVER_COLUMNS)
        )
    )
    return lookup(applications, basic_components, "basic_component_id")


def materialize_with_basic_component(
    applications: DataFrame, components: DataFrame, *extra_columns: str
) -> DataFrame:
    """Materialize :func:`with_basic_component`, keeping this module's inputs and ``extra_columns``.

    Covers are derived from the applications and then joined back to them, which would otherwise
    compute the applications twice.
    """
    required_columns = (
        *APPLICATION_KEY,
        "la_info_id",
        "frequence",
        "basic_component_id",
        *BASIC_COLUMNS,
    )
    enriched_applications = with_basic_component(applications, components)
    return materialize(
        enriched_applications.select(*required_columns, *extra_columns), "applications"
    )


def with_total_sum_assured(applications: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``total_sa``: the riders' sum assured plus, for the main life, the basic sum assured.

    Apply :func:`with_basic_component` first. The total is null if the proposal has no basic
    component ID, or for the main life if the basic sum assured is null.
    """
    rider_totals = (
        components.where(all_not_null("la_info_id"))
        .groupBy("la_info_id")
        .agg(F.sum("sum_assured").alias("rider_sa"))
    )
    basic_sa = F.when(F.col("life_seq") == 1, F.col("basic_sum_assured")).otherwise(0)
    total_sa = F.when(
        all_not_null("basic_component_id"), or_zero("rider_sa") + basic_sa
    )
    enriched_applications = applications.join(rider_totals, "la_info_id", "left")
    return enriched_applications.select(
        *applications.columns, total_sa.alias("total_sa")
    )


def build_life_covers(
    applications: DataFrame,
    components: DataFrame,
    rates: RateCard,
    distinct: bool = True,
    by_life: bool = False,
) -> DataFrame:
    """Build the distinct covers per ``la_info_id``: its riders and the proposal's basic component.

    ``applications`` must come from :func:`with_basic_component`. Contract types are mapped to
    product codes only after deduplication. Riders already have a life ID, so they need no join;
    riders of superseded lives are dropped when a result is joined back to the applications.

    Set ``distinct=False`` to avoid a shuffle where duplicates are harmless, as for marketing types.
    ``by_life`` keeps only the lives in ``applications`` and leaves the covers partitioned and sorted
    by life, so :func:`with_product_features` can reuse that shuffle.
    """
    riders = components.select("la_info_id", *_COVER_COLUMNS)
    basic_components = applications.select("la_info_id", *BASIC_COLUMNS)
    covers = riders.union(basic_components).where(
        all_not_null("la_info_id", "component_code")
    )
    if by_life:
        life_ids = applications.select("la_info_id").distinct()
        covers = covers.join(life_ids.hint("merge"), "la_info_id")
    if distinct:
        covers = _deduplicate_by_life(covers) if by_life else covers.distinct()
    return (
        _lookup_by_component_code(covers, rates.product_index)
        .withColumn("component_code", F.coalesce("productcode", "component_code"))
        .transform(_lookup_by_component_code, rates.marketing_types)
        .select("la_info_id", *_COVER_COLUMNS, "pmkt_component_type")
    )


def build_component_ledger(applications: DataFrame, covers: DataFrame) -> DataFrame:
    """Join ``covers`` to their application's key and ``frequence`` (payments per year)."""
    application_details = applications.select(
        "la_info_id", *APPLICATION_KEY, "frequence"
    )
    return lookup(covers, application_details, "la_info_id", "inner")


def with_factors(covers: DataFrame, factors: ExposureFactors) -> DataFrame:
    """Add each cover's exposure ``factor``: by premium term if ``term_rated``, else by code."""
    term_factors = factors.by_term.withColumnRenamed("benefit_term", "premium_term")
    code = F.col("component_code")
    factor = (
        F.when(code == OWN_CURVE_CODE, F.col("factor_pow7"))
        .when(F.col("term_rated"), F.col("factor_others"))
        .otherwise(F.col("factor_2"))
    )
    weighted_sa = F.col("factor") * F.col("sum_assured")
    return (
        lookup(covers, term_factors, "premium_term")
        .transform(_lookup_by_component_code, factors.by_code)
        .withColumn("term_rated", code.rlike(TERM_RATED_CODE_PATTERN))
        .select(*covers.columns, "term_rated", factor.alias("factor"))
        .withColumns(
            {
                "exposure_per_payment": F.when(F.col("term_rated"), weighted_sa),
                "exposure_outright": F.when(~F.col("term_rated"), weighted_sa),
            }
        )
    )


def with_weighted_exposure(
    applications: DataFrame, covers: DataFrame, factors: ExposureFactors
) -> DataFrame:
    """Add ``manually_uab``, the factor-weighted sum assured; null only if there are no covers.

    Covers with no factor or amount contribute 0; :func:`find_unrated_covers` lists them.
    """
    exposure_totals = (
        with_factors(covers, factors).groupBy("la_info_id").agg(*_exposure_agg_exprs())
    )
    return _with_total_exposure(
        applications.join(exposure_totals, "la_info_id", "left")
    )


def with_marketing_types(applications: DataFrame, covers: DataFrame) -> DataFrame:
    """Add the sorted list of marketing types and the ``ds_ps_ismedci`` flag for health or CI cover.

    Both are null if no type is known.
    """
    marketing_types = covers.groupBy("la_info_id").agg(*_marketing_agg_exprs())
    return applications.join(marketing_types, "la_info_id", "left")


def with_product_features(
    applications: DataFrame,
    covers: DataFrame,
    factors: ExposureFactors,
    basket: bool = True,
) -> DataFrame:
    """Add weighted exposure, marketing types and optional basket columns in one pass over covers.

    A window reuses the covers' existing sort order. An aggregation that collects lists would sort
    them again, and once more to merge its partial results.
    """
    life_window = Window.partitionBy("la_info_id")
    cumulative_window = life_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    features = (
        with_factors(covers, factors)
        .select(
            "la_info_id",
            *(
                or_zero(F.sum(name).over(life_window)).alias(name)
                for name in _EXPOSURE_COLUMNS
            ),
            *_marketing_agg_exprs(life_window),
            F.collect_list("component_code").over(life_window).alias("_codes"),
            F.count("*").over(cumulative_window).alias("_number"),
        )
        .where(F.col("_number") == 1)
        .withColumns(basket_columns_from_codes(F.col("_codes")) if basket else {})
        .drop("_codes", "_number")
    )
    return _with_total_exposure(applications.join(features, "la_info_id", "left"))


def find_unrated_covers(ledger: DataFrame, factors: ExposureFactors) -> DataFrame:
    """Summarize ledger covers that silently contribute no weighted exposure, by code and reason."""
    is_term_rated = F.col("term_rated")
    reason = (
        F.when(F.col("factor").isNull() & is_term_rated, "no_term_factor")
        .when(F.col("factor").isNull(), "no_code_factor")
        .when(F.col("sum_assured").isNull(), "no_amount")
        .when(F.col("frequence").isNull() & is_term_rated, "no_frequence")
    )
    return (
        with_factors(ledger, factors)
        .withColumn("reason", reason)
        .where(all_not_null("reason"))
        .groupBy("component_code", "reason")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_distinct("la_info_id").alias("applications"),
            total("sum_assured").alias("sum_assured"),
        )
    )


def _deduplicate_by_life(covers: DataFrame) -> DataFrame:
    """Deduplicate each life's covers. Among tied rows, only the first has rank == row number."""
    cover_window = Window.partitionBy("la_info_id").orderBy(*_COVER_COLUMNS)
    is_first = F.rank().over(cover_window) == F.row_number().over(cover_window)
    return covers.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")


def _lookup_by_component_code(covers: DataFrame, by_code: DataFrame) -> DataFrame:
    return lookup(
        covers, by_code.withColumnRenamed("code", "component_code"), "component_code"
    )


def _exposure_agg_exprs() -> list[Column]:
    return [total(name).alias(name) for name in _EXPOSURE_COLUMNS]


def _with_total_exposure(applications: DataFrame) -> DataFrame:
    annualized_exposure = or_zero(F.col("exposure_per_payment") * F.col("frequence"))
    total_exposure = F.col("exposure_outright") + annualized_exposure
    return applications.withColumn("manually_uab", total_exposure).drop(
        *_EXPOSURE_COLUMNS
    )


def _marketing_agg_exprs(life_window: WindowSpec | None = None) -> list[Column]:
    """Return per-life marketing aggregates. The set is bounded by the marketing sheet's types."""
    is_health_cover = contains_any("pmkt_component_type", HEALTH_TYPES)
    types = F.collect_set("pmkt_component_type")
    has_health_cover = F.max(is_health_cover.cast("int"))
    if life_window:
        types = types.over(life_window)
        has_health_cover = has_health_cover.over(life_window)
    concatenated_types = F.when(
        F.size(types) > 0, F.array_join(F.sort_array(types), ",")
    )
    return [
        concatenated_types.alias("pmkt_component_type"),
        has_health_cover.alias("ds_ps_ismedci"),
    ]
