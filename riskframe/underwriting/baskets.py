"""Baskets: the combination of cover codes that an application asks for or a client holds.

Covers are counted by code first, so what is gathered for one holder is bounded by the product
catalogue, even for an employer with millions of covers. A basket is only spelled out where its text
is asked for, or where its length shows that it could equal another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import lookup


def basket_agg_exprs() -> list[Column]:
    """Aggregates over a holder's (``component_code``, ``covers``) counts: the basket's forms.

    Repartition by holder first. The counts are already as few as they get, and lists that were
    begun before the shuffle would hold one entry each.
    """
    counts = F.sort_array(F.collect_list(F.struct("component_code", "covers")))
    length = F.sum(F.col("covers") * (F.octet_length("component_code") + 1)) - 1
    run = _repeat_code(F.col("component_code"), F.col("covers")).alias("run")
    basket = F.array_join(
        F.sort_array(F.collect_list(F.struct("component_code", run)))["run"], ","
    )
    return [
        counts.alias("basket_counts"),
        length.alias("basket_length"),
        basket.alias("basket"),
        _hash_basket(basket).alias("basket_key"),
        F.sum("covers").alias("cover_count"),
    ]


def basket_columns_from_codes(codes: Column) -> dict[str, Column]:
    """The :func:`basket_columns` but for the counts, from an array with the code of every cover."""
    basket = F.array_join(F.sort_array(codes), ",")
    return {
        "basket_length": F.octet_length(basket).cast("long"),
        "basket": basket,
        "basket_key": _hash_basket(basket),
        "cover_count": F.size(codes).cast("long"),
    }


def with_candidate_basket_keys(held: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``held`` whose basket is as long as one in ``asked``, with its ``basket_key``."""
    lengths = asked.groupBy("basket_length").agg(F.count("*").alias("askers"))
    # A key that depends on both sides cannot be computed before the join has dropped a row.
    runs = F.transform(
        "basket_counts", lambda entry: _repeat_code(entry.component_code, entry.covers)
    )
    key = F.when(F.col("askers") > 0, _hash_basket(F.array_join(runs, ",")))
    comparable = lookup(held, lengths, "basket_length", "inner").withColumn(
        "basket_key", key
    )
    return comparable.drop("askers", "basket_length", "basket_counts")


def baskets(covers: DataFrame, holder: str) -> DataFrame:
    """One row per ``holder``, with its covers' codes sorted and comma-joined, repeats kept."""
    counts = covers.groupBy(holder, "component_code").agg(F.count("*").alias("covers"))
    return counts.repartition(holder).groupBy(holder).agg(*basket_agg_exprs())


def with_basket(
    applications: DataFrame, covers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the basket of each application's life; ``how="inner"`` drops those without covers."""
    return applications.join(baskets(covers, "la_info_id"), "la_info_id", how)


def build_client_baskets(snapshot: DataFrame) -> DataFrame:
    """Each insured client's basket over all their policies in a snapshot, in force or not."""
    held = snapshot.where(all_not_null("lifcnum")).select(
        F.col("lifcnum").alias("client_code"), F.col("crtable").alias("component_code")
    )
    return baskets(held, "client_code")


def find_frequent_baskets(holders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """The baskets of at least about ``min_share`` of the rows, from a frequent-items sketch.

    The sketch is sized so that a count is off by less than a twentieth of the threshold. No
    basket at the threshold is missed, and none below 90% of it is reported.
    """
    reported = int(2 / min_share)
    tracked = int(100 / min_share)
    commonest = F.call_function(
        "approx_top_k", F.col("basket"), F.lit(reported), F.lit(tracked)
    )
    return (
        holders.agg(
            commonest.alias("commonest"), F.count("*").alias("all_applications")
        )
        .select(
            F.inline("commonest").alias("basket", "applications"), "all_applications"
        )
        .where(F.col("applications") >= 0.95 * min_share * F.col("all_applications"))
    )


def _repeat_code(code: Column, covers: Column) -> Column:
    return F.concat(
        F.repeat(F.concat(code, F.lit(",")), (covers - 1).cast("int")), code
    )


def _hash_basket(basket: Column) -> Column:
    """The SHA-256 of the basket's text: equal exactly where the texts are, at every size."""
    return F.sha2(basket, 256)
