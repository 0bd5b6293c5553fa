"""Judging URLs by explicit rules, and else by a tree of path templates learnt for each host.

Only built-in functions are used. The tree is grown from the top, one path segment at a time:

1. Numbers and identifiers in a segment become placeholders, so ``/item/17`` is ``/item/{n}``.
2. Below each node, branches that are too rare to judge become the wildcard ``*``. So do branches
   whose share of bad pages cannot be told from their siblings'. Merged branches share a subtree.
3. A template is rejected if its labelled pages are purely enough bad, after smoothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.corpus import text_or_empty
from riskframe.operators.joins import salted_join
from riskframe.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Eight or more hexadecimal digits and dashes, with at least one decimal digit: hashes and UUIDs.
_IDENTIFIER = r"(?<![0-9A-Za-z-])(?=[a-fA-F-]*[0-9])[0-9a-fA-F-]{8,}+(?![A-Za-z])"

_COUNTS = ("count", "n_labelled", "n_bad")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Whether the rule applies to each row's ``host`` and ``path``."""
        on_host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return on_host & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    What lies below ``depth`` segments is one last segment. A branch needs ``min_pages`` to stand
    alone, and a share of bad pages ``min_z`` standard errors from that of all its node's pages.
    Purity is smoothed with ``prior_pages`` imagined labels, ``prior_bad_share`` of them bad.
    """

    depth: int = 3
    min_pages: int = 5
    min_z: float = 2.5
    prior_pages: float = 2.0
    prior_bad_share: float = 0.1
    min_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block the ``url`` of each of the ``pages``.

    ``is_bad`` labels a row of ``pages`` as bad or good, or is null where that is unknown. The
    longest rule that fits decides, and the first listed of equally long ones. Without a rule, the
    page's template does.

    Returns one row per row of ``pages``: ``page_id``, ``host`` (A to Z lower-cased), ``path``,
    ``rule``, ``verdict``, ``template`` and its smoothed share of bad pages, ``purity``. A null URL
    or one without ``://`` has an empty host and path. Very long URLs are read whole. A template
    without labels is allowed. Repeated rows each count, and null ids are kept as they are. Other
    columns are ignored, and an empty table gives no rows.
    """
    url = text_or_empty("url")
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        F.col("page_id").cast("long"),
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        is_bad.alias("is_bad"),
    )
    shape = F.regexp_replace(F.rtrim("path", F.lit("/")), _IDENTIFIER, "{id}")
    shape = F.regexp_replace(shape, "[0-9]+", "{n}")
    parsed = materialize(parsed.withColumn("shape", shape), "urls")
    shapes = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("count"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    templates = materialize(
        _with_purity(_assign_templates(shapes, settings), settings), "templates"
    )
    judged = salted_join(
        parsed,
        templates.select("host", "shape", "template", "purity"),
        templates.select("host", "shape", "count"),
        ["page_id", "path"],
    )

    fitting = [
        F.when(rule.fits(), F.array(F.lit(str(rule)), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    ruling = F.coalesce(*fitting, F.lit(None).cast("array<string>"))
    learnt = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id",
        "host",
        "path",
        ruling[0].alias("rule"),
        F.coalesce(ruling[1], learnt).alias("verdict"),
        "template",
        "purity",
    )


def _assign_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Give each distinct shape of a host its ``template``."""
    segments = F.split("shape", "/", settings.depth + 1)
    shapes = materialize(shapes.withColumn("template", F.lit("")), "shapes")
    for level in range(1, shapes.agg(F.max(F.size(segments))).first()[0] or 0):
        # No segment holds a question mark, so that stands for a path that has already ended.
        shapes = shapes.withColumn(
            "segment", F.coalesce(F.get(segments, level), F.lit("?"))
        )
        branches = materialize(_flag_wildcard_merges(shapes, settings), "branches")
        placed = salted_join(
            shapes, branches.drop("count"), branches.drop("merges"), ["shape"]
        )
        step = F.concat(
            F.lit("/"), F.when(F.col("merges"), "*").otherwise(F.col("segment"))
        )
        template = F.concat(
            "template", F.when(F.col("segment") == "?", "").otherwise(step)
        )
        shapes = placed.select("host", "shape", *_COUNTS, template.alias("template"))
        shapes = materialize(shapes, "shapes")
    return shapes


def _flag_wildcard_merges(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """For each segment below each node, whether it ``merges`` into the node's wildcard."""
    branches = _sum_counts(shapes, "host", "template", "segment")
    nodes = _sum_counts(branches, "host", "template")
    pooled = nodes.select("host", "template", F.struct(*_COUNTS).alias("node"))
    branches = salted_join(
        branches, pooled, nodes.select("host", "template", "count"), ["segment"]
    )

    # The bad pages of a branch, against drawing its labelled pages from the node's at random.
    labelled = F.col("n_labelled")
    share = F.try_divide("node.n_bad", "node.n_labelled")
    variance = (
        labelled * share * (1 - share) * (1 - F.try_divide(labelled, "node.n_labelled"))
    )
    z = F.try_divide(F.abs(F.col("n_bad") - labelled * share), F.sqrt(variance))
    similar = (labelled > 0) & (F.coalesce(z, F.lit(0)) < settings.min_z)
    has_siblings = F.col("count") < F.col("node.count")
    merges = has_siblings & (similar | (F.col("count") < settings.min_pages))
    return branches.select(
        "host", "template", "segment", "count", merges.alias("merges")
    )


def _with_purity(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    totals = _sum_counts(shapes, "host", "template")
    bad = F.col("n_bad") + settings.prior_pages * settings.prior_bad_share
    purity = F.try_divide(bad, F.col("n_labelled") + settings.prior_pages).alias(
        "purity"
    )
    purities = totals.select("host", "template", purity)
    return salted_join(
        shapes, purities, totals.select("host", "template", "count"), ["shape"]
    )


def _sum_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNTS))
