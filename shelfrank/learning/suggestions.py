"""Suggest products for an advertiser's lists that have no views at that advertiser yet.

Label propagation clusters advertisers with overlapping catalogs into markets. Each catalog entry
adds a weighted vote to its market's product ranking, and an advertiser is offered the top-ranked
products missing from its catalog. Products outside its market rank last, ordered by how many
advertisers carry them. This uses every row and scores every product without generating pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
    struct,
)

from shelfrank.functions.dates import DayRange
from shelfrank.learning.model_folder import (
    ModelFolder,
    MetricReport,
    validate_temporal_split,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import number_rows, top_k
from shelfrank.operators.unions import union_by_name, union_tagged
from shelfrank.plans.branches import run_concurrently
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import active_view_counts
from shelfrank.schemas import LIST_DEPTH, PRODUCT_KEY
from shelfrank.sources.tables import Tables

PROPAGATION_STEPS = 2
CHART_HEAD = 500
PLACES_PER_BLOCK = 10_000

KEY_COLUMNS = list(PRODUCT_KEY)


def suggest_products(
    catalogs: DataFrame, depth: int = LIST_DEPTH, steps: int = PROPAGATION_STEPS
) -> tuple[DataFrame, DataFrame]:
    """Return each advertiser's top products from outside its catalog, and a popularity baseline.

    ``catalogs`` holds ``views`` per advertiser and product and is read several times. ``steps`` is
    the number of label propagation iterations used to assign markets.
    """
    holder_counts = catalogs.groupBy("product_id").agg(count("*").alias("holders"))
    entries = materialize(lookup_join(catalogs, holder_counts, ["product_id"]))
    baseline_cols = {"market": lit(""), "score": -1 / col("holders")}

    def suggest_by_market() -> DataFrame:
        market_entries = materialize(_assign_markets(entries, steps))
        votes = market_entries.groupBy("market", "product_id").agg(
            _vote_weight().alias("score")
        )
        return _scan_market_rankings(market_entries, votes, depth)

    by_market, baseline = run_concurrently(
        catalogs.sparkSession,
        suggest_by_market,
        lambda: _scan_market_rankings(
            entries.withColumns(baseline_cols),
            holder_counts.withColumns(baseline_cols),
            depth,
        ),
    )
    scores = (
        union_by_name([by_market, baseline])
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("score").alias("score"))
    )
    return _select_top_products(scores, depth), baseline


def train_and_test(
    tables: Tables, folder: ModelFolder, training_days: DayRange, test_days: DayRange
) -> DataFrame:
    """Generate suggestions and report how many were viewed at their advertiser on the test days.

    The baseline suggests the products carried by the most advertisers.
    """
    validate_temporal_split(training_days, test_days)

    def load_catalogs(days: DayRange) -> DataFrame:
        return active_view_counts(tables.views, tables.advertisers, days, PRODUCT_KEY)

    suggestions, baseline = suggest_products(materialize(load_catalogs(training_days)))
    predictions = {
        "model": folder.save("predictions", suggestions),
        "baseline": baseline,
    }
    hits = union_tagged(predictions, "by").join(
        load_catalogs(test_days), KEY_COLUMNS, "left_semi"
    )
    hit_counts = hits.agg(*(count_if(col("by") == name) for name in predictions))
    folder.save_report(MetricReport("hits", *hit_counts.first()))
    return predictions["model"]


def _select_top_products(scores: DataFrame, depth: int) -> DataFrame:
    ranked = top_k(scores, ["advertiser_id"], [desc("score"), "product_id"], depth)
    return ranked.select("advertiser_id", "position", "product_id", "score")


def _assign_markets(entries: DataFrame, steps: int) -> DataFrame:
    """Add each advertiser's ``market`` by label propagation, using advertiser ids as labels.

    Each advertiser starts with its own label. In each iteration, a shared product takes the most
    common label among its advertisers, then an advertiser takes the most common label among its
    products. Ties go to the label whose original advertiser has more shared products.
    """
    edges = entries.filter(col("holders") > 1).select(*KEY_COLUMNS)
    initial_label = struct(
        count("*").alias("products"), col("advertiser_id").alias("name")
    )
    markets = edges.groupBy("advertiser_id").agg(initial_label.alias("market"))
    for _ in range(steps):
        for source_key, target_key in (KEY_COLUMNS, KEY_COLUMNS[::-1]):
            markets = materialize(
                lookup_join(edges, markets, [source_key])
                .groupBy(target_key, "market")
                .count()
                .groupBy(target_key)
                .agg(F.max(struct("count", "market"))["market"].alias("market"))
            )
    labelled = lookup_join(entries, markets, ["advertiser_id"], "left")
    return labelled.withColumn("market", coalesce("market.name", "advertiser_id"))


def _vote_weight() -> Column:
    # Down-weight products carried by a single advertiser, as they are probably not for resale.
    resale_weight = col("holders") / (col("holders") + 1) - 0.4
    # Decimal sums are order-independent, which keeps ties and positions deterministic.
    return F.sum((log1p("views") * resale_weight).cast("decimal(18,12)")).cast("double")


def _scan_market_rankings(
    entries: DataFrame, scores: DataFrame, depth: int
) -> DataFrame:
    """Scan each advertiser's market ranking just far enough to find ``depth`` new products.

    The top ``CHART_HEAD`` products per market suffice unless an advertiser carries nearly all of
    them. The scan can then be long, so it is partitioned across tasks in blocks of positions.
    """
    order = [desc("score"), "product_id"]
    scores = scores.select("market", "product_id", "score")
    rankings = materialize(top_k(scores, ["market"], order, CHART_HEAD))
    scan_depths = _compute_scan_depths(entries, rankings, depth)
    if not scan_depths.filter(col("reach") > CHART_HEAD).isEmpty():
        rankings = materialize(number_rows(materialize(scores), ["market"], order))
        scan_depths = _compute_scan_depths(entries, rankings, depth)

    block_start = explode(sequence(lit(1), "reach", lit(PLACES_PER_BLOCK)))
    block_end = least(col("start") + PLACES_PER_BLOCK - 1, "reach")
    position = explode(sequence("start", block_end)).alias("position")
    scan_positions = (
        scan_depths.withColumn("start", block_start)
        .repartition("advertiser_id", "start")
        .select("advertiser_id", "market", position)
    )
    candidates = lookup_join(scan_positions, rankings, ["market", "position"])
    return materialize(
        _select_top_products(candidates.join(entries, KEY_COLUMNS, "left_anti"), depth)
    )


def _compute_scan_depths(
    entries: DataFrame, rankings: DataFrame, depth: int
) -> DataFrame:
    ranked_entries = lookup_join(
        entries.select(*KEY_COLUMNS, "market"),
        rankings,
        ["market", "product_id"],
        "left",
    )
    scan_depth = (count("position") + depth).alias("reach")
    return materialize(
        ranked_entries.groupBy("advertiser_id", "market").agg(scan_depth)
    )
