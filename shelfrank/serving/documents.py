"""JSON serialization of responses in the format the service's clients expect."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    isnan,
    lit,
    sort_array,
    struct,
    substr,
    to_json,
    when,
)

from shelfrank.functions.columns import collect_in_order
from shelfrank.operators.unions import union_by_name, union_tagged
from shelfrank.schemas import CTR_MODEL, SCHEMAS, SCORE_COLUMN, VIEWS_MODEL
from shelfrank.serving.stats import ranked_advertisers, stability, variation

# JSON keys that clients expect for the advertiser id and score in the statistics document.
VARIATION_KEYS = {
    VIEWS_MODEL: ("advertiser_id_top_product", "scoring_iguales_top_product"),
    CTR_MODEL: ("advertiser_id_top_ctr", "scoring_iguales_top_ctr"),
}
STABILITY_KEYS = ("advertiser_id_mas_estables", "score")

LEADER_COLUMNS = ("advertiser_id", "score")


def json_record(model: str, score: Column) -> Column:
    """Serialize one recommendation as a JSON object; NaN and infinite scores become null."""
    score_name = SCORE_COLUMN[model]
    finite_score = when(F.abs(score.cast("double")) < float("inf"), score)
    record = struct(
        "product_id",
        lit(model).alias("model"),
        finite_score.cast(SCHEMAS[model][score_name].dataType).alias(score_name),
    )
    return to_json(record, {"ignoreNullFields": "false"})


def answer_json(response: DataFrame, model: str) -> str:
    """Serialize a single lookup response as a JSON array."""
    records = response.select(json_record(model, col("score"))).toLocalIterator()
    return f"[{','.join(record for (record,) in records)}]"


def build_json_answers(rankings: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize each ranking as a JSON array ``body`` in serving order, for a key-value store."""

    def build_bodies(model: str) -> DataFrame:
        score = col(SCORE_COLUMN[model])
        product = col("product_id")
        value = score.cast("double")
        sort_keys = [
            value.isNotNull(),
            ~isnan(value),
            -value,
            product.isNull(),
            product,
        ]
        records = collect_in_order(col("record"), *sort_keys)
        body = concat(lit("["), array_join(records, ","), lit("]"))
        return (
            rankings[model]
            .withColumn("record", json_record(model, score))
            .groupBy("advertiser_id", "date")
            .agg(count("*").alias("records"), body.alias("body"))
        )

    return union_tagged({model: build_bodies(model) for model in rankings}, "model")


def statistics_document(history: DataFrame, today: date) -> DataFrame:
    """Build a single row with the ``advertisers``, ``variation`` and ``stability`` arrays.

    The row holds every advertiser id. For more than a few million advertisers, use
    :func:`write_statistics_json`, which does not collect them into one row.
    """
    sections = {
        "advertisers": ranked_advertisers(history),
        **_leader_sections(history, today),
    }
    advertiser = when(col("section") == "advertisers", struct("advertiser_id"))
    return union_tagged(sections, "section").agg(
        sort_array(collect_list(advertiser)).alias("advertisers"), *_leader_arrays()
    )


def statistics_json(history: DataFrame, today: date) -> str:
    """Serialize the statistics document as a JSON string, omitting null fields."""
    return statistics_document(history, today).select(to_json(struct("*"))).first()[0]


def write_statistics_json(history: DataFrame, today: date, output_dir: str) -> None:
    """Write the JSON to ``output_dir/statistics`` as part files to concatenate in name order."""
    advertisers = ranked_advertisers(history)
    is_first = col("advertiser_id") == advertisers.agg(F.min("advertiser_id")).scalar()
    entry = concat(when(is_first, "").otherwise(","), to_json(struct("advertiser_id")))
    leaderboards = union_tagged(_leader_sections(history, today), "section").agg(
        *_leader_arrays()
    )
    without_opening_brace = substr(to_json(struct("variation", "stability")), lit(2))
    parts = [
        history.sparkSession.range(1).select(lit('{"advertisers":[').alias("text")),
        advertisers.withColumn("text", entry),
        leaderboards.select(concat(lit("],"), without_opening_brace).alias("text")),
    ]
    lines = union_by_name(
        part.withColumn("part", lit(index)) for index, part in enumerate(parts)
    )
    sorted_lines = lines.orderBy("part", "advertiser_id").select("text")
    sorted_lines.write.mode("overwrite").text(f"{output_dir}/statistics")


def variation_fields() -> list[Column]:
    """Return the fields of a variation leaderboard entry; the other model's two fields are null."""
    return [
        when(col("model") == model, col(column)).alias(key)
        for model, keys in VARIATION_KEYS.items()
        for key, column in zip(keys, LEADER_COLUMNS)
    ]


def _leader_sections(history: DataFrame, today: date) -> dict[str, DataFrame]:
    return {"variation": variation(history, today), "stability": stability(history)}


def _leader_arrays() -> list[Column]:
    section_fields = {
        "variation": variation_fields(),
        "stability": [
            col(name).alias(key) for key, name in zip(STABILITY_KEYS, LEADER_COLUMNS)
        ],
    }
    order = [col("model").eqNullSafe(CTR_MODEL), -col("score"), col("advertiser_id")]
    return [
        collect_in_order(when(col("section") == name, struct(*fields)), *order).alias(
            name
        )
        for name, fields in section_fields.items()
    ]
