"""Map unknown JSON fields to canonical fields based only on their values.

Each value is featurized at four granularities, from a coarse pattern to its exact letters. A field has
one histogram per granularity, and similarity between fields is measured by histogram intersection.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.text import mask_digits
from eventloom.schema import FRENCH, Vocabulary

# Features are hashed into this many bins, which bounds histogram size regardless of field cardinality.
_NUM_BINS = 1 << 16
_MIN_CONFIDENCE = 0.3
_NUM_GRANULARITIES = 4
# Numbers are bucketed on a log2 scale in steps of 1, 1/4 and 1/16.
_MAGNITUDE_STEPS = (1, 4, 16)


def _value_shape(json_type: Column, value: Column) -> Column:
    """Generalize a value to its shape: a number becomes its signed log magnitude, and text has each digit masked as 9."""
    number = value.try_cast("double")
    magnitude = F.rint(
        F.signum(number) * F.log2(F.abs(number) + 1) * _MAGNITUDE_STEPS[-1]
    )
    return F.when(
        json_type == "number",
        F.struct(
            magnitude.alias("magnitude"),
            value.contains(".").cast("string").alias("text"),
        ),
    ).otherwise(
        F.struct(F.lit(0.0).alias("magnitude"), mask_digits(value).alias("text"))
    )


def _shape_features(json_type: Column, magnitude: Column, text: Column) -> Column:
    """Return one feature per granularity for a shape, from coarse to fine."""
    magnitude_buckets = (
        F.rint(magnitude * steps / _MAGNITUDE_STEPS[-1]).cast("string")
        for steps in _MAGNITUDE_STEPS
    )
    # "EV_9999" and "E9999" both reduce to the pattern "X"; "page_vue" and "lookup" both reduce to "a".
    coarse_pattern = F.regexp_replace(
        F.regexp_replace(text, r"[\p{Ll}\p{M}][\p{Ll}\p{M}_]*", "a"),
        r"[\p{Lu}\d_]+",
        "X",
    )
    fine_pattern = F.regexp_replace(text, r"[\p{L}\p{M}_]+", "a")
    text_features = F.array(
        F.array_join(F.array_distinct(F.split(coarse_pattern, "")), ""),
        coarse_pattern,
        fine_pattern,
        text,
    )
    return F.when(json_type == "number", F.array(text, *magnitude_buckets)).otherwise(
        text_features
    )


def compute_value_histograms(fields: DataFrame) -> DataFrame:
    """Count non-null ``values`` by name, granularity (``angle``) and bin from rows of ``name``, ``json_type`` and ``value``.

    Values are pre-aggregated by shape, so the regexes run once per shape rather than once per value.
    """
    json_type = F.col("json_type")
    return (
        fields.select(
            "name", json_type, _value_shape(json_type, F.col("value")).alias("shape")
        )
        .groupBy("name", "json_type", "shape.magnitude", "shape.text")
        .count()
        .filter(json_type != "null")
        .select(
            "name",
            "json_type",
            "count",
            F.posexplode(_shape_features(json_type, F.col("magnitude"), F.col("text"))),
        )
        .groupBy(
            "name",
            F.col("pos").alias("angle"),
            F.pmod(F.xxhash64("json_type", "col"), _NUM_BINS).alias("bin"),
        )
        .agg(F.sum("count").alias("values"))
    )


def suggest_field_mappings(
    histograms: DataFrame, vocabulary: Vocabulary = FRENCH
) -> DataFrame:
    """Suggest the most similar canonical field for each field not in ``vocabulary``, or null if confidence is too low."""
    source_to_canonical = F.create_map(
        *(
            F.lit(item)
            for name, source_name in vocabulary.names.items()
            for item in (source_name, name)
        )
    )
    distributions = histograms.withColumns(
        {
            "value_count": F.sum("values").over(Window.partitionBy("name", "angle")),
            "canonical": F.try_element_at(source_to_canonical, "name"),
        }
    ).withColumn("share", F.col("values") / F.col("value_count"))
    known_distributions = distributions.filter(F.isnotnull("canonical")).selectExpr(
        "angle", "bin", "canonical", "share AS known_share"
    )
    overlap = F.when(
        F.isnotnull("known_share"), F.least("share", "known_share")
    ).otherwise(0)
    confidence = F.least(F.round(F.sum(overlap) / _NUM_GRANULARITIES, 9), F.lit(1.0))
    return (
        distributions.filter(F.isnull("canonical"))
        .drop("canonical")
        .join(known_distributions, ["angle", "bin"], "left")
        .groupBy("name", "value_count", "canonical")
        .agg(confidence.alias("confidence"))
        .groupBy("name", "value_count")
        .agg(F.max(F.struct("confidence", "canonical")).alias("best"))
        .select(
            F.col("name").alias("field_name"),
            "value_count",
            F.when(
                F.col("best.confidence") >= _MIN_CONFIDENCE, F.col("best.canonical")
            ).alias("suggested_field"),
            "best.confidence",
        )
    )
