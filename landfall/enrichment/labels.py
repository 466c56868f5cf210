"""Map the codes in arrival records to human-readable labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, when
from pyspark.sql.types import NumericType

from landfall.functions.values import null_if_empty
from landfall.operators.joins import join_lookup, measure

# Maps each decoded column to its source field and that field's code_kind in code_labels.
DECODED_FIELDS = {
    "citizenship": ("i94cit", "country"),
    "residence": ("i94res", "country"),
    "port_name": ("i94port", "port"),
    "state_name": ("i94addr", "state"),
    "travel_mode": ("i94mode", "mode"),
    "visa_class": ("i94visa", "visa"),
    "occupation": ("occup", "occupation"),
}


def deduplicate_labels(code_labels: DataFrame) -> DataFrame:
    """Keep one `label` per (code_kind, code): the trimmed, non-empty meaning that sorts first.

    `number` holds the code's value if it is a canonical integer ("2", but not "02" or "2.0").
    Numeric fields use it as the join key, which avoids casting every arrival's codes to strings.
    """
    numeric_code = col("code").try_cast("double")
    is_canonical = numeric_code.try_cast("decimal(38,0)").cast("string") == col("code")
    return (
        code_labels.groupBy("code_kind", "code")
        .agg(F.min(null_if_empty(trim("meaning"))).alias("label"))
        .where(col("label").isNotNull())
        .withColumn("number", when(is_canonical, numeric_code))
    )


def get_label_lookup(labels: DataFrame, output_col: str, numeric: bool) -> DataFrame:
    """Build the code-to-label lookup for `output_col` from the output of `deduplicate_labels`."""
    source_col, code_kind = DECODED_FIELDS[output_col]
    join_key = col("number" if numeric else "code")
    field_labels = labels.where((col("code_kind") == code_kind) & join_key.isNotNull())
    return field_labels.select(
        join_key.alias(source_col), col("label").alias(output_col)
    )


def decode_arrival_codes(arrivals: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Return arrival_id and DECODED_FIELDS, one row per arrival. Unknown codes decode to null."""
    labels = measure(deduplicate_labels(code_labels))
    decoded = arrivals.select(
        "arrival_id", *[source_col for source_col, _ in DECODED_FIELDS.values()]
    )
    for output_col, (source_col, _) in DECODED_FIELDS.items():
        is_numeric = isinstance(arrivals.schema[source_col].dataType, NumericType)
        label_lookup = labels.derived(
            get_label_lookup(labels.rows, output_col, is_numeric)
        )
        decoded = join_lookup(decoded, label_lookup, [source_col], "left")
    return decoded.select("arrival_id", *DECODED_FIELDS)
