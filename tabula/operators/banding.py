"""Body mass index scoring, weight bands and risk labels for a measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight bands by BMI, first match wins: (upper bound, inclusive?, band).
# The cut-offs are the ones the original calculator used.
BANDS = [
    (18.5, False, "underweight"),
    (24.9, True, "normal weight"),
    (29.9, False, "overweight"),
    (34.9, False, "obese"),
    (39.9, False, "severely obese"),
]
TOP_BAND = "morbidly obese"
INVALID_BAND = "invalid"
INVALID_MESSAGE = "Enter valid input"

# Health risk of each band.
RISKS = {
    "underweight": "Minimal",
    "normal weight": "Minimal",
    "overweight": "Increased",
    "obese": "High",
    "severely obese": "Very High",
    "morbidly obese": "Extremely High",
}


def score_bmi(people: DataFrame, weight: str = "weight_lb", height: str = "height_in") -> DataFrame:
    """Adds ``bmi`` = 703 * pounds / inches^2 as a double; NULL when the height is 0."""
    w, h = F.col(weight).cast("double"), F.col(height).cast("double")
    return people.withColumn("bmi", F.try_divide(703 * w, h * h))


def classify_bmi(scored: DataFrame, name: str = "name") -> DataFrame:
    """Adds ``band`` and ``message``; a NULL or non-positive index is invalid."""
    bmi = F.col("bmi")
    band = F.when(bmi.isNull() | (bmi <= 0), INVALID_BAND)
    for bound, inclusive, label in BANDS:
        band = band.when(bmi <= bound if inclusive else bmi < bound, label)
    band = band.otherwise(TOP_BAND)
    message = F.when(
        F.col("band") == INVALID_BAND, F.lit(INVALID_MESSAGE)
    ).otherwise(F.concat(F.col(name), F.lit(", you are "), F.col("band"), F.lit(".")))
    return scored.withColumn("band", band).withColumn("message", message)


def bmi_risk(classified: DataFrame) -> DataFrame:
    """Adds ``risk`` for each band (NULL for invalid)."""
    lookup = F.create_map(*[F.lit(x) for kv in RISKS.items() for x in kv])
    return classified.withColumn("risk", F.try_element_at(lookup, F.col("band")))
