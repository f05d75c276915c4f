"""Model features derived from the daily mean temperature."""

from pyspark.sql import Column
from pyspark.sql.functions import col, max_by, when

from gridtide.functions.errors import clip_at_zero

# The outdoor temperature, in degrees Celsius, at which buildings need neither heat nor cooling.
DEGREE_DAY_BASE_C = 18.0


def degree_days(
    temperature: Column, base: float = DEGREE_DAY_BASE_C
) -> dict[str, Column]:
    """Return heating and cooling degree days by column name. Null input gives null, not zero."""
    return {
        "heating_degree_days": clip_at_zero(base - temperature),
        "cooling_degree_days": clip_at_zero(temperature - base),
    }


def last_known_temperature() -> Column:
    """Return an aggregate expression for the latest non-null ``temp_mean_c`` by ``date``."""
    return max_by("temp_mean_c", when(col("temp_mean_c").isNotNull(), col("date")))
