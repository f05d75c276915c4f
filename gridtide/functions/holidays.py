"""US federal holidays by observed date."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

NO_HOLIDAY = "none"
MONDAY, THURSDAY, FRIDAY, SATURDAY = 0, 3, 4, 5

# Fixed-date holidays: (month, day).
FIXED_DATE_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Juneteenth National Independence Day": (6, 19),
    "Independence Day": (7, 4),
    "Veterans Day": (11, 11),
    "Christmas Day": (12, 25),
}

# Weekday-based holidays: (month, weekday, earliest possible day of the month).
WEEKDAY_HOLIDAYS = {
    "Birthday of Martin Luther King, Jr.": (1, MONDAY, 15),
    "Washington's Birthday": (2, MONDAY, 15),
    "Memorial Day": (5, MONDAY, 25),
    "Labor Day": (9, MONDAY, 1),
    "Columbus Day": (10, MONDAY, 8),
    "Thanksgiving Day": (11, THURSDAY, 22),
}

# First year of observance for the more recently introduced holidays.
OBSERVED_SINCE = {
    "Birthday of Martin Luther King, Jr.": 1986,
    "Juneteenth National Independence Day": 2021,
}


def holiday_name(column: str) -> Column:
    """Return the name of the holiday observed on each date in ``column``, or ``"none"``.

    A fixed-date holiday that falls on a weekend is observed on the nearest weekday, which may be
    in a different year. The weekend date itself is not marked as a holiday.
    """
    date_sql = f"`{column}`"

    def build_fixed_date_case(holiday_date_sql: str) -> str:
        cases = " ".join(
            f"WHEN {month * 100 + day_of_month} THEN {_holiday_name_sql(name, date_sql)}"
            for name, (month, day_of_month) in FIXED_DATE_HOLIDAYS.items()
        )
        return f"CASE month({holiday_date_sql}) * 100 + day({holiday_date_sql}) {cases} END"

    weekday_cases = " ".join(
        f"WHEN month({date_sql}) = {month} AND weekday({date_sql}) = {weekday} "
        f"AND floor((day({date_sql}) - {earliest_day}) / 7) = 0 THEN {_holiday_name_sql(name, date_sql)}"
        for name, (month, weekday, earliest_day) in WEEKDAY_HOLIDAYS.items()
    )
    return expr(f"""coalesce(
            IF(weekday({date_sql}) < {SATURDAY}, {build_fixed_date_case(date_sql)}, NULL),
            IF(weekday({date_sql}) = {FRIDAY}, {build_fixed_date_case(f"date_add({date_sql}, 1)")}, NULL),
            IF(weekday({date_sql}) = {MONDAY}, {build_fixed_date_case(f"date_sub({date_sql}, 1)")}, NULL),
            CASE {weekday_cases} END,
            '{NO_HOLIDAY}')""")


def _holiday_name_sql(name: str, date_sql: str) -> str:
    """Return SQL for a holiday's name, evaluating to null in years before it was introduced."""
    literal = "'{}'".format(name.replace("'", r"\'"))
    first_year = OBSERVED_SINCE.get(name)
    return (
        f"IF(year({date_sql}) >= {first_year}, {literal}, NULL)"
        if first_year
        else literal
    )
