"""Shared plan inputs: a landing folder and the tables most often derived from it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide.jobs.bootstrap import import_logs
from gridtide.operators import facts, splits
from gridtide.session import new_run_dir, apply_default_conf
from gridtide.sources import demand_feed, weather_feed
from gridtide.sources.landing import Landing
from gridtide.sources.warehouse import Warehouse

# Default as-of date for plans.
TODAY = dt.date(2025, 7, 5)


class Snapshot(Landing):
    """Lazy views over the current state of a landing folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(apply_default_conf(spark), folder)

    def registry(self) -> DataFrame:
        """Return the tracked series."""
        return self.read("balancing_authorities")

    def panel(self) -> DataFrame:
        """Return current demand and operator forecast per series and day."""
        return facts.demand_panel(self.read("demand_readings"))

    def measured_demand(self) -> DataFrame:
        """Return the panel rows with non-null demand."""
        return facts.measured_demand(self.read("demand_readings"))

    def weather(self) -> DataFrame:
        """Return current temperatures per series and day."""
        return facts.weather_panel(self.read("weather_readings"))

    def fact(self) -> DataFrame:
        """Return the panel enriched with weather and calendar attributes."""
        return facts.demand_fact(
            self.read("demand_readings"), self.read("weather_readings")
        )

    def training_extract(self, today: dt.date) -> DataFrame:
        """Return the two years of fact rows ending on ``today``."""
        return splits.training_extract(
            self.fact(), *splits.resolve_training_range(today)
        )

    def parsed_pages(self) -> DataFrame:
        """Return the parsed demand feed pages."""
        return demand_feed.parse_pages(self.read("demand_pages"))

    def parsed_responses(self) -> DataFrame:
        """Return the parsed weather feed responses."""
        return weather_feed.parse_responses(self.read("weather_responses"))

    def new_warehouse(self, *table_names: str) -> Warehouse:
        """Create an isolated warehouse and initialize the named tables from the landed logs."""
        warehouse = Warehouse(self.spark, new_run_dir(self.spark, "warehouse"))
        import_logs(warehouse, self, table_names)
        return warehouse
