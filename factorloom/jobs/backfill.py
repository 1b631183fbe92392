"""Resumable backfill that writes the panel in batches of years."""

from __future__ import annotations

import logging
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.config import PanelConfig
from factorloom.plans.daily import build_panel_by_stock
from factorloom.plans.flow import PanelFlow
from factorloom.plans.trades import stock_buckets
from factorloom.session import shuffles_released
from factorloom.sources.files import JsonRecordStore
from factorloom.sources.scratch import create_local_dataframe, materialize
from factorloom.sources.sinks import build_panel_writer

_log = logging.getLogger(__name__)


class Backfill:
    """Manages the year partitions under ``<output>/panel`` and their completion records.

    A year is marked complete only after all its rows are written. Data in an unmarked partition
    is therefore left over from an interrupted run, and the next run overwrites it.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._panel = f"{output}/panel"
        self._records = JsonRecordStore(spark, f"{output}/finished")

    def finished(self) -> dict[int, dict]:
        """Return the completion records, keyed by year."""
        records = map(self._records.read, self._records.names())
        return {record["year"]: record for record in records}

    def record(self, year: int, run_no: int, config: PanelConfig) -> None:
        """Mark a year as complete."""
        content = {"year": year, "run_no": run_no, "settings": config.fingerprint}
        self._records.publish(f"{year}.json", content)

    def run(self, flow: PanelFlow, years_per_step: int = 5) -> list[int]:
        """Write the pending years and return them. An interruption loses at most one batch."""
        config, finished = flow.config, self.finished()
        if any(
            record["settings"] != config.fingerprint for record in finished.values()
        ):
            raise ValueError(f"{self._panel} was started with other settings")
        pending = [year for year in config.output_years if year not in finished]
        if not pending:
            return pending
        run_no = 1 + max((record["run_no"] for record in finished.values()), default=0)

        reports = materialize(flow.effective_reports)
        axis = materialize(flow.trade_axis)
        nonempty_years = {
            year for (year,) in axis.select(F.year("trade_date")).distinct().collect()
        }

        for years in batched(pending, years_per_step):
            # Include all earlier history so window results are unaffected by year boundaries.
            history = flow.trades.filter(F.col("trade_date") <= date(years[-1], 12, 31))
            panel = build_panel_by_stock(
                history, reports, axis, config, stock_buckets(history, config)
            )
            batch_df = panel.filter(F.col("year").isin(*years))
            writer = build_panel_writer(batch_df).option(
                "partitionOverwriteMode", "dynamic"
            )
            with shuffles_released(self._spark):
                writer.parquet(self._panel, mode="overwrite")
            for year in years:
                if year not in nonempty_years:
                    empty_df = batch_df.drop("year").limit(0)
                    empty_df.write.mode("overwrite").parquet(
                        f"{self._panel}/year={year}"
                    )
                self.record(year, run_no, config)
                _log.info("run %d finished %d", run_no, year)
        return pending

    def summary(self) -> DataFrame:
        """Return the run number and control totals for each completed year."""
        runs = [(year, record["run_no"]) for year, record in self.finished().items()]
        counts = {
            "n_rows": F.count("*"),
            "n_stocks": F.count_distinct("stock_id"),
            "n_roe": F.count("roe"),
            "n_abnormal_turnover": F.count("abnormal_turnover"),
        }
        totals = (
            self._spark.read.parquet(self._panel)
            .groupBy("year")
            .agg(
                *(count.alias(name) for name, count in counts.items()),
                F.sum("volatility").alias("volatility_sum"),
            )
        )
        runs_df = create_local_dataframe(self._spark, runs, "year int, run_no int")
        return runs_df.join(totals, "year", "left").fillna(0, subset=list(counts))
