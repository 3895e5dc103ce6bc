"""Jobs that read a folder of archive files and write reports as text.

See :mod:`rooktally.chess.reports` for the report definitions. A report is published to its folder
only once it is complete, replacing any previous output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.chess import reports
from rooktally.operators.relational import union_with_label
from rooktally.sources.archives import read_records
from rooktally.sources.folders import exists, require_disjoint_folders, touch
from rooktally.sources.scratch import checkpoint
from rooktally.sources.text import escape_leading_bom, read_lines, write_lines


@dataclass(frozen=True)
class ReportSpec:
    """Defines how a report is computed from a ``record`` column and how its rows are formatted.

    Attributes:
        only_tag: set if the report needs only the lines of this tag rather than whole records.
    """

    name: str
    count: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]
    line: Callable[[], Column]
    only_tag: str | None = None

    def rows(self, records: DataFrame) -> DataFrame:
        """Compute the report's rows from ``records``."""
        return self.summarize(self.count(records))

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write the report's ``rows`` as text."""
        write_lines(rows, escape_leading_bom(self.line()), folder)


OUTCOME_SUMMARY = ReportSpec(
    "outcome_summary",
    reports.count_outcomes,
    reports.outcome_summary,
    reports.outcome_line,
    only_tag="Result",
)
PLAYER_RATES = ReportSpec(
    "player_rates",
    reports.count_player_outcomes,
    reports.player_rates,
    reports.player_line,
)
GAME_LENGTHS = ReportSpec(
    "game_length_distribution",
    reports.count_lengths,
    reports.length_distribution,
    reports.length_line,
    only_tag="PlyCount",
)
ALL_REPORTS = (OUTCOME_SUMMARY, PLAYER_RATES, GAME_LENGTHS)


def write_report(
    spark: SparkSession, report: ReportSpec, input_folder: str, output_folder: str
) -> DataFrame:
    """Write one report on the archive files in ``input_folder``, and return its rows."""
    require_disjoint_folders(spark, input_folder, output_folder)
    if report.only_tag:
        lines = read_lines(spark, input_folder).withColumnRenamed("line", "record")
        records = lines.where(F.col("record").startswith(f"[{report.only_tag} "))
    else:
        records = read_records(spark, input_folder)
    report_df = checkpoint(report.rows(records))
    report.write(report_df, output_folder)
    return report_df


def write_all_reports(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write each report to a subfolder named after it, and return all ``(report, line)`` as written.

    The archives are scanned once, keeping only the lines that the reports need. Reports already
    completed for the same input files are skipped, so an interrupted run resumes where it left off.
    """
    require_disjoint_folders(spark, input_folder, output_folder)
    report_folders = {
        report.name: f"{output_folder}/{report.name}" for report in ALL_REPORTS
    }
    fingerprint = _fingerprint_folder(spark, input_folder)
    success_markers = {
        name: f"{folder}/_FINISHED_FOR_{fingerprint}"
        for name, folder in report_folders.items()
    }
    if pending_reports := [
        report
        for report in ALL_REPORTS
        if not exists(spark, success_markers[report.name])
    ]:
        records = reports.checkpoint_report_lines(read_records(spark, input_folder))
        for report in pending_reports:
            report.write(report.rows(records), report_folders[report.name])
            touch(spark, success_markers[report.name])
    lines_by_report = {
        name: read_lines(spark, folder, skip_empty=True)
        for name, folder in report_folders.items()
    }
    return union_with_label(lines_by_report, "report").select("report", "line")


def _fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Hash the paths, sizes and modification times of the files without reading their contents."""
    files = spark.read.format("binaryFile").load(folder)
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
