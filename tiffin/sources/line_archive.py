"""Restore raw CSV files from an archive table with one row per line."""

from pyspark.sql import DataFrame


def restore_csv_files(lines_df: DataFrame, folder: str) -> None:
    """Write ``line_text`` to CSV files in a new folder, partitioned by ``file_name`` and sorted by ``line_pos``.

    Output uses the part file layout that :mod:`tiffin.sources.csv_files` reads, so that many tasks
    can write a large file. An archived line that contains a line break is malformed and must remain
    a single malformed line: its breaks become carriage returns, which do not terminate the line.
    """
    has_line_break_sql = r"contains(line_text, '\n') OR contains(line_text, '\r')"
    single_line_sql = (
        rf"IF({has_line_break_sql}, replace(line_text, '\n', '\r') || '\r', line_text)"
    )
    folder_name_sql = (
        "replace(replace(url_encode(file_name), '*', '%2A'), '%', '~') || '.pieces'"
    )
    (
        lines_df.selectExpr(
            f"{folder_name_sql} AS file_name", "line_pos", f"{single_line_sql} AS value"
        )
        .repartitionByRange("file_name", "line_pos")
        .sortWithinPartitions("file_name", "line_pos")
        .drop("line_pos")
        .write.partitionBy("file_name")
        .text(folder, lineSep="\n")
    )
