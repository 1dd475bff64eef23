"""Line-level inspection of CSV files before Spark's CSV reader runs. Records and fields are not parsed here.

The reader assumes one column order for all files in a scan, must be told whether records are multiline, and
treats the rest of a file as a single field after an unclosed quote. One distributed text scan, which splits
large files across tasks, finds each file's header, multiline records and unclosed quotes.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

# Lines that no check needs are sampled at this interval to estimate the line count.
LINE_SAMPLE_INTERVAL = 1024

# Escaped (doubled) quotes are removed first. A remaining quote can only open a field at the start of that field.
# Starting the pattern with the quote runs the lookbehind only at quotes rather than at every character.
_OPENING = r'"(?<![^,\uFEFF]")'
_CLOSING = r'"(?![^,\r])'
_UNCLOSED_QUOTE_SQL = (
    f"""regexp_replace(quotes, r'{_OPENING}[^"]*"', '-') RLIKE r'{_OPENING}'"""
)
_DEFINITELY_UNCLOSED_QUOTE_SQL = rf"""quotes RLIKE r'{_OPENING}[^",\r][^"]*+\z'"""
# The single-line reader would end a record at a bare CR and skip whitespace-only records.
_IRREGULAR_LINE_SQL = r"contains(line, '\r') AND line RLIKE r'(?s)\r.' OR line < '!' AND NOT line RLIKE r'[^\x00- ]'"

# Including collect_set makes Spark group the lines by file with a hash aggregate instead of a sort aggregate.
_FILE_STATS_SQL = rf"""struct(
    count_if(is_counted) * {LINE_SAMPLE_INTERVAL},
    ltrim('\uFEFF', min_by(line, place)),
    size(collect_set(true) FILTER (WHERE is_irregular OR left_open)) = 0,
    bool_or(is_irregular AND line RLIKE r'\r[",]'),
    count_if(left_open) > 0 AND (
        sum(regexp_count(quotes, r'{_OPENING}|{_CLOSING}')) % 2 = 1
        OR max_by({_DEFINITELY_UNCLOSED_QUOTE_SQL}, place) FILTER (WHERE contains(quotes, '"'))
    )
) AS findings"""


class CsvFile(NamedTuple):
    """Inspection result for a non-blank file. ``is_splittable`` is true if every line is a complete record.

    ``lines`` is an estimate, but its sum over all files in one inspection is an upper bound.
    """

    uri: str
    size: int
    lines: int
    first_line: str
    is_splittable: bool
    ends_field_with_cr: bool
    has_unclosed_quote: bool

    @property
    def path(self) -> str:
        return unquote(self.uri)


def inspect_csv_files(spark: SparkSession, pattern: str) -> list[CsvFile]:
    """Inspect every file that matches a glob, recursing into matching directories.

    If any line of a file ends inside a quoted field, the quotes next to a comma or line boundary must be balanced,
    and the last one must not open a field. Otherwise the file is flagged as having an unclosed quote.
    """
    lines_df = (
        spark.read.text(pattern, lineSep="\n", recursiveFileLookup=True)
        .filter(r"value NOT IN ('', '\r', '\uFEFF', '\uFEFF\r')")
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "struct(_metadata.file_block_start, monotonically_increasing_id() AS number) AS place",
            f"place.number % {LINE_SAMPLE_INTERVAL} = 0 AS is_counted",
            "value AS line",
            f"{_IRREGULAR_LINE_SQL} AS is_irregular",
            """if(contains(value, '"'), replace(value, '""'), NULL) AS quotes""",
            f"{_UNCLOSED_QUOTE_SQL} AS left_open",
        )
        .filter(
            "place.file_block_start = 0 OR is_counted OR is_irregular OR quotes IS NOT NULL"
        )
    )
    file_stats = (
        lines_df.groupBy("file_path", "file_size").agg(expr(_FILE_STATS_SQL)).collect()
    )
    return sorted(CsvFile(uri, size, *stats) for uri, size, stats in file_stats)
