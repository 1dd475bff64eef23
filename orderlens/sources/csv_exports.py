"""Read full CSV exports with Spark's CSV source: a single file, or part files whose column order may differ.

Records end at LF or CRLF outside quoted fields, and empty lines are skipped. Files with the same header
share a scan. A file with one record per line is split across tasks, and any other file is streamed through a
single task. This depends only on the file's content, never on the size or number of files.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from fnmatch import fnmatchcase
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlens.functions import quoted
from orderlens.operators.joins import union_all
from orderlens.operators.running import with_running_totals
from orderlens.sources.csv_check import CsvFile, inspect_csv_files
from orderlens.sources.schemas import (
    LINE_NO,
    ExportError,
    MissingExportError,
    Source,
    unless_missing,
)
from orderlens.storage import files

_SINGLE_LINE_OPTIONS = {
    "escape": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnNameOfCorruptRecord": "_unfit",
}
# By default the multiline reader infers the separator from a file's first line ending. Forcing LF leaves a CRLF's CR.
_MULTILINE_OPTIONS = {**_SINGLE_LINE_OPTIONS, "multiLine": True, "lineSep": "\n"}


def open_exports(
    spark: SparkSession, folder: str, sources: Sequence[Source]
) -> dict[str, CsvExport]:
    """The exports in ``folder``, named like ``orders.csv`` or ``<prefix>_orders_dataset.csv``, or a folder ``orders``.

    One pass checks them all, and refuses an export that is missing or blank or has a quote that never closes.
    """
    try:
        csv_files = inspect_csv_files(spark, export_pattern(folder, *sources))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        csv_files = []
    depth = len(PurePosixPath(files.qualify_path(spark, folder)).parts)

    def matches_source(file: CsvFile, source: Source) -> bool:
        return any(
            fnmatchcase(PurePosixPath(file.path).parts[depth], pattern)
            for pattern in _file_name_patterns(source)
        )

    return {
        source.name: CsvExport(
            spark,
            folder,
            source,
            [file for file in csv_files if matches_source(file, source)],
        )
        for source in sources
    }


def _file_name_patterns(source: Source) -> list[str]:
    names = (source.name, *source.other_names)
    return [
        pattern
        for name in names
        for pattern in (name, f"{name}.csv*", f"*_{name}_dataset.csv*")
    ]


def export_pattern(folder: str, *sources: Source) -> str:
    """Build a glob matching the candidate export files and directories for ``sources``."""
    return files.child(
        folder,
        "{"
        + ",".join(
            pattern for source in sources for pattern in _file_name_patterns(source)
        )
        + "}",
    )


class CsvExport:
    """The inspected CSV files of a single source."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: Source,
        csv_files: Sequence[CsvFile],
    ) -> None:
        self._spark = spark
        self._source = source
        self._pattern = export_pattern(folder, source)
        self.files = csv_files
        if not csv_files:
            raise MissingExportError(source.name, f"is not in {folder}, or is blank")
        for file in self.files:
            if file.has_unclosed_quote:
                raise ExportError(
                    source.name,
                    f"has a quoted field that is never closed in {file.path}",
                )

    def read(self) -> DataFrame:
        """Read all fields as strings using each file's own header, converting null markers to null.

        An ordered source without ``line_no`` gets a sortable position from file order. Repeated header rows,
        such as those left by concatenating exports, are skipped, and short records are padded with nulls.
        Extra fields or text after a closing quote fail the job that reads them.
        """
        scan_groups = defaultdict(list)
        for file in self.files:
            scan_groups[
                self._header(file), file.is_splittable, file.ends_field_with_cr
            ].append(file)
        for (header, *_), (file, *_) in scan_groups.items():
            self._source.check(header, file.path)
        add_line_no = self._source.ordered and not all(
            LINE_NO in header for header, *_ in scan_groups
        )
        return union_all(
            self._scan(group, header, add_line_no)
            for (header, *_), group in scan_groups.items()
        )

    def _header(self, file: CsvFile) -> tuple[str, ...]:
        try:
            return tuple(next(csv.reader([file.first_line], strict=True)))
        except csv.Error:
            # The header spans multiple lines.
            header_row = self._spark.read.csv(
                _escape_glob(file.path), **_MULTILINE_OPTIONS
            ).first()
            return tuple(
                (name or "").removeprefix("\ufeff").removesuffix("\r")
                for name in header_row
            )

    def _scan(
        self, group: Sequence[CsvFile], header: Sequence[str], add_line_no: bool
    ) -> DataFrame:
        """Scan a file group. Spark only exposes raw text for malformed records; an extra column forces it for all."""
        paths = (
            self._pattern
            if len(group) == len(self.files)
            else [_escape_glob(file.path) for file in group]
        )
        names = _deduplicate_column_names(header)
        first_file = group[0]
        columns = [*names, *["_spare"] * first_file.ends_field_with_cr, "_unfit"]
        reader = self._spark.read.schema(
            ", ".join(f"{quoted(name)} string" for name in columns)
        )
        df = reader.csv(
            paths,
            header=True,
            recursiveFileLookup=True,
            **_SINGLE_LINE_OPTIONS if first_file.is_splittable else _MULTILINE_OPTIONS,
        )

        # Delimiters are the commas in the raw record that are not part of any field value.
        delimiter_count = f"regexp_count(_unfit, ',') - regexp_count(concat_ws('', {', '.join(map(quoted, names))}), ',')"
        fields = {
            name: _strip_trailing_cr_sql(
                quoted(name), first_file, f"{delimiter_count} = {i}"
            )
            for i, name in enumerate(names)
        }
        has_extra_fields = f"coalesce({delimiter_count} >= {len(names)}, {first_file.ends_field_with_cr})"
        error_message = "concat_ws(' ', 'More fields than the header names in', _metadata.file_path, left(_unfit, 200))"
        is_header_or_blank = " AND ".join(
            f"{fields[name]} <=> '{name}'"
            for name in names[1:]
            if name in self._source.required
        )
        is_header_or_blank += r" OR btrim(_unfit, '\r\n') <=> ''"
        select_exprs = {
            name: unless_missing(name, field) for name, field in fields.items()
        }
        if add_line_no:
            position = "_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row_id"
            select_exprs[LINE_NO] = f"struct({position}) AS {LINE_NO}"
        return df.filter(
            f"if({has_extra_fields}, raise_error({error_message}), NOT ({is_header_or_blank}))"
        ).selectExpr(*select_exprs.values())


def _strip_trailing_cr_sql(column: str, file: CsvFile, is_last_field: str) -> str:
    """Build SQL to strip the CR left by a CRLF line ending. Extra checks apply only if values may end with a CR."""
    if file.is_splittable:
        return column
    has_line_ending_cr = rf"endswith({column}, '\r')"
    if file.ends_field_with_cr:
        has_line_ending_cr += rf" AND {is_last_field} AND endswith(',' || btrim(_unfit, '\n') || '\r', ',' || {column})"
    return f"if({has_line_ending_cr}, left({column}, length({column}) - 1), {column})"


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Suffix unnamed and duplicate (case-insensitive) columns with their position."""
    lowercase_names = [name.lower() for name in header]
    return [
        (
            name
            if name and lowercase_names.index(name.lower()) == position
            else f"{name or 'unnamed'}_{position}"
        )
        for position, name in enumerate(header)
    ]


def read_export(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Open and read the :class:`CsvExport` of ``source`` in ``folder``."""
    return open_exports(spark, folder, [source])[source.name].read()


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Make an ordered source's ``line_no`` numeric by replacing a file position struct with its 1-based rank."""
    if not dict(df.dtypes)[LINE_NO].startswith("struct"):
        return df
    numbered_df = with_running_totals(df, [LINE_NO], {"_number": lit(1)})
    return numbered_df.withColumn(LINE_NO, col("_number")).drop("_number")


def write_export(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> None:
    """Write ``df`` as the CSV export ``name`` in ``folder``, using the dialect this module reads."""
    df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(
        files.child(folder, name),
        mode="overwrite",
        compression=compression,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
