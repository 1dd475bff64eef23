"""Boilerplate removal by per-site line frequency: drop lines that appear on too many of a site's pages.

The same line is retained on sites where it is rare, so menus and footers are removed but quotations are not.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    decode,
    explode,
    expr,
    get,
    instr,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from orderlens.llm.corpus import WORD_PATTERN, null_to_empty, written
from orderlens.operators.joins import join_lookup

# HTML elements that begin or end a line of text.
_BLOCK_TAGS = "address article aside blockquote br dd div dt footer h[1-6] header hr li main nav p pre section td title tr"
# SQL map from HTML entity name to code point. A non-breaking space maps to a regular space.
_NAMED_ENTITIES_SQL = "map({})".format(
    ", ".join(
        f"'{name}', {code}" for name, code in (name2codepoint | {"nbsp": 32}).items()
    )
)


def extract_visible_text(html: Column | str) -> Column:
    """Strip comments, scripts, styles and tags from HTML, returning one line of text per block element."""
    text = regexp_replace(
        null_to_empty(html),
        r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))",
        "",
    )
    text = regexp_replace(
        text, rf"(?i)(?:</?(?:{'|'.join(_BLOCK_TAGS.split())})\b[^<>]*+>)++", "\n"
    )
    text = regexp_replace(text, r"<[/!?a-zA-Z][^<>]*+>", "")
    return btrim(array_join(transform(split(text, "&"), _decode_entity), ""), lit("\n"))


def _decode_entity(part: Column, place: Column) -> Column:
    """Decode the leading HTML entity, if any, of the ``part`` at index ``place`` in a text split on ampersands."""
    prefix = substring(part, 1, 12)
    name, decimal, hexadecimal = (
        nullif(regexp_extract(prefix, rf"\A{pattern};", 1), lit(""))
        for pattern in (r"(\w+)", r"#(\d+)", r"#[xX](\p{XDigit}+)")
    )
    code_point = coalesce(
        expr(_NAMED_ENTITIES_SQL)[name],
        decimal.cast("long"),
        conv(hexadecimal, 16, 10).cast("long"),
    )

    def replace_entity(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
        character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        return when(is_valid, concat(character, substr(part, instr(prefix, ";") + 1)))

    return coalesce(
        when(place == 0, part),
        transform(array(code_point), replace_entity)[0],
        concat(lit("&"), part),
    )


def drop_site_boilerplate(
    pages: DataFrame,
    id_column: str = "page_id",
    site: str = "host",
    max_share: float = 0.01,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_share`` of the site's pages.

    Returns the id, the site, the cleaned text, n_lines and n_dropped. Lines are split on line feeds and
    compared after trimming whitespace. A line counts once per page and must appear on at least ``min_pages``
    pages to be removed, which protects small sites. Blank lines are always retained. The default threshold
    is low because sites rotate their menus, ads and footers, so each variant appears on few pages.

    Null text is treated as empty and has no lines, but still counts as a page. Pages with a null site are
    grouped as one site. Duplicate rows are cleaned and counted separately, and ids may be null. Long texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts_df = pages.select(
        col(id_column).alias("id"),
        col(site).alias("site"),
        null_to_empty("text").alias("text"),
    )
    lines = when(col("text") == "", array()).otherwise(split("text", "\n"))
    lines_df = texts_df.select("id", "site", lines.alias("lines"))
    boilerplate_df = written(_find_boilerplate_keys(lines_df, max_share, min_pages))
    keyed_lines = transform(
        "lines", lambda line: struct(line.alias("text"), _line_key(line).alias("key"))
    )
    retained_lines = F.filter(keyed_lines, lambda line: ~_is_boilerplate(line["key"]))[
        "text"
    ]
    return (
        join_lookup(lines_df, boilerplate_df, ["site"])
        .select(
            "id",
            "site",
            size("lines").cast("long").alias("n_lines"),
            retained_lines.alias("kept"),
        )
        .select(
            col("id").alias(id_column),
            col("site").alias(site),
            array_join("kept", "\n").alias("text"),
            "n_lines",
            (col("n_lines") - size("kept")).alias("n_dropped"),
        )
    )


def _line_key(line: Column) -> Column:
    """Return a 64-bit hash of the trimmed line, or null if the line is blank."""
    return when(line.rlike(WORD_PATTERN), xxhash64(btrim(line, lit(" \t\v\f\r"))))


def _is_boilerplate(key: Column) -> Column:
    """Binary search the site's boilerplate keys. A linear scan per line would be quadratic on very long pages."""

    def advance(place: Column, step: Column) -> Column:
        return when(get("boilerplate", place + step) <= key, place + step).otherwise(
            place
        )

    return coalesce(
        get("boilerplate", aggregate("steps", lit(0), advance)) == key, lit(False)
    )


def _find_boilerplate_keys(
    lines_df: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the sorted keys of each site's frequent lines, and the ``steps`` used to binary search them.

    Regardless of site size, the number of keys is at most ``1 / max_share`` times the mean lines per page.
    """
    keys = array_compact(array_distinct(transform("lines", _line_key)))
    frequent_lines_df = (
        lines_df.select("site", explode(keys).alias("line"))
        .groupBy("site", "line")
        .agg(count("*").alias("holders"))
        .filter(col("holders") >= min_pages)
    )
    page_counts_df = lines_df.groupBy("site").agg(count("*").alias("pages"))
    return (
        join_lookup(frequent_lines_df, page_counts_df, ["site"], "inner")
        .filter(col("holders") / col("pages") > max_share)
        .groupBy("site")
        .agg(
            sort_array(collect_list("line")).alias("boilerplate"),
            count("*").alias("keys"),
        )
        .selectExpr(
            "site",
            "boilerplate",
            "transform(sequence(length(bin(keys)) - 1, 0), bit -> 1 << bit) AS steps",
        )
    )
