"""Word counting over lines or documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbflow.functions.text import WORD_SEPARATOR, has_visible_character, space_tokens, word_tokens
from kbflow.operators.parallel import spread


def drop_blank_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines that have at least one character that is not white space."""
    return lines.where(F.coalesce(has_visible_character(value), F.lit(False)))


def line_word_tokens(lines: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``(*keys, tokens)``: lower-cased word tokens of each line."""
    return lines.select(*keys, word_tokens(value).alias("tokens"))


def line_space_tokens(lines: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``(*keys, tokens)``: each line split at single spaces."""
    return lines.select(*keys, space_tokens(value).alias("tokens"))


def explode_words(lines: DataFrame, value: str = "value", keep: list[str] = ()) -> DataFrame:
    """One row per non-empty lower-cased word of each line: ``(*keep, word)``.

    The empty tokens are dropped after the explode, which keeps the whole
    step inside generated code.
    """
    tokens = F.split(F.lower(F.col(value)), WORD_SEPARATOR, -1)
    return lines.select(*keep, F.explode(tokens).alias("word")).where(F.col("word") != "")


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, count)`` over all lines; hot words combine map-side before the shuffle."""
    text = spread(lines.select(value))
    return explode_words(text, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def key_value_lines(pairs: DataFrame, key: str = "word", value: str = "count",
                    separator: str = " : ") -> DataFrame:
    """``key : value`` text lines, one per row."""
    return pairs.select(F.concat_ws(separator, F.col(key).cast("string"),
                                    F.col(value).cast("string")).alias("value"))


def tuple_lines(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``(a,b,c)`` text lines of the given columns; NULL fields print as empty."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return rows.select(F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")")).alias("value"))


def explode_space_tokens(lines: DataFrame, value: str = "line", keep: list[str] = ()) -> DataFrame:
    """One row per space-split token (empty tokens kept): ``(*keep, word)``."""
    return lines.select(*keep, F.explode(space_tokens(value)).alias("word"))
