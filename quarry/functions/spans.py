"""Column helpers that turn regular-expression matches into offset spans.

Spark's ``regexp_extract_all`` returns matched strings but not where they
start.  ``split`` on the same pattern returns the text between matches, so a
match begins after all gaps and matches before it.  ``length`` counts code points,
so offsets are code point offsets and ``substring(text, begin + 1, end - begin + 1)`` is
always the covered text.  Everything happens within the row: no text is shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ws_trim(col: Column) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds from both ends."""
    return F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | (F.length(ws_trim(col)) == 0)


def shorten(col: Column, width: int = 20) -> Column:
    """Keep text up to ``width`` code points, else cut it and add '...'."""
    return F.when(F.length(col) <= width, col).otherwise(
        F.concat(F.substring(col, 1, width - 3), F.lit("..."))
    )


def begin_of(gaps: Column, matches: Column, i: Column) -> Column:
    """Where match number ``i`` begins, from the texts of all matches and of the gaps before each."""
    return F.length(F.array_join(F.slice(gaps, 1, i + 1), "")) + F.length(F.array_join(F.slice(matches, 1, i), ""))


def pattern_spans(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    pattern: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """All non-overlapping matches of ``pattern`` in ``text``, leftmost first.

    Returns ``keys + carry + [m_idx, begin, end, match]`` with 0-based
    inclusive code-point offsets.
    """
    kept = [*keys, *carry]
    matched = df.select(
        *kept, F.split(text, pattern, -1).alias("_gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("_hits")
    ).where(F.size("_hits") > 0)
    gaps, hits = F.col("_gaps"), F.col("_hits")
    placed = F.transform(hits, lambda hit, i: F.struct(begin_of(gaps, hits, i).alias("begin"), hit.alias("match")))
    return matched.select(*kept, F.posexplode(placed).alias("m_idx", "_hit")).select(
        *kept, "m_idx", "_hit.begin", (F.col("_hit.begin") + F.length("_hit.match") - 1).alias("end"), "_hit.match"
    )
