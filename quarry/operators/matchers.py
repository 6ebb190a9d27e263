"""Extractors that find phrases, dates and contact details in text.

Phrases are matched on tokens: every dictionary entry is tokenized like the
text and lower-cased, and a document n-gram matches when its lower-cased
tokens equal an entry.  N-grams are built within each text, only where a token
begins an entry, then equi-joined to the dictionary, so matching is one hash join
instead of a scan per phrase.  Dates and contacts are found with regular
expressions over the raw text and placed with
:func:`quarry.functions.spans.pattern_spans`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import patterns as P
from quarry.functions.spans import begin_of, pattern_spans, ws_trim

# More days, weeks, months or years than this lead out of the years 1 to 9999.
MOST_UNITS = 3_660_000

DEFAULT_ANCHOR = _dt.date(2024, 1, 11)


def phrase_dictionary(phrases: DataFrame, phrase: str = "phrase", extra: Sequence[str] = ()) -> DataFrame:
    """Normalise dictionary lines: trim, tokenize, lower-case, de-duplicate.

    Returns ``extra + [phrase_key, n_tok]`` where ``phrase_key`` is the
    entry's lower-cased tokens joined by single spaces.
    """
    toks = F.regexp_extract_all(F.lower(ws_trim(F.col(phrase))), F.lit(P.TOKEN_PATTERN), 0)
    return (
        phrases.select(*extra, toks.alias("_toks"))
        .where(F.size("_toks") > 0)
        .select(*extra, F.array_join("_toks", " ").alias("phrase_key"), F.size("_toks").alias("n_tok"))
        .distinct()
    )


# Bits of a dictionary's bitmap.  It has a row per 64 bits, so it stays small however many entries there are.
BITMAP_BITS = 1 << 25


def _bit(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BITMAP_BITS))


def _maybe_in(rows: DataFrame, value: Column, known: DataFrame) -> DataFrame:
    """``rows`` whose ``value`` may be among the values of ``known``, a table of one column.

    Few others are left.  The values are broadcast as a bitmap, so ``rows`` aren't shuffled for it.
    """
    bit = _bit(known[known.columns[0]])
    mask = F.expr("bit_or(shiftleft(1L, cast(_bit % 64 AS int)))")
    bitmap = known.select(bit.alias("_bit")).groupBy(F.floor(F.col("_bit") / 64).alias("_word")).agg(mask.alias("_mask"))
    found = rows.withColumn("_at", _bit(value)).join(F.broadcast(bitmap), F.floor(F.col("_at") / 64) == F.col("_word"))
    return found.where(F.expr("shiftrightunsigned(_mask, cast(_at % 64 AS int)) & 1 = 1")).drop("_at", "_word", "_mask")


def match_token_ngrams(
    tokens: DataFrame,
    dictionary: DataFrame,
    keys: Sequence[str],
    extra: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`match_entries`, for a table of tokens whose texts aren't at hand.

    ``tokens`` has ``keys + [tok_idx, begin, end, token, gap]`` (see
    :func:`quarry.operators.text.token_rows`); ``dictionary`` has
    ``extra + [phrase_key, n_tok]``.  Returns ``keys + extra + [first_tok,
    begin, end, phrase, text]``: one row per entry and start token,
    overlapping and nested matches included; ``text`` is the document's own
    spelling, rebuilt from the tokens and the white space between them.
    """
    keys = list(keys)
    lengths = sorted(r[0] for r in dictionary.select("n_tok").distinct().collect())
    if not lengths:
        lengths = [1]
    longest = max(lengths)
    w = Window.partitionBy(*keys).orderBy("tok_idx")
    staged = tokens.select(
        *keys,
        "tok_idx",
        "begin",
        "token",
        *[F.lead("token", k).over(w).alias(f"_t{k}") for k in range(1, longest)],
        *[F.lead("gap", k).over(w).alias(f"_g{k}") for k in range(1, longest)],
    )
    grams = []
    for n in lengths:
        last = n - 1
        key = F.lower(F.concat_ws(" ", F.col("token"), *[F.col(f"_t{k}") for k in range(1, n)]))
        text = F.concat(F.col("token"), *[F.concat(F.col(f"_g{k}"), F.col(f"_t{k}")) for k in range(1, n)])
        ok = F.lit(True) if n == 1 else F.col(f"_t{last}").isNotNull()
        grams.append(F.when(ok, F.struct(key.alias("k"), text.alias("t"))))
    # Few tokens begin an entry; only for those are n-grams built.
    firsts = dictionary.select(F.substring_index("phrase_key", " ", 1).alias("_first"))
    staged = _maybe_in(staged, F.lower("token"), firsts)
    cand = staged.select(*keys, "tok_idx", "begin", F.explode(F.array(*grams)).alias("g")).where(
        F.col("g").isNotNull()
    ).select(
        *keys,
        "tok_idx",
        "begin",
        F.col("g.k").alias("phrase_key"),
        (F.col("begin") + F.length("g.t") - 1).alias("end"),
        F.col("g.t").alias("text"),
    )
    dict_side = dictionary.select(*extra, "phrase_key")
    hits = _maybe_in(cand, F.col("phrase_key"), dict_side.select("phrase_key")).join(dict_side, "phrase_key")
    return hits.select(
        *keys,
        *extra,
        F.col("tok_idx").alias("first_tok"),
        F.col("begin").cast("int").alias("begin"),
        F.col("end").cast("int").alias("end"),
        F.col("phrase_key").alias("phrase"),
        "text",
    )


def match_entries(
    docs: DataFrame, dictionary: DataFrame, keys: Sequence[str], text: str = "text", extra: Sequence[str] = ()
) -> DataFrame:
    """Find dictionary entries as runs of consecutive tokens, ignoring case.

    ``dictionary`` has ``extra + [phrase_key, n_tok]``.  Returns ``keys + extra +
    [begin, end, phrase, text]``: one row per entry and start token, overlapping and nested
    matches included; ``text`` is the document's own spelling.  Runs are built within each
    row, only where a token begins an entry, so neither texts nor tokens are shuffled.
    """
    keys = list(keys)
    lengths = sorted(r[0] for r in dictionary.select("n_tok").distinct().collect()) or [1]
    toks, gaps, first = F.col("_toks"), F.col("_gaps"), F.col("_first_tok")
    split = docs.select(
        *keys,
        F.col(text).alias("_text"),
        F.regexp_extract_all(F.col(text), F.lit(P.TOKEN_PATTERN), 0).alias("_toks"),
        F.split(F.col(text), P.TOKEN_PATTERN, -1).alias("_gaps"),
    )
    # No higher-order functions from here on: Spark would copy a text's arrays for each of its tokens.
    each = split.select("*", F.posexplode(F.slice(toks, 1, F.size(toks))).alias("_first_tok", "_tok"))
    each = _maybe_in(each, F.lower("_tok"), dictionary.select(F.substring_index("phrase_key", " ", 1)))
    runs = [
        F.when(first + n <= F.size(toks), F.struct(F.lower(F.array_join(F.slice(toks, first + 1, n), " ")).alias("key"), F.lit(n).alias("n")))
        for n in lengths
    ]
    runs = each.select("*", F.explode(F.array(*runs)).alias("_run")).where("_run is not null").select("*", F.col("_run.key").alias("phrase_key"))
    entries = dictionary.select(*extra, "phrase_key")
    found = _maybe_in(runs, F.col("phrase_key"), entries.select("phrase_key"))
    n = F.col("_run.n")
    size = F.length(F.array_join(F.slice(toks, first + 1, n), "")) + F.length(F.array_join(F.slice(gaps, first + 2, n - 1), ""))
    placed = found.select(*keys, "_text", "phrase_key", begin_of(gaps, toks, first).alias("begin"), size.alias("_size"))
    placed = placed.select(
        *keys, "phrase_key", F.col("begin").cast("int").alias("begin"), (F.col("begin") + F.col("_size") - 1).cast("int").alias("end"),
        F.substring("_text", F.col("begin") + 1, F.col("_size")).alias("text"),
    )
    return placed.join(entries, "phrase_key").select(*keys, *extra, "begin", "end", F.col("phrase_key").alias("phrase"), "text")


def match_phrases(
    docs: DataFrame, phrases: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text",
    phrase: str = "phrase",
) -> DataFrame:
    """Every occurrence of a dictionary phrase: ``keys + [begin, end, phrase, text]``."""
    return match_entries(docs, phrase_dictionary(phrases, phrase), keys, text)


def _month_number(name: Column) -> Column:
    months = F.array(*[F.lit(m) for m in P.MONTH_NAMES])
    abbrev = F.array(*[F.lit(m) for m in P.MONTH_ABBREVIATIONS])
    low = F.lower(name)
    full = F.array_position(months, low)
    return F.when(full > 0, full).otherwise(F.array_position(abbrev, low)).cast("int")


def _ymd_date(y: Column, m: Column, d: Column) -> Column:
    """A valid calendar date from numbers, or null for impossible dates."""
    txt = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    ok = y.isNotNull() & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, F.try_to_date(txt, "yyyy-MM-dd"))


def _numbers(col: str = "match") -> Column:
    return F.regexp_extract_all(F.col(col), F.lit(r"\d+"), 0)


def _word(col: str = "match") -> Column:
    return F.regexp_extract(F.col(col), r"\p{L}+", 0)


def absolute_date_value(n: Column, name: Column) -> Column:
    """The ``yyyy/MM/dd`` value of a written date from its numbers and its word, or null if it is impossible."""
    n0, n1, n2 = (F.get(n, i).cast("int") for i in range(3))
    year_first = F.length(F.get(n, 0)) == 4
    named = F.length(name) > 0
    year = F.when(named, n1).when(year_first, n0).otherwise(n2)
    month = F.when(named, _month_number(name)).when(year_first, n1).otherwise(n0)
    day = F.when(named, n0).when(year_first, n2).otherwise(n1)
    return F.date_format(_ymd_date(year, month, day), "yyyy/MM/dd")


def _unless_null(value: Column) -> Column:
    """The value, in no row if it is null.  A filter would evaluate a long expression twice."""
    return F.explode(F.array_compact(F.array(value)))


def match_dates(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Written calendar dates with a year, normalised to ``yyyy/MM/dd``.

    Forms: M/d/yyyy (month first), M-d-yyyy, yyyy-M-d, 'Month d, yyyy' and
    'd Month yyyy'.  Impossible dates such as 02/30/2023 give no row.
    Returns ``keys + [begin, end, text, value]``.
    """
    spans = pattern_spans(docs, keys, text, P.ABSOLUTE_DATE)
    # Columns of their own, as the value reads them many times.
    parts = spans.withColumns({"_numbers": _numbers(), "_name": _word()})
    dated = parts.withColumn("value", _unless_null(absolute_date_value(F.col("_numbers"), F.col("_name"))))
    return dated.select(*keys, "begin", "end", F.col("match").alias("text"), "value")


def relative_date_value(match: str = "match", anchor: _dt.date = DEFAULT_ANCHOR) -> Column:
    """The ``yyyy/MM/dd`` value of a relative or year-less date against ``anchor``."""
    a = F.lit(anchor)
    words = F.split(F.lower(match), " ")
    w0, w1, w2 = (F.get(words, i) for i in range(3))
    weekdays = F.array(*[F.lit(d) for d in P.WEEKDAY_NAMES])
    wd = F.array_position(weekdays, w1).cast("int") - 1
    today_wd = F.weekday(a)
    number = F.get(_numbers(match), 0).try_cast("long")
    num = F.when(number <= MOST_UNITS, number.cast("int"))
    name = _word(match)

    def unit_of(word: Column) -> Column:
        return F.regexp_replace(word, "s$", "")

    def shift(n: Column, unit: Column) -> Column:
        return (
            F.when(unit == "day", F.date_add(a, n))
            .when(unit == "week", F.date_add(a, n * 7))
            .when(unit == "month", F.add_months(a, n))
            .when(unit == "year", F.add_months(a, n * 12))
        )

    sign = F.when(w0 == "next", 1).otherwise(-1)
    value = (
        F.when(w0 == "today", a)
        .when(w0 == "tomorrow", F.date_add(a, 1))
        .when(w0 == "yesterday", F.date_sub(a, 1))
        .when(w0.isin("next", "last") & w1.isin("week", "month", "year"), shift(sign, w1))
        .when((w0 == "next") & (wd >= 0), F.date_add(a, F.pmod(wd - today_wd - 1, F.lit(7)) + 1))
        .when((w0 == "last") & (wd >= 0), F.date_sub(a, F.pmod(today_wd - wd - 1, F.lit(7)) + 1))
        .when((w0 == "this") & (wd >= 0), F.date_add(F.date_sub(a, today_wd), wd))
        .when(w2 == "ago", shift(-num, unit_of(w1)))
        .when(w0 == "in", shift(num, unit_of(w2)))
        .when(num.isNotNull(), _ymd_date(F.lit(anchor.year), _month_number(name), num))
    )
    return F.when(F.year(value).between(1, 9999), F.date_format(value, "yyyy/MM/dd"))


def resolve_relative_dates(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    anchor: _dt.date = DEFAULT_ANCHOR,
) -> DataFrame:
    """Relative and year-less dates resolved against a fixed anchor date.

    Understands today/tomorrow/yesterday, next/last week, month or year,
    next/last/this weekday, 'N units ago', 'in N units', and a month with a
    day but no year (taken in the anchor's year).  The clock is never read.
    Returns ``keys + [begin, end, text, value]``.
    """
    spans = pattern_spans(docs, keys, text, P.RELATIVE_DATE)
    resolved = spans.withColumn("value", _unless_null(relative_date_value(anchor=anchor)))
    return resolved.select(*keys, "begin", "end", F.col("match").alias("text"), "value")


CONTACT_KINDS = {"email": P.EMAIL, "phone": P.PHONE, "address": P.ADDRESS}


def contact_value(kind: Column, text: Column) -> Column:
    """Normal form of a contact: lower-cased e-mail, phone digits, address."""
    return (
        F.when(kind == "email", F.lower(text))
        .when(kind == "phone", F.regexp_replace(F.regexp_replace(text, r"^\+1", ""), "[^0-9]", ""))
        .otherwise(F.regexp_replace(text, r"\s+", " "))
    )


def extract_contacts(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """E-mail addresses, phone numbers and street addresses found in raw text.

    Card numbers and IP addresses are not phones: a phone never touches
    another digit.  Returns ``keys + [kind, begin, end, text, value]``.
    """
    parts = []
    for kind, pat in CONTACT_KINDS.items():
        spans = pattern_spans(docs, keys, text, pat)
        parts.append(spans.select(*keys, F.lit(kind).alias("kind"), "begin", "end", F.col("match").alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("value", contact_value(F.col("kind"), F.col("text")))


def find_all(
    docs: DataFrame, phrases: DataFrame, keys: Sequence[str], text: str = "text", phrase: str = "phrase"
) -> DataFrame:
    """Every phrase, date, e-mail, phone and address in each row's text.

    Returns ``keys + [kind, begin, end, text, value]``.  Phrase values are the
    normal (lower-cased) phrase; dates are ``yyyy/MM/dd``.  Each pattern runs
    as its own branch.  All are found where the rows are; a phrase found in copies of
    a row counts once.
    """
    keys = list(keys)
    ph = match_phrases(docs, phrases, keys, text, phrase).distinct().select(
        *keys, F.lit("phrase").alias("kind"), "begin", "end", "text", F.col("phrase").alias("value")
    )
    ab = match_dates(docs, keys, text).select(*keys, F.lit("date").alias("kind"), "begin", "end", "text", "value")
    rel = resolve_relative_dates(docs, keys, text).select(
        *keys, F.lit("date").alias("kind"), "begin", "end", "text", "value"
    )
    return ph.unionByName(ab).unionByName(rel).unionByName(extract_contacts(docs, keys, text))
