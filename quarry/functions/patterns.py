"""Regular expressions and word lists shared by the text operators.

All patterns are Java regular expressions, evaluated inside the JVM by
``regexp_extract_all``, ``split`` and ``rlike``; none runs in Python.
"""

# Token pattern: a run of non-space characters that neither starts nor ends
# with punctuation, or one punctuation character on its own.  Dates such as
# 03/04/2031, percentages and codes such as ZX-900 stay whole, while a
# trailing full stop becomes its own token.
TOKEN_PATTERN = (
    r'[^ \t\r\n.,;:!?()"*-](?:[^ \t\r\n]*[^ \t\r\n.,;:!?()"*-])?'
    r'|[.,;:!?()"*-]'
)

# Words whose trailing full stop does not end a sentence (matched in any case).
SENTENCE_ABBREVIATIONS = ["Inc", "Ltd", "Corp", "Co", "Mr", "Mrs", "Ms", "Dr", "St", "No", "vs", "etc"]

_ABBREV = "|".join(a.lower() for a in SENTENCE_ABBREVIATIONS)

# Separator between sentences: the white space after a line feed, after '!' or
# '?', or after a '.' that does not close a listed abbreviation or an
# initialism (single letters each followed by '.', as in U.S. or S.A.).
SENTENCE_SEPARATOR = (
    r"[ \t\r]*\n[ \t\r\n]*"
    r"|(?<=[!?])[ \t\r\n]+"
    r"|(?<!(?<![\p{L}\p{N}])(?i:" + _ABBREV + r")\.)"
    r"(?<!(?<![\p{L}\p{N}])\p{L}\.)"
    r"(?<=\.)[ \t\r\n]+"
)

# English month names, January first; position + 1 is the month number.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
# Three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = [m[:3] for m in MONTH_NAMES]
# Weekday names, Monday first; position is the offset from Monday.
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

_MONTHS = "|".join(MONTH_NAMES)
_MONTHS_ANY = "|".join(MONTH_NAMES + MONTH_ABBREVIATIONS)
_WEEKDAYS = "|".join(WEEKDAY_NAMES)
_EDGE_L = r"(?<![\p{L}\p{N}])"
_EDGE_R = r"(?![\p{L}\p{N}])"

# Written calendar dates with a year: M/d/yyyy (month first), M-d-yyyy,
# yyyy-M-d, "Month d, yyyy" and "d Month yyyy", not touching a letter or digit.
ABSOLUTE_DATE = (
    _EDGE_L + r"(?:"
    r"\d{1,2}/\d{1,2}/\d{4}"
    r"|\d{1,2}-\d{1,2}-\d{4}"
    r"|\d{4}-\d{1,2}-\d{1,2}"
    r"|(?i:" + _MONTHS + r") \d{1,2}, \d{4}"
    r"|\d{1,2} (?i:" + _MONTHS + r") \d{4}"
    r")" + _EDGE_R
)

# Relative and year-less dates, as whole words in any case: a day word;
# next/last week, month or year; next/last/this weekday; "N units ago";
# "in N units"; a month and day in either order.  A month and day followed by
# a year belongs to ABSOLUTE_DATE and is skipped here; only four digits are a year.
RELATIVE_DATE = (
    _EDGE_L + r"(?i:"
    r"today|tomorrow|yesterday"
    r"|(?:next|last) (?:week|month|year)"
    r"|(?:next|last|this) (?:" + _WEEKDAYS + r")"
    r"|\d+ (?:day|week|month|year)s? ago"
    r"|in \d+ (?:day|week|month|year)s?"
    r"|(?:" + _MONTHS_ANY + r") \d{1,2}(?!\d)(?!,? ?\d{4}(?!\d))"
    r"|\d{1,2} (?:" + _MONTHS_ANY + r")" + _EDGE_R + r"(?!,? ?\d{4}(?!\d))"
    r")" + _EDGE_R
)

# E-mail address: local part, '@', dot-separated labels, last label letters.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}(?![A-Za-z0-9])"

# North-American phone layouts, longest first, never touching another digit.
PHONE = (
    r"(?<![0-9])(?:"
    r"\+1 \(\d{3}\) \d{3}-\d{4}"
    r"|\(\d{3}\) \d{3}-\d{4}"
    r"|\d{3}-\d{3}-\d{4}"
    r"|\d{3}\.\d{3}\.\d{4}"
    r"|\d{3}-\d{4}"
    r")(?![0-9])"
)

# Street suffixes accepted in an address.
STREET_SUFFIXES = ["St.", "St", "Ave", "Avenue", "Dr", "dr", "Rd", "Road", "Lane", "Blvd"]

_SUFFIX = "|".join(s.replace(".", r"\.") for s in sorted(STREET_SUFFIXES, key=len, reverse=True))
_CAP_WORD = r"\p{Lu}[\p{L}']*"

# Street address: number, capitalised street words, suffix, town, state, ZIP.
ADDRESS = (
    _EDGE_L + r"\d{1,5}[ \t]+(?:" + _CAP_WORD + r"[ \t]+)+?(?:" + _SUFFIX + r"),[ \t]+"
    + _CAP_WORD + r"(?:[ \t]+" + _CAP_WORD + r")*,[ \t]+\p{Lu}{2}[ \t]+\d{5}(?![0-9])"
)

# Negation words for the sentiment model; a term after one of them, up to the
# next clause punctuation, is counted as negated.
NEGATION_WORDS = ["not", "no", "never", "dont", "didnt", "doesnt", "isnt", "wasnt", "cant", "wont"]
# Tokens that end a negation scope.
CLAUSE_PUNCTUATION = [".", ",", ";", ":", "!", "?"]
