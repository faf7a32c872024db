"""String rules: the routing blank test and the validation trim.

Both are regular expressions evaluated by the JVM (``rlike`` and
``regexp_replace``), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the routing treats as blank (the whitespace test of the routing
# step): U+0009-000D, U+001C-001F, U+0020, U+1680, U+2000-2006, U+2008-200A,
# U+2028, U+2029, U+205F, U+3000. U+00A0, U+0085 and U+202F are not blank.
BLANK_CHARS = (
    r"\u0009-\u000D\u001C-\u001F\u0020\u1680\u2000-\u2006\u2008-\u200A"
    r"\u2028\u2029\u205F\u3000"
)

# Characters stripped from both ends of a submitted name: those for which
# Python's str.isspace holds. U+0009-000D, U+001C-001F, U+0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
STRIP_CHARS = (
    r"\u0009-\u000D\u001C-\u001F\u0020\u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000"
)

_BLANK_RE = r"\A[" + BLANK_CHARS + r"]*\z"
_STRIP_RE = r"\A[" + STRIP_CHARS + r"]+|[" + STRIP_CHARS + r"]+\z"


def is_blank(name: Column) -> Column:
    """True when ``name`` is null, empty or made only of blank characters."""
    return F.coalesce(name, F.lit("")).rlike(_BLANK_RE)


def strip_space(name: Column) -> Column:
    """Remove whitespace (Python's ``str.isspace`` set) from both ends."""
    return F.regexp_replace(name, _STRIP_RE, "")
