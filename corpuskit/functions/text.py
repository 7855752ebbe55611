"""Column expressions for document text and record keys.

Everything here is a plain ``Column -> Column`` expression built from
``pyspark.sql.functions``, so it runs inside the JVM and inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that separate tokens: space, tab, line feed, vertical tab,
# form feed and carriage return (Java's ``\s``). No-break space (U+00A0) and
# ideographic space (U+3000) are deliberately not separators.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A word kept by the alphabetic filter: two or more ASCII letters, optionally
# followed by one final NEL (U+0085), LINE SEPARATOR (U+2028) or PARAGRAPH
# SEPARATOR (U+2029) -- the line terminators a Java ``$`` anchor accepts
# before the end of input.
ALPHA_WORD_PATTERN = "^[A-Za-z]{2,}[\\x{0085}\\x{2028}\\x{2029}]?\\z"


def _empty_tokens() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content: Column | str) -> Column:
    """Decode binary content as UTF-8 text without ever failing.

    Each malformed sequence becomes one U+FFFD per maximal subpart (Unicode's
    recommended practice); a leading byte-order mark stays as U+FEFF, and line
    ends, whitespace and case are left untouched. Empty content gives the
    empty string.
    """
    return F.make_valid_utf8(_col(content).cast("string"))


def tokenize(text: Column | str) -> Column:
    """Split text into word tokens the way ``String.split("\\\\s+")`` does.

    * runs of the six ASCII whitespace characters separate tokens;
    * trailing empty tokens are dropped, a leading empty token is kept;
    * empty text gives ``[""]`` and whitespace-only text gives ``[]``;
    * NULL text gives ``[]`` (a document with no tokens).

    Case and punctuation stay as they are.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, WHITESPACE_CLASS + "+\\z", "")
    return (
        F.when(t.isNull(), _empty_tokens())
        .when(t == "", F.array(F.lit("")))
        .when(trimmed == "", _empty_tokens())
        .otherwise(F.split(trimmed, WHITESPACE_CLASS + "+", -1))
    )


def is_alpha_word(word: Column | str) -> Column:
    """True for tokens of two or more ASCII letters (see ``ALPHA_WORD_PATTERN``)."""
    return _col(word).rlike(ALPHA_WORD_PATTERN)


def make_doc_key(doc_class: Column | str, path: Column | str) -> Column:
    """Key of a packed record: the class, ``_``, then the full file URI."""
    return F.concat(_col(doc_class), F.lit("_"), _col(path))


def class_from_key(doc_key: Column | str) -> Column:
    """Class carried by a packed key: the text before its first ``_``.

    A key without ``_`` is its own class; a key starting with ``_`` gives the
    empty class. Directory names containing ``_`` are therefore truncated
    (``sci_med`` and ``sci_space`` both read back as ``sci``).
    """
    return F.substring_index(_col(doc_key), "_", 1)


def source_from_key(doc_key: Column | str) -> Column:
    """Text after the first ``_`` of a packed key, or NULL when it has none."""
    k = _col(doc_key)
    sep = F.instr(k, "_")
    return F.when(sep > 0, F.substring(k, sep + 1, F.lit(2147483647)))


def pair_key(doc_class: Column | str, word: Column | str) -> Column:
    """The ``class<TAB>word`` rendering of a class-word pair."""
    return tsv_line(doc_class, word)


def tsv_line(*cols: Column | str) -> Column:
    """Join fields with tabs, unquoted and unescaped; NULL fields become empty."""
    return F.concat_ws("\t", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def starts_with_bom(content: Column | str) -> Column:
    """True when binary content begins with the UTF-8 byte-order mark EF BB BF."""
    return F.substring(_col(content), 1, 3) == F.unhex(F.lit("EFBBBF"))
