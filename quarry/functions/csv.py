"""Column expressions that split delimited text lines and build key/value records.

Everything here is a built-in Spark expression, so parsing runs inside the JVM next to the scan.
Splitting follows one rule set:

* a quote opens a field only as the field's first character;
* inside a quoted field a doubled quote is one quote, and a quote followed by the delimiter or the
  end of the line closes the field; any other quote is literal;
* an unclosed quoted field runs to the end of the line (a record never spans lines);
* outside quoted fields quotes, backslashes and spaces are literal;
* empty fields are kept, so a line with k delimiters outside quotes has k + 1 fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def _rx(ch: str) -> str:
    """Escape one delimiter or quote character for a Java regular expression."""
    if len(ch) != 1 or ch.isalnum() or ch in "\r\n":
        raise ValueError(f"delimiter and quote must be one non-alphanumeric character, got {ch!r}")
    return "\\" + ch


def field_pattern(delimiter: str = ",", quote: str = '"') -> str:
    """Regex matching one delimiter plus the raw field after it (quotes still in place).

    Possessive quantifiers keep the match linear in the line length, even for fields of
    millions of characters.
    """
    d, q = _rx(delimiter), _rx(quote)
    quoted = f"{q}(?:[^{q}]++|{q}{q}|{q}(?!{d}|\\z))*+(?:{q}|\\z)"
    return f"{d}({quoted}|[^{d}]*+)"


def unquote_pattern(quote: str = '"') -> str:
    """Regex whose first group is the body of a raw quoted field, escapes still doubled."""
    q = _rx(quote)
    return f"^{q}((?:[^{q}]++|{q}{q}|{q}(?!\\z))*+){q}?\\z"


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return, so CRLF files read like LF files."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty or space-only line (after its line end was stripped)."""
    return F.trim(line) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Drop a leading byte-order mark, which some editors put before a header."""
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def unquote_field(raw: Column, quote: str = '"') -> Column:
    """Turn one raw field into its value: strip the quotes and undouble escaped quotes."""
    body = F.regexp_extract(raw, unquote_pattern(quote), 1)
    return F.when(raw.startswith(quote), F.replace(body, F.lit(quote * 2), F.lit(quote))).otherwise(raw)


def split_fields(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """array<string> of the unquoted fields of a line."""
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(field_pattern(delimiter, quote)), 1)
    return F.transform(raw, lambda f: unquote_field(f, quote))


def split_lenient(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Fields of a line where text after a closing quote belongs to the field: ``"x"y`` gives ``xy``."""
    d, q = _rx(delimiter), _rx(quote)
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(f"{d}((?:{q}(?:[^{q}]++|{q}{q})*+(?:{q}|\\z))?+[^{d}]*+)"), 1)
    quoted = f"^{q}((?:[^{q}]++|{q}{q})*+){q}?+(?s:(.*))\\z"

    def value(field: Column) -> Column:
        body = F.replace(F.regexp_extract(field, quoted, 1), F.lit(quote * 2), F.lit(quote))
        return F.when(field.startswith(quote), F.concat(body, F.regexp_extract(field, quoted, 2))).otherwise(field)

    return F.transform(raw, value)


def header_names(header_line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Upper-cased column names of a header line; not trimmed, empty and repeated names kept."""
    fields = split_fields(strip_byte_order_mark(header_line), delimiter, quote)
    return F.transform(fields, lambda f: F.upper(f))


def last_positions(names: Column) -> Column:
    """0-based positions holding the last occurrence of each name, in header order.

    When a header repeats a name, the later column wins, so only these positions build records.
    """
    n = F.size(names)
    return F.when(
        n > 0,
        F.filter(
            F.sequence(F.lit(0), n - 1),
            lambda i: ~F.array_contains(F.slice(names, i + 2, n), F.get(names, i)),
        ),
    ).otherwise(F.array().cast("array<int>"))


def zip_record(names: Column, positions: Column, fields: Column) -> Column:
    """map<string,string> pairing field i with name i at the given positions.

    Names without a field (short rows) and empty values are left out; surplus fields beyond the
    header are never looked at. '0', ' ' and 'NULL' are ordinary values.
    """
    entries = F.transform(
        positions,
        lambda i: F.struct(F.get(names, i).alias("key"), F.get(fields, i).alias("value")),
    )
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != ""))
    return F.map_from_entries(kept)


def longest_field(fields: Column) -> Column:
    """Length in characters of the longest field of an array of fields (0 for none)."""
    return F.coalesce(F.array_max(F.transform(fields, lambda f: F.length(f))), F.lit(0))
