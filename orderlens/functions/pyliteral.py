"""Python-literal cells (``repr`` of dicts and lists) rewritten as JSON text.

Text exports store nested order fields the way Python prints them: single or
double quoted strings with ``\\x``, ``\\u`` and ``\\U`` escapes, and ``None``,
``True`` and ``False``. A cell is split into quoted and unquoted tokens with
one regular expression; keywords are renamed only outside quotes and quote
characters are escaped inside single-quoted strings. Escapes JSON lacks are
then rewritten once over the whole text. The result is strict JSON that
``from_json`` reads in the JVM. Nothing is evaluated. Tuples become lists and a
comma before a closing bracket is dropped.

The steps are separate functions so that a caller can project each one as
its own column; Catalyst then plans small expressions instead of one tree
that repeats the cell many times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.strictjson import one_json_value

# Quoted strings (either quote, backslash escapes) or a run of unquoted text.
TOKEN_PATTERN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++"""

# An escape is real when an even run of backslashes (possibly none) precedes it.
_UNESCAPED = r"(?<!\\)((?:\\\\)*+)"
_MARK = "\u0001"

# Stands between two strings that Python joins to one.
_JOIN = "\u0005"

# Words that are literals in JSON but not in Python.
_JSON_WORDS = r"\b(?:null|true|false)\b"

# A comma after an element and before a closing bracket.
_LAST_COMMA = r"(?<![\[{(,\s])\s*,(\s*[\]})])"


def literal_tokens(cell: Column) -> Column:
    """Quoted and unquoted tokens of a cell, in order."""
    return F.regexp_extract_all(cell, F.lit(TOKEN_PATTERN), 0)


def _token_to_json(tok: Column) -> Column:
    first = F.left(tok, F.lit(1))
    inner = F.substr(tok, F.lit(2), F.length(tok) - F.lit(2))
    quoted = F.regexp_replace(inner, _UNESCAPED + '"', r'$1\\"')
    controls = F.translate(quoted, "\n\r\t", "\u0002\u0003\u0004")
    bare = F.regexp_replace(tok, r"\bNone\b", "null")
    bare = F.regexp_replace(bare, r"\bTrue\b", "true")
    bare = F.regexp_replace(bare, r"\bFalse\b", "false")
    bare = F.translate(F.regexp_replace(bare, _LAST_COMMA, "$1"), "()", "[]")
    # Numbers may start or end with their point, and strings may have a mark of their type.
    bare = F.when(F.rlike(bare, F.lit(r"[.uU]")), F.regexp_replace(F.regexp_replace(F.regexp_replace(
        bare, r"(?<![\w.])\.(?=\d)", "0."), r"(?<=\d)\.(?![\w.])", ".0"), r"(?<!\w)[uU]$", "")).otherwise(bare)
    bare = F.when(F.rlike(tok, F.lit(_JSON_WORDS)), F.lit("not a literal")).otherwise(bare)
    return F.when(first == "'", F.concat(F.lit('"'), controls, F.lit('"'))).when(
        first == '"', F.translate(tok, "\n\r\t", "\u0002\u0003\u0004")).otherwise(bare)


def _is_quoted(tok: Column) -> Column:
    return F.coalesce(F.left(tok, F.lit(1)).isin("'", '"'), F.lit(False))


def _joined_strings(tokens: Column) -> Column:
    """Converted tokens, with ``_JOIN`` in place of what stands between neighbouring strings."""
    def convert(tok: Column, i: Column) -> Column:
        before, after = F.when(i > 0, F.get(tokens, i - 1)), F.get(tokens, i + 1)
        between = _is_quoted(before) & F.rlike(tok, F.lit(r"^\s*[uU]?$")) & _is_quoted(after)
        adjacent = F.when(_is_quoted(tok) & _is_quoted(before), F.lit(_JOIN)).otherwise(F.lit(""))
        return F.when(between, F.lit(_JOIN)).otherwise(F.concat(adjacent, _token_to_json(tok)))

    return F.replace(F.array_join(F.transform(tokens, convert), ""), F.lit(f'"{_JOIN}"'), F.lit(""))


def brackets_match(tokens: Column) -> Column:
    """True if every bracket outside quotes is closed by one of its kind, in order."""
    bare = F.array_join(F.filter(tokens, lambda t: ~_is_quoted(t)), "")
    signs = F.regexp_extract_all(bare, F.lit(r"[\[\](){}]"), 0)
    opened = F.aggregate(signs, F.lit(""), lambda stack, sign: F.when(sign.isin("[", "(", "{"), F.concat(sign, stack)).when(
        F.concat(F.left(stack, F.lit(1)), sign).isin("[]", "()", "{}"), F.substr(stack, F.lit(2))).otherwise(F.lit("!")))
    return opened == ""


def tokens_to_json(tokens: Column, cell: Column) -> Column:
    """Join converted tokens; null when the tokens do not cover the whole cell.

    An unterminated quote leaves a gap between tokens, so such cells are
    reported as undecodable (null). So are cells that are tuples themselves.
    """
    covered = F.aggregate(tokens, F.lit(0), lambda acc, t: acc + F.length(t))
    # Round brackets become square ones, so their kinds are told apart here; the JSON parser checks the others.
    sound = F.when(F.rlike(cell, F.lit(r"[()]")), brackets_match(tokens)).otherwise(F.lit(True))
    # Strings are neighbours only where a quote follows another one directly or after blanks.
    text = F.when(F.rlike(cell, F.lit(r"""['"]\s*[uU]?['"]""")), _joined_strings(tokens)).otherwise(
        F.array_join(F.transform(tokens, _token_to_json), ""))
    return F.when((covered == F.length(cell)) & ~F.startswith(cell, F.lit("(")) & sound, text)


def _code_point_escape(code: Column) -> Column:
    """JSON escape text for a code point of 8 hex digits, or of octal digits after an ``o`` (a surrogate pair above U+FFFF)."""
    cp = F.when(F.startswith(code, F.lit("o")), F.conv(F.substr(code, F.lit(2)), 8, 10)).otherwise(F.conv(code, 16, 10)).cast("long")
    v = cp - F.lit(0x10000)
    hi = F.lit(0xD800) + F.shiftright(v, 10)
    lo = F.lit(0xDC00) + v.bitwiseAND(F.lit(0x3FF))
    return (
        F.when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(F.hex(cp), 4, "0")))
        .when(cp <= 0x10FFFF, F.concat(F.lit("\\u"), F.hex(hi), F.lit("\\u"), F.hex(lo)))
        .otherwise(F.concat(F.lit("\\U"), code))
    )


def finish_json(text: Column) -> Column:
    """Rewrite Python-only escapes (``\\x``, ``\\'``, ``\\U``, raw control characters) as JSON."""
    s = F.regexp_replace(text, _UNESCAPED + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    s = F.regexp_replace(s, _UNESCAPED + r"\\'", "$1'")
    s = F.regexp_replace(s, _UNESCAPED + r"\\U([0-9a-fA-F]{8})", "$1" + _MARK + "$2")
    rare = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        s, _UNESCAPED + r"\\v", r"$1\\u000b"), _UNESCAPED + r"\\a", r"$1\\u0007"), _UNESCAPED + r"\\([0-7]{1,3})", "$1" + _MARK + "o$2;")
    s = F.when(F.rlike(s, F.lit(r"\\[va0-7]")), rare).otherwise(s)
    s = F.replace(F.replace(F.replace(s, F.lit("\u0002"), F.lit("\\n")), F.lit("\u0003"), F.lit("\\r")),
                  F.lit("\u0004"), F.lit("\\t"))
    return s


def expand_code_points(text: Column) -> Column:
    """Replace the marked escapes left by ``finish_json`` with JSON escapes."""
    pieces = F.split(text, _MARK + "(?:o[0-7]+;|[0-9a-fA-F]{8})")
    codes = F.regexp_extract_all(text, F.lit(_MARK + "(o[0-7]+|[0-9a-fA-F]{8})"), 1)
    expanded = F.aggregate(
        F.sequence(F.lit(1), F.size(codes)),
        F.get(pieces, 0),
        lambda acc, i: F.concat(acc, _code_point_escape(F.element_at(codes, i)), F.element_at(pieces, i + 1)),
    )
    return F.when(F.instr(text, _MARK) > 0, expanded).otherwise(text)


def python_literal_to_json(cell: Column) -> Column:
    """JSON text for a Python-literal cell in one expression (for small inputs and tests)."""
    return expand_code_points(finish_json(tokens_to_json(literal_tokens(cell), cell)))


def json_is_kind(json_text: Column, kind: str) -> Column:
    """True when ``json_text`` is one complete JSON object ('dict') or array ('list')."""
    opener = "{" if kind == "dict" else "["
    return F.coalesce(
        F.startswith(F.ltrim(json_text), F.lit(opener)) & one_json_value(json_text), F.lit(False)
    )


def is_python_literal(cell: Column, kind: str) -> Column:
    """True when ``cell`` is one complete literal of ``kind`` ('dict' or 'list')."""
    return json_is_kind(python_literal_to_json(cell), kind)
