"""Tokenizers and text rendering as Column expressions.

All tokenizers return an ``array<string>`` Column so callers can explode,
posexplode or aggregate as they need; everything stays inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word pieces: after lower-casing, maximal runs of ASCII letters, digits and
# underscores. Every other character separates words, accented letters too.
WORD_PATTERN = r"[a-z0-9_]+"

# A hashtag: '#' followed by a maximal run of Unicode letters, digits or
# underscores; group 1 is the tag itself.
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Lower-cased ASCII word runs of ``text``; null text gives null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def char_tokens(text: Column | str) -> Column:
    """Each code point of the lower-cased text, spaces and punctuation kept.

    Empty text gives a single empty token and null text gives null.
    """
    lowered = F.lower(_col(text))
    return F.when(lowered == "", F.array(F.lit(""))).otherwise(F.split(lowered, ""))


def space_tokens(text: Column | str) -> Column:
    """Split on each single space, keeping case and inner empty tokens.

    Trailing empty tokens are dropped, so ``" a  b  "`` gives
    ``["", "a", "", "b"]``, ``""`` gives ``[""]`` and a line of only spaces
    gives no tokens. Tabs are not separators.
    """
    c = _col(text)
    trimmed = F.regexp_replace(c, " +$", "")
    tokens = F.split(trimmed, " ", -1)
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(tokens))


def hashtags(text: Column | str) -> Column:
    """Hashtags of ``text`` lower-cased and without the '#', in order."""
    raw = F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1)
    return F.transform(raw, lambda t: F.lower(t))


def tokenize(text: Column | str, mode: str = "words") -> Column:
    """Tokenizer by name: ``words``, ``spaces``, ``chars`` or ``hashtags``."""
    modes = {"words": word_tokens, "spaces": space_tokens,
             "chars": char_tokens, "hashtags": hashtags}
    try:
        return modes[mode](text)
    except KeyError:
        raise ValueError(f"unknown tokenizer {mode!r}; use one of {sorted(modes)}")


def render_pair(tag: Column | str, cnt: Column | str) -> Column:
    """``<tag,count>``, the text form of one tag frequency."""
    return F.concat(F.lit("<"), _col(tag), F.lit(","), _col(cnt).cast("string"), F.lit(">"))


def render_double(value: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, with at least one
    digit after the point (``65.0``, ``71.438``, ``0.0005``), and ``null``
    for null. Magnitudes below 1e-4 or from 1e16 use an exponent, as in
    ``1e-05`` or ``1.5e+16``.

    The JVM's own text has the shortest digits but switches to an exponent
    outside [1e-3, 1e7); those digits are re-spelled here.
    """
    v = _col(value)
    text = v.cast("string")
    has_exp = F.instr(text, "E") > 0
    mantissa = F.substring_index(text, "E", 1)
    exp = F.substring_index(text, "E", -1).cast("int")
    # Plain spelling from the same digits: via decimal, trailing zeros cut.
    digits = F.regexp_replace(v.cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    short_mantissa = F.regexp_replace(mantissa, r"\.0$", "")
    sci = F.concat(short_mantissa, F.lit("e"), F.format_string("%+03d", exp))
    spelled = (F.when(~has_exp, F.when(F.instr(text, ".") > 0, text)
                      .when(text.isin("NaN", "Infinity", "-Infinity"), text)
                      .otherwise(F.concat(text, F.lit(".0"))))
                .when((exp >= -4) & (exp < 16), plain)
                .otherwise(sci))
    return F.coalesce(spelled, F.lit("null"))


def render_sensor_line(sensor_id: Column | str, ts_ms: Column | str,
                       temperature: Column | str) -> Column:
    """``[id,ts,temp]``, the text form of one sensor reading."""
    return F.concat(F.lit("["), F.coalesce(_col(sensor_id), F.lit("null")), F.lit(","),
                    F.coalesce(_col(ts_ms).cast("string"), F.lit("null")), F.lit(","),
                    render_double(temperature), F.lit("]"))
