"""Decode UTF-8, EUC-JP and Shift_JIS response bodies to text."""

import codecs
from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions import map_lookup
from formbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

UTF_8 = "utf-8"
# Tried in this order because EUC-JP text is often also valid Shift_JIS, while the reverse is rare.
JAPANESE_CHARSETS = ("euc-jp", "shift_jis")
CHARSETS = (UTF_8, *JAPANESE_CHARSETS)
DECLARATION_BYTES = 2048
# Map the charset names that a page may declare to their codecs.
STANDARD_NAMES = {charset: charset for charset in CHARSETS}
WINDOWS_NAMES = dict.fromkeys(("windows-31j", "cp932", "ms932"), "cp932")

_NON_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)[\s>].*?(?:</\1\s*>|\z)"
_META_CHARSET_PATTERN = (
    r"""(?i)<meta(?=[\s/])[^>]*?[\s/"']"""
    r"""(?:content\s*=\s*["']?[^"'>]*?)?charset\s*=\s*["']?\s*([^\s"';/>]+)"""
)


def get_charset_aliases(windows_charsets: bool) -> Mapping[str, str]:
    """Return the supported charset aliases, optionally including those for the Windows variant of Shift_JIS."""
    return STANDARD_NAMES | WINDOWS_NAMES if windows_charsets else STANDARD_NAMES


def _meta_charset(body: Column, declarable: Mapping[str, str]) -> Column:
    """Return the charset from the first meta tag that declares one, or null if it is missing or unsupported."""
    head = F.decode(F.substring(body, 1, DECLARATION_BYTES), "ISO-8859-1")
    name = F.regexp_extract(
        F.regexp_replace(head, _NON_MARKUP_PATTERN, " "), _META_CHARSET_PATTERN, 1
    )
    # Charset names are ASCII, so avoid lower(), which takes seconds to load its Unicode tables on each executor.
    lowercase_name = F.translate(name, ascii_uppercase, ascii_lowercase)
    return (
        map_lookup(declarable, lowercase_name)
        if declarable
        else F.lit(None).cast("string")
    )


def stated_charset(
    body: Column, declarable: Mapping[str, str] = STANDARD_NAMES
) -> Column:
    """Return the charset declared by a body's byte order mark, falling back to its meta tag."""
    return F.when(_has_bom(body), UTF_8).otherwise(_meta_charset(body, declarable))


def _is_valid_in_charset(body: bytes, charset: str) -> bool:
    try:
        body.decode(charset)
    except UnicodeDecodeError:
        return False
    return True


def _valid_charsets_batch(bodies: pa.Array) -> pa.Array:
    charsets_per_body = (
        [charset for charset in CHARSETS if _is_valid_in_charset(body or b"", charset)]
        for body in bodies.to_pylist()
    )
    return pa.array(charsets_per_body, pa.list_(pa.string()))


def valid_charsets(body: Column) -> Column:
    """Return the charsets that decode the entire body without errors."""
    return F.arrow_udf(_valid_charsets_batch, "array<string>")(body)


def _transcode_body(body: bytes | None, charset: str | None) -> tuple:
    if body is not None:
        for candidate in [charset] if charset else JAPANESE_CHARSETS:
            try:
                return candidate, False, body.decode(candidate)
            except UnicodeDecodeError:
                if charset:
                    return charset, True, body.decode(charset, "replace")
    return None, None, None


def _transcode_batch(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
    """Decode each body with its given charset or, if that is null, the first Japanese charset that succeeds."""
    result_type = pa.struct(
        [("charset", pa.string()), ("damaged", pa.bool_()), ("html", pa.string())]
    )
    return pa.array(
        map(_transcode_body, bodies.to_pylist(), charsets.to_pylist()), result_type
    )


def decode_utf8(body: Column) -> Column:
    """Decode bytes as UTF-8, stripping a leading byte order mark and replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(_strip_bom(body).cast("string"))


def _has_bom(body: Column) -> Column:
    return F.substring(body, 1, len(codecs.BOM_UTF8)) == F.lit(codecs.BOM_UTF8)


def _strip_bom(body: Column) -> Column:
    return F.when(
        _has_bom(body), F.substr(body, F.lit(len(codecs.BOM_UTF8) + 1))
    ).otherwise(body)


def decode_bodies(
    captures: DataFrame,
    charset: str | None = None,
    declarable: Mapping[str, str] = STANDARD_NAMES,
    model_guess: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Decode ``body`` and replace it with the ``basis``, ``charset``, ``damaged`` and ``html`` columns.

    ``basis`` records the first matching rule: ``empty``; ``explicit`` (the ``charset`` argument); ``bom``;
    ``meta`` (a ``declarable`` name in the page's head); ``model`` (the ``charset`` from ``model_guess``, if
    provided); ``guess`` (the first charset that decodes the entire body); or ``fallback`` (UTF-8).
    Invalid bytes are replaced with U+FFFD and the page is flagged as ``damaged``.
    Bodies known to be UTF-8 are decoded in the JVM; only the rest are sent to the Python UDF.
    """
    body = F.col("body")
    is_valid_utf8 = F.is_valid_utf8(body.cast("string"))
    if charset:
        resolved_charset = F.lit(
            UTF_8 if codecs.lookup(charset).name == UTF_8 else charset.lower()
        )
        charset_source = F.lit("explicit")
    else:
        captures = captures.withColumn("_declared", stated_charset(body, declarable))
        resolved_charset = F.col("_declared")
        charset_source = (
            F.when(_has_bom(body), "bom")
            .when(resolved_charset.isNotNull(), "meta")
            .otherwise("model")
        )
        if model_guess:
            resolved_charset = F.coalesce(
                resolved_charset,
                model_guess(F.when(resolved_charset.isNull(), body))["charset"],
            )

    transcode_udf = F.arrow_udf(
        _transcode_batch, "charset string, damaged boolean, html string"
    )
    decoded_df = (
        captures.withColumn("_stated", resolved_charset)
        .withColumn("_is_utf8", F.coalesce(F.col("_stated") == UTF_8, is_valid_utf8))
        .withColumn(
            "_other", transcode_udf(F.when(~F.col("_is_utf8"), body), "_stated")
        )
    )
    has_body = F.coalesce(F.length(body) > 0, F.lit(False))
    return decoded_df.select(
        *captures.drop("body", "_declared").columns,
        F.when(~has_body, "empty")
        .when(F.col("_stated").isNotNull(), charset_source)
        .when(F.expr("_is_utf8 OR _other.charset IS NOT NULL"), "guess")
        .otherwise("fallback")
        .alias("basis"),
        F.when(has_body, F.coalesce("_other.charset", F.lit(UTF_8))).alias("charset"),
        (has_body & F.coalesce("_other.damaged", ~is_valid_utf8)).alias("damaged"),
        F.when(has_body, F.coalesce("_other.html", decode_utf8(body))).alias("html"),
    )
