"""Link extraction from HTML index pages."""

import html
import re
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

# An attribute value may contain ">" only if it is quoted.
_VALUE = r"""(?>"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_TAG_NAME_END = r"(?=[\s/>])"

# Each match consumes one markup token, so anchors inside comments, scripts or attribute values are ignored.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style){_TAG_NAME_END}.*?(?:</\1{_TAG_NAME_END}|\z)",
        rf"<a{_TAG_NAME_END}({_ATTRIBUTES})>",
        rf"<[a-z]{_ATTRIBUTES}>?",
    ]
)
_OTHER_ATTRIBUTE = rf"[\s/]*+(?!href(?![^\s/=]))[^\s/][^\s/=]*+(?:\s*+=\s*+{_VALUE})?+"
_HREF = rf"(?is)\A(?:{_OTHER_ATTRIBUTE})*+[\s/]*+href\s*+=\s*+({_VALUE})"

_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")


def extract_anchor_attributes(page: Column) -> Column:
    """Extract the attribute text of each ``a`` element, in document order."""
    return array_remove(regexp_extract_all(page, lit(_MARKUP), 2), "")


def extract_raw_href(attributes: Column) -> Column:
    """Extract the first ``href`` value, unquoted but with entities undecoded, or an empty string if there is none."""
    return regexp_replace(
        regexp_extract(attributes, _HREF, 1), r"""(?s)\A(["'])(.*)\1\z""", "$2"
    )


def _decode_entity(match: re.Match) -> str:
    """Decode an entity in an attribute. Named entities must match in full, so ``?a=1&copy=2`` is left unchanged."""
    return (
        html.unescape(match[0])
        if match[1].startswith("#") or match[1] in html5
        else match[0]
    )


def decode_entities(text: Column) -> Column:
    """Decode HTML entities. Spark has no entity lookup table, so values containing ``&`` go through a pandas UDF."""

    @pandas_udf("string")
    def decode(texts: pd.Series) -> pd.Series:
        return texts.str.replace(_ENTITY, _decode_entity, regex=True)

    return coalesce(decode(when(text.contains("&"), text)), text)
