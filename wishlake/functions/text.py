"""Parse and normalise text from the shop's pages: HTML entities, prices in reais and titles."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
)

# HTML entities used by the shop. The ampersand comes last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&"}


def visible_text(markup: Column | str) -> Column:
    """Decode HTML entities in an element's text once and trim surrounding ASCII whitespace."""
    for entity, character in _ENTITIES.items():
        markup = replace(markup, lit(entity), lit(character))
    return btrim(markup, lit(" \t\n\v\f\r"))


def parse_reais(text: Column | str) -> Column:
    """Parse the first amount formatted like ``1.234,56``, returning null if there is none."""
    amount = regexp_substr(text, lit(r"[0-9][0-9.]*,[0-9]{2}"))
    return translate(amount, ",.", ".").try_cast("double")


def strip_accents(text: Column | str) -> Column:
    """Decompose text (NFD) and remove nonspacing marks. Uses Arrow because Spark lacks Unicode normalisation."""

    # Nested functions are serialised by value, so executors do not need this package installed.
    @arrow_udf("string")
    def remove_nonspacing_marks(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, form="NFD"), pattern=r"\p{Mn}+", replacement=""
        )

    return remove_nonspacing_marks(text)


def slugify(text: Column | str) -> Column:
    """``Ação & Reação!`` becomes ``acao-reacao``, however its accents are encoded."""
    return btrim(
        regexp_replace(lower(strip_accents(text)), "[^a-z0-9]+", "-"), lit("-")
    )
