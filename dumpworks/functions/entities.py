"""Single-pass decoding of character entities, as a Spark expression.

Decodes ``&amp; &lt; &gt; &quot; &apos;`` and numeric references
(``&#39;``, ``&#xA;``) exactly once: ``&amp;lt;`` becomes ``&lt;``, not
``<``. The text is split at ``&`` and each piece is decoded on its own prefix,
so no replacement can see the output of another. Unknown or malformed
references are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
"""The predefined XML entities and the characters they stand for."""


def code_point_char(code: Column) -> Column:
    """The character for a Unicode code point (big-endian UTF-32 decode of its 4 bytes)."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def decode_entities(col: Column | str) -> Column:
    """Decode XML/HTML character entities once (see module doc)."""
    text = F.col(col) if isinstance(col, str) else col
    parts = F.split(text, "&", -1)

    def piece(p: Column) -> Column:
        named = F.regexp_extract(p, r"^(amp|lt|gt|quot|apos);", 1)
        dec = F.regexp_extract(p, r"^#0*([0-9]{1,7});", 1)
        hexa = F.regexp_extract(p, r"^#[xX]0*([0-9a-fA-F]{1,6});", 1)
        code = F.coalesce(
            F.nullif(dec, F.lit("")).try_cast("int"),
            F.conv(F.nullif(hexa, F.lit("")), 16, 10).try_cast("int"),
        )
        valid = code.isNotNull() & (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        named_char = F.create_map(*[x for k, v in NAMED_ENTITIES.items() for x in (F.lit(k), F.lit(v))])[named]
        return (
            F.when(named != "", F.concat(named_char, F.regexp_replace(p, r"^[a-z]+;", "")))
            .when(valid, F.concat(code_point_char(code), F.regexp_replace(p, r"^#[xX]?[0-9a-fA-F]+;", "")))
            .otherwise(F.concat(F.lit("&"), p))
        )

    tail = F.array_join(F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), piece), "")
    return F.when(text.contains("&"), F.concat(F.element_at(parts, 1), tail)).otherwise(text)
