"""Masking and reporting for annotated text spans. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
    when,
)

from quillcast.llm.tables import sanitised_text
from quillcast.llm.tasks import text_slices


def mask_spans(documents: DataFrame, spans: Column) -> DataFrame:
    """Replace each span of ``text`` with ``[KIND]``, and update ``n_chars`` if that column exists.

    Overlapping spans share one mask, which uses the first span's kind. Rows without spans are unchanged, including
    those with null text.
    """

    @arrow_udf("string")
    def mask_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = (
            map(masked, texts[rows].to_pylist(), span_lists[rows].to_pylist())
            for rows in text_slices(texts)
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in chunks])

    # Only texts with spans are serialised to and from the Python workers.
    masked_text = mask_udf(when(size(spans) > 0, sanitised_text()), spans)
    updates = {"text": coalesce(masked_text, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(
            length(masked_text).cast(documents.schema["n_chars"].dataType), "n_chars"
        )
    return documents.withColumns(updates)


def masked(text: str | None, spans: Iterable[dict]) -> str | None:
    if text is None:
        return None
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]


def span_report(spans: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return summary columns for a span array: a count per base kind, a hash of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans)).alias("spans"),
    ]
