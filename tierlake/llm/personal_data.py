"""Detect and redact personal data (PII) in a corpus. Neither operation requires a shuffle."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierlake.llm.documents import Batches, map_text_blocks
from tierlake.llm.personal_parsers import Span, find_spans

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) in each full text.

    :data:`tierlake.llm.personal_parsers.KINDS` defines the kinds and their order. Offsets are in
    code points, and ``end`` is exclusive. Each input row produces one output row, including
    duplicates and rows with null ids. Null or empty texts have no spans.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_text_blocks(_select_texts(docs), _find_spans_in_batches, schema)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_spans`` and ``text`` with each PII span replaced by ``[KIND]``.

    Overlapping spans are merged and labelled with the first span's kind. Rows are handled as in
    :func:`find_personal_data`, and null texts stay null.
    """
    return map_text_blocks(
        _select_texts(docs), _redact_batches, "doc_id long, n_spans long, text string"
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("binary"))


def _find_block_spans(block: pa.RecordBatch) -> list[list[Span]]:
    texts = block["text"].fill_null(b"").to_pylist()
    return [find_spans(text.lower().decode(errors="replace")) for text in texts]


def _find_spans_in_batches(blocks: Batches) -> Batches:
    for block in blocks:
        spans = pa.array(_find_block_spans(block), _SPANS_TYPE)
        yield pa.record_batch({"doc_id": block["doc_id"], "spans": spans})


def _redact_batches(blocks: Batches) -> Batches:
    for block in blocks:
        spans = _find_block_spans(block)
        texts = [
            (
                None
                if text is None
                else _redact_text(text.decode(errors="replace"), doc_spans)
            )
            for text, doc_spans in zip(block["text"].to_pylist(), spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_spans": pa.array(map(len, spans), pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )


def _redact_text(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
