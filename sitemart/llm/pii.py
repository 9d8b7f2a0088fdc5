"""Detect and redact PII with a conditional random field (CRF) over word-shape features.

The tagger is trained on a small labelled table and serialized to the tasks, which decode their
texts in NumPy batches without a shuffle. It supplements the rule-based ``pii_patterns`` with local
phone numbers, mistyped card numbers, secret keys, and names that can be inferred from context.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, struct, xxhash64

from sitemart.llm.crf import Crf, fit_crf
from sitemart.llm.frames import add_columns, column
from sitemart.llm.pii_patterns import PATTERN_KINDS, Finding, find_pattern_matches
from sitemart.llm.word_shapes import Tokens
from sitemart.llm.words import coverage_mask, offsets_from_sizes

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, stop: int>>"
MAX_LABELLED_ROWS = 5_000
MAX_LABELLED_BYTES = 16 << 20


@dataclass(frozen=True)
class PiiTagger:
    """CRF tagger whose label ``n`` maps to ``tags[n]``, a (PII kind, is continuation) pair."""

    crf: Crf
    tags: tuple[tuple[str, bool], ...]

    def tag(self, texts: list[str]) -> list[list[Finding]]:
        """Return the spans predicted by the CRF alone for each text."""
        encoded = [text.encode() for text in texts]
        tokens = Tokens(encoded)
        labels = self.crf.decode(tokens.attributes, tokens.counts)
        findings: list[list[Finding]] = [[] for _ in texts]
        for token_idx in np.flatnonzero(labels):
            spans, (kind, is_continuation) = (
                findings[tokens.owners[token_idx]],
                self.tags[labels[token_idx]],
            )
            extends_span = (
                is_continuation
                and spans
                and self.tags[labels[token_idx - 1]][0] == kind
            )
            start = spans.pop()[1] if extends_span else tokens.starts[token_idx]
            spans.append((kind, start, tokens.stops[token_idx]))
        return [
            spans and _to_code_point_spans(data, spans)
            for data, spans in zip(encoded, findings)
        ]

    def find(self, texts: list[str]) -> tuple[list[list[Finding]], list[list[Finding]]]:
        """Return the pattern matches per text, and those matches merged with the CRF's spans."""
        pattern_spans = [find_pattern_matches(text) for text in texts]
        return pattern_spans, list(
            map(_merge_findings, texts, pattern_spans, self.tag(texts))
        )


def train_tagger(
    labelled_df: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> PiiTagger:
    """Train a tagger on a sample of at most ``max_rows`` rows of ``text`` and ``spans``.

    Each span has a ``kind`` and ``start`` and ``stop`` offsets in code points; every token it
    overlaps is labelled with that kind. Null texts and spans with a null field are ignored. With
    no spans, the tagger predicts nothing. Raises ``ValueError`` if the sample exceeds
    ``MAX_LABELLED_BYTES``.
    """
    valid_df = labelled_df.filter("text IS NOT NULL").select("text", "spans")
    sample_df = valid_df.orderBy(xxhash64("text", "spans")).limit(max_rows)
    if (
        sample_df.select(F.sum(octet_length("text"))).first()[0] or 0
    ) > MAX_LABELLED_BYTES:
        raise ValueError("The labelled texts are too long to train on; lower max_rows")
    examples = sample_df.collect()
    tokens = Tokens([example.text.encode() for example in examples])
    labels = np.zeros(len(tokens.starts), np.int64)
    tag_to_label = {("", False): 0}
    for (text, spans), token_offset, count in zip(
        examples, offsets_from_sizes(tokens.counts), tokens.counts
    ):
        token_indices = np.arange(token_offset, token_offset + count)
        for span in (span for span in spans or () if span and None not in tuple(span)):
            start, stop = (
                len(text[:offset].encode()) for offset in (span.start, span.stop)
            )
            overlapping = token_indices[
                (tokens.starts[token_indices] < stop)
                & (tokens.stops[token_indices] > start)
            ]
            for position, token_idx in enumerate(overlapping):
                labels[token_idx] = tag_to_label.setdefault(
                    (span.kind, position > 0), len(tag_to_label)
                )
    return PiiTagger(
        fit_crf(tokens.attributes, tokens.counts, labels), tuple(tag_to_label)
    )


def find_personal_data(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add the PII spans detected in ``text``, overwriting existing columns of the same names.

    ``pattern_spans`` holds the pattern matches. ``spans`` also includes each CRF span that covers
    at least one additional alphanumeric character. Both contain (kind, start, stop) in code points,
    sorted by kind and then start, with the pattern kinds first. Null and empty texts have no spans,
    long texts are not truncated, and duplicate rows get identical results.
    """

    def detect_batch(texts: list[bytes]) -> dict[str, list]:
        pattern_spans, merged_spans = tagger.find(
            [text.decode(errors="replace") for text in texts]
        )
        return {"pattern_spans": pattern_spans, "spans": merged_spans}

    return add_columns(
        docs,
        detect_batch,
        f"pattern_spans {FINDINGS_SCHEMA}, spans {FINDINGS_SCHEMA}",
        "text",
    )


def redact(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans, null texts
    and all other columns are unchanged.
    """

    def redact_batch(texts: list[bytes]) -> dict[str, list]:
        decoded = [text.decode(errors="replace") for text in texts]
        texts_with_spans = zip(decoded, tagger.find(decoded)[1])
        return {
            "text": [
                _redact_text(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    wrapped_df = docs.select("text", struct(*map(column, docs.columns)).alias("row"))
    redacted_row = (
        col("row").withField("text", coalesce("text", "row.text")).alias("row")
    )
    return (
        add_columns(wrapped_df, redact_batch, "text string", "text")
        .select(redacted_row)
        .select("row.*")
    )


def _to_code_point_spans(data: bytes, spans: list[Finding]) -> list[Finding]:
    leading_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    return [
        (kind, *leading_bytes.searchsorted(bounds).tolist()) for kind, *bounds in spans
    ]


def _merge_findings(
    text: str, certain: list[Finding], tagged: list[Finding]
) -> list[Finding]:
    def sort_key(span: Finding) -> tuple:
        return (*(span[0] != kind for kind in PATTERN_KINDS), *span)

    if certain and tagged:
        covered = coverage_mask(
            *np.array([bounds for _, *bounds in certain]).T, len(text)
        )
        tagged = [
            (kind, start, stop)
            for kind, start, stop in tagged
            if any(
                text[start + offset].isalnum()
                for offset in np.flatnonzero(~covered[start:stop])
            )
        ]
    return sorted(certain + tagged, key=sort_key)


def _redact_text(text: str, spans: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, stop)
    return "".join([*parts, text[cursor:]])
