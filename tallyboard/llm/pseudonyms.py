"""Replace PII in a corpus with format-preserving pseudonyms.

A pseudonym is a keyed permutation of the value within its format. Equal values therefore get equal
pseudonyms across documents, runs and clusters, and distinct values stay distinct, with no lookup table to
build, shuffle or secure. Anyone with the key can reverse the pseudonymization.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyboard.llm.feistel import FeistelCipher
from tallyboard.llm.personal_data import PII_TYPES, LATIN_LETTERS
from tallyboard.llm.rows import column
from tallyboard.llm.tasks import map_column

MIN_KEY_BYTES = 16

_RESULT_TYPE = (
    "struct<text: string, spans: array<struct<kind: string, start: int, stop: int>>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
)

# A match must not be part of a longer word or number, except that a date may be followed by an ISO 8601 time.
_BEFORE = "(?<![A-Za-z0-9])"
_AFTER = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"

# Every value contains an anchor within its first _REACH characters, so only the text around anchors is searched.
_ANCHOR, _REACH = re.compile("[0-9@]"), 65
_MATCH_START_PATTERN = re.compile(f"{_BEFORE}[A-Za-z0-9{LATIN_LETTERS}+(]")

# Upper bound on the number of characters any pattern reads.
_MAX_MATCH_LENGTH = 1024

Span = tuple[str, int, int]
PiiMatch = tuple[str, int, int, str]


class Pseudonymizer:
    """Detects and pseudonymizes PII in individual strings."""

    def __init__(
        self, key: bytes, kinds: Iterable[str] = tuple(PII_TYPES), restore: bool = False
    ) -> None:
        if len(key) < MIN_KEY_BYTES:
            raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
        self._cipher = FeistelCipher(key, inverse=restore)
        self._patterns = {
            kind: re.compile(f"(?:{PII_TYPES[kind].pattern}){_AFTER}", re.ASCII)
            for kind in kinds
        }
        self._any = re.compile(
            "|".join(pattern.pattern for pattern in self._patterns.values()), re.ASCII
        )

    def rewrite(self, text: str) -> tuple[str, list[Span]]:
        """Return the rewritten text, along with the kind and character range of each pseudonym in it."""
        parts, spans, input_pos, output_len = [], [], 0, 0
        for kind, start, stop, pseudonym in self._find(text):
            output_len += start - input_pos + len(pseudonym)
            parts += [text[input_pos:start], pseudonym]
            spans.append((kind, output_len - len(pseudonym), output_len))
            input_pos = stop
        return "".join([*parts, text[input_pos:]]), spans

    def _find(self, text: str) -> Iterator[PiiMatch]:
        search_pos = 0
        while anchor := _ANCHOR.search(text, search_pos):
            candidates = _MATCH_START_PATTERN.finditer(
                text, max(search_pos, anchor.start() - _REACH), anchor.end()
            )
            starts = (
                candidate.start()
                for candidate in candidates
                if self._any.match(text, candidate.start())
            )
            match = next(
                filter(None, (self._valid_at(text, start) for start in starts)), None
            )
            search_pos = anchor.end()
            while match:
                yield match
                search_pos = match[2]
                match = self._joined_after(text, search_pos)

    def _joined_after(self, text: str, stop: int) -> PiiMatch | None:
        """Match the second value of a range whose first value ends at `stop`.

        The value is matched on a substring because, in context, it looks like part of a longer number.
        """
        start = stop + 1
        if text.startswith(("-", "/"), stop) and (
            match := self._valid_at(text[start : start + _MAX_MATCH_LENGTH], 0)
        ):
            kind, _, length, pseudonym = match
            return kind, start, start + length, pseudonym
        return None

    def _valid_at(self, text: str, start: int) -> PiiMatch | None:
        for kind, pattern in self._patterns.items():
            match = pattern.match(text, start)
            if match and (
                pseudonym := PII_TYPES[kind].pseudonym(match[0], self._cipher)
            ):
                return kind, start, match.end(), pseudonym
        return None


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Iterable[str] = tuple(PII_TYPES),
    text_col: str = "text",
    spans_col: str | None = "pii",
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize valid values of the given `kinds` throughout each text, or reverse this if `restore` is set.

    Card numbers and IBANs get valid check digits, and dates and addresses remain valid. Both endpoints of a
    range separated by a dash or slash are replaced. Values that fail validation, such as a card number with
    an incorrect check digit, are left unchanged. Restoring recovers every value, but a date without fixed
    field widths and order may be formatted differently.

    Unless None, `spans_col` lists the `kind`, `start` and `stop` of each pseudonym as character offsets into
    the new text, overwriting any column with that name. Null text stays null and has no spans. Rows are
    processed independently, so duplicate rows and other columns are preserved.
    """
    pseudonymizer = Pseudonymizer(key, kinds, restore)

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        has_anchor = pc.match_substring_regex(texts, _ANCHOR.pattern).fill_null(False)
        rewritten = [
            pseudonymizer.rewrite(text) for text in texts.filter(has_anchor).to_pylist()
        ]
        spans_iter = (spans for _, spans in rewritten)
        new_texts = pc.replace_with_mask(
            texts, has_anchor, pa.array([text for text, _ in rewritten], texts.type)
        )
        spans = pa.array(
            [next(spans_iter) if flag else [] for flag in has_anchor.to_pylist()],
            _SPANS_ARROW_TYPE,
        )
        return pa.StructArray.from_arrays([new_texts, spans], ["text", "spans"])

    result = map_column(column(text_col).cast("string"), rewrite_batch, _RESULT_TYPE)
    return docs.withColumns(
        {
            text_col: result["text"],
            **({spans_col: result["spans"]} if spans_col else {}),
        }
    )
