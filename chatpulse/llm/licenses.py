"""Detect short licence notices in documents, using fuzzy matching to allow for misspellings.

A notice that allows ``e`` edits is split into ``e + 1`` seeds, so every match contains at least one
seed unchanged. A single Aho-Corasick pass finds the seeds, and fuzzy matching only runs on the text
around them.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chatpulse.llm.arrays import lengths_to_offsets
from chatpulse.llm.documents import sanitized_text
from chatpulse.shipping import ship_library


class LicenseNotice(NamedTuple):
    """A phrase that identifies a licence, with the maximum edit distance allowed for a match."""

    phrase: str
    label: str
    max_edits: int


CORE_NOTICES = (
    LicenseNotice("mit license", "mit", 1),
    LicenseNotice("apache license", "apache", 2),
    LicenseNotice("general public license", "gpl", 3),
)
NOTICES = (
    *CORE_NOTICES,
    LicenseNotice("lesser general public license", "lgpl", 2),
    LicenseNotice("affero general public license", "agpl", 2),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("eclipse public license", "epl", 2),
    LicenseNotice("bsd license", "bsd", 1),
    LicenseNotice("creative commons", "cc", 2),
    LicenseNotice("licensed under cc", "cc", 1),
    LicenseNotice("cc by nc", "cc-by-nc", 0),
    LicenseNotice("cc by sa", "cc-by-sa", 0),
    LicenseNotice("public domain", "public-domain", 1),
    LicenseNotice("all rights reserved", "proprietary", 2),
)

# Lower-cases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {"phrase": pa.string(), "label": pa.string()}
    | dict.fromkeys(("edits", "first_word", "start", "end"), pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``notices``, in text order, for each row.

    Text is split on non-alphanumeric ASCII characters, and A to Z are lower-cased. A match is a
    sequence of whole words that, joined by spaces, is within ``max_edits`` of a notice's phrase.
    Each match has its ``phrase``, ``label`` and ``edits``, its ``first_word`` index, and its
    ``start`` and ``end`` code point offsets in the original text. Positions are zero-based. Exact
    matches are always reported; a fuzzy match only if no better or earlier match of the same notice
    overlaps it. A null text has no words.
    """
    for phrase, _, max_edits in notices:
        if phrase != _normalize_text(phrase.encode())[0] or not 0 <= max_edits < len(
            phrase
        ):
            raise ValueError(
                f"{phrase!r} must be lower-case words, longer than its max_edits"
            )
    ship_library(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(notices)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_buffer().to_pybytes()) for text in texts],
                _SCAN_RESULT_TYPE,
            )

    return docs.select("doc_id", scan(sanitized_text()).alias("scan")).select(
        "doc_id", "scan.*"
    )


def _normalize_text(text: bytes) -> tuple[str, int]:
    words = text.translate(_NORMALIZATION_TABLE).split()
    return b" ".join(words).decode(), len(words)


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        seed_index, self._patterns = defaultdict(list), {}
        for notice in notices:
            phrase, num_seeds = notice.phrase, notice.max_edits + 1
            for i in range(num_seeds):
                start = i * len(phrase) // num_seeds
                end = (i + 1) * len(phrase) // num_seeds
                seed_index[phrase[start:end]].append((notice, end - 1))
            self._patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized, n_words = _normalize_text(text)
        seed_hits = self._seeds.iter(normalized) if self._patterns else ()
        candidates = {
            (notice, end - offset)
            for end, entries in seed_hits
            for notice, offset in entries
        }
        matches = {
            match
            for notice, pos in candidates
            for match in self._verify(normalized, notice, pos)
        }
        return n_words, (
            _locate_matches(text, _select_best_matches(matches)) if matches else []
        )

    def _verify(
        self, normalized: str, notice: LicenseNotice, pos: int
    ) -> Iterator[tuple]:
        """Yield ``(edits, start, end, notice)`` for each whole-word match starting near ``pos``."""
        max_edits = notice.max_edits
        length = len(notice.phrase)
        for start in range(
            max(pos - max_edits, 0), min(pos + max_edits + 1, len(normalized))
        ):
            if start and normalized[start - 1] != " ":
                continue
            for end in range(
                start + length - max_edits,
                min(start + length + max_edits, len(normalized)) + 1,
            ):
                if normalized[end : end + 1] in ("", " "):
                    for edits, pattern in enumerate(self._patterns[notice]):
                        if pattern.fullmatch(normalized[start:end]):
                            yield edits, start, end, notice
                            break


def _select_best_matches(matches: set[tuple]) -> list[tuple]:
    selected, covered = [], defaultdict(set)
    for edits, start, end, notice in sorted(matches):
        if edits == 0 or covered[notice].isdisjoint(range(start, end)):
            covered[notice].update(range(start, end))
            selected.append((start, end, edits, notice))
    return sorted(selected)


def _locate_matches(text: bytes, matches: list[tuple]) -> list[tuple]:
    """Map offsets in the normalized text to word indices and offsets in the original text."""
    code_points = np.frombuffer(
        text.translate(_NORMALIZATION_TABLE).decode().encode("utf-32-le"), "<u4"
    )
    word_boundaries = np.flatnonzero(
        np.diff(code_points != 0x20, prepend=False, append=False)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    normalized_starts = lengths_to_offsets(ends - starts + 1)
    located = []
    for start, end, edits, notice in matches:
        start_word, end_word = normalized_starts.searchsorted([start, end])
        located.append(
            (
                notice.phrase,
                notice.label,
                edits,
                start_word,
                starts[start_word],
                ends[end_word - 1],
            )
        )
    return located
