"""Secret detection in text, using known signatures and Shannon entropy.

For entropy detection, every sufficiently long run of a character class is a candidate. Entropy is
computed over a sliding window, with character counts updated incrementally at each step. Windows
that reach the class's threshold are merged into spans. False positives, such as UUIDs and long
identifiers, are suppressed by an allow-list.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from storemart.llm.corpus import unwrap_rows, sanitized_text, wrap_rows
from storemart.llm.workers import configure_executors

type Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Signature:
    """A regex whose leftmost, non-overlapping matches count if `group` reaches `min_length`."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A character set used to encode keys, with the entropy threshold for flagging a window."""

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching candidates: runs of this class at least one window long."""
        return f"{self.characters}{{{self.window},}}"


SIGNATURES = (
    Signature(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Signature("access", r"AKIA[A-Z0-9]{16,}"),
    Signature("hex", r"[0-9a-f]{24,}"),
)

# Ordered from smallest to largest alphabet. Thresholds are just below the entropy of random keys.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 20, 3.0),
    CharacterClass("entropy_base32", "[A-Z2-7]", 20, 3.6),
    CharacterClass("entropy_base64", "[A-Za-z0-9+/_=-]", 20, 3.9),
)

# Skips the names in `name=value`, so that only the value can mark a span as a placeholder.
_ASSIGNMENT_PREFIX_PATTERN = r"(?:[^=]*+=++(?!$))*+"

# UUIDs; words, camel-case names and numbers joined by separators; placeholders; alphabet sequences.
ALLOW_LIST = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?:(?>(?:[A-Z]?[a-z]{2,})+|[a-z]|[A-Z]*)[0-9]*+(?:[+/_=-]|$))++",
    _ASSIGNMENT_PREFIX_PATTERN + r"(?i:.*(?:example|placeholder|changeme).*)",
    _ASSIGNMENT_PREFIX_PATTERN + r"(?i:.*(?:abcdefgh|01234567).*)",
)


@dataclass(frozen=True)
class Scanner:
    """A secret scanner. Signatures and classes must be valid for both Python's `re` and RE2.

    An entropy span is suppressed if it fully matches an `allow_list` pattern, or if earlier spans
    already cover it. Signature spans are never suppressed.
    """

    signatures: tuple[Signature, ...] = SIGNATURES
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: str) -> list[Span]:
        """Return the secret spans in `text`, sorted by start offset and then by rule order."""
        findings: list[Span] = []
        covered = bytearray(len(text))

        def add_span(kind: str, start: int, end: int) -> None:
            findings.append((kind, start, end))
            covered[start:end] = b"\1" * (end - start)

        for signature in self.signatures:
            for match in re.finditer(signature.pattern, text, re.ASCII):
                if len(match[signature.group]) >= signature.min_length:
                    add_span(signature.kind, *match.span())
        for char_class in self.classes:
            for candidate in re.finditer(char_class.pattern, text):
                for start, end in _find_high_entropy_spans(candidate, char_class):
                    allowed = any(
                        re.fullmatch(regex, text[start:end])
                        for regex in self.allow_list
                    )
                    if not allowed and 0 in covered[start:end]:
                        add_span(char_class.kind, start, end)
        return sorted(findings, key=lambda span: span[1])


def scan_secrets(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Add a `secrets` column of detected spans, replacing any existing column of that name.

    A span has a `kind`, a `start` and an exclusive `end` in code points. Texts are scanned in full,
    in linear time; null and empty texts have no spans. Rows are scanned independently, so duplicate
    rows get identical results. Empty input returns no rows. No shuffle is required.
    """
    configure_executors(docs.sparkSession)
    scanner = scanner or Scanner()
    prefilter = "|".join(
        f"(?:{rule.pattern})" for rule in scanner.signatures + scanner.classes
    )

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        # Prefilter with a single Arrow regex pass to skip the many texts with no candidates.
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            findings[i] = scanner.spans(texts[i].as_py())
        return pa.array(findings, _SPANS_TYPE)

    return unwrap_rows(wrap_rows(docs, secrets=scan_batch(sanitized_text())), "secrets")


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield each sliding window's entropy in bits per character, in constant time per step."""
    n_log_n = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    counts = Counter(candidate[: window_size - 1])
    total = sum(n_log_n[count] for count in counts.values())
    for outgoing, incoming in zip(
        candidate, candidate[window_size - 1 :], strict=False
    ):
        counts[incoming] += 1
        total += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        yield math.log2(window_size) - total / window_size
        total -= n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] - 1]
        counts[outgoing] -= 1


def _find_high_entropy_spans(
    candidate: re.Match, char_class: CharacterClass
) -> list[list[int]]:
    """Merge a candidate's high-entropy windows into spans.

    Gaps and margins shorter than a window are included, so that no part of a key is left exposed.
    """
    window_size, spans = char_class.window, []
    for start, entropy in enumerate(
        window_entropies(candidate[0], window_size), candidate.start()
    ):
        if entropy < char_class.min_bits:
            continue
        if not spans or start - spans[-1][1] >= window_size:
            near_start = start - candidate.start() < window_size
            spans.append([candidate.start() if near_start else start, 0])
        end = start + window_size
        spans[-1][1] = candidate.end() if candidate.end() - end < window_size else end
    return spans
