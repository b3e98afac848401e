"""Finds credentials in texts: by their form, and as strings that a tokenizer cannot compress.

A byte-pair vocabulary covers natural text and ordinary identifiers with long
tokens.  A random string falls apart into tokens of one or two characters, so a
low number of characters per token exposes keys that no pattern describes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import DataFrame

from sensorium.llm.scan import scan_texts, tokenizer_file

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
PART = re.compile(rb"[A-Za-z0-9]+")

#: Strings that look random but are public by nature: digests by their length, and UUIDs.
KNOWN = re.compile(
    rb"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    rb"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")

#: How the byte-pair vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _mask(pattern: re.Pattern) -> bytes:
    """Translation table that turns the bytes of a character class into x and all others into spaces."""
    return bytes(120 if re.fullmatch(pattern, bytes([b])) else 32 for b in range(256))


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding stored as a rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def scan_secrets(docs: DataFrame, ranks_path: str | None = None, max_chars_per_token: float = 2.0) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (code points, end exclusive) of each secret.

    Kinds: ``assign`` (a value assigned to a name such as password or token),
    ``access`` (access key ids), ``hex`` (24 or more hex digits) and ``random``:
    20 or more characters, letters among them, with at most
    ``max_chars_per_token`` characters per token, that are no known digest or
    UUID and do not overlap a span of another kind.  Where a run of such
    characters holds ordinary words, as a path before a key does, the stretches
    between these words are judged each on their own.

    One row per input row.  Null and empty texts have no spans; repeated rows
    and ids are scanned each on their own; other columns are ignored.
    """
    path = ranks_path or tokenizer_file("byte_bpe_50k.tiktoken")
    hex_mask, run_mask = _mask(re.compile(rb"[0-9a-f]")), _mask(re.compile(rb"[A-Za-z0-9+/_=-]"))

    def scanner():
        encoding = load_encoding(path)

        def is_dense(*parts: bytes) -> bool:
            return sum(map(len, parts)) <= max_chars_per_token * sum(len(encoding.encode_ordinary(p.decode())) for p in parts)

        def is_random(text: bytes) -> bool:
            if len(text) < 20 or KNOWN.fullmatch(text) or not re.search(rb"[A-Za-z]", text):
                return False
            # a separator is a token of its own, which would make names in capitals look random
            return is_dense(text) if re.search(rb"[0-9]", text) else is_dense(*PART.findall(text))

        def stretches(run: re.Match) -> list[tuple[int, int]]:
            """Where the parts of a run lie that follow each other without an ordinary word between them."""
            groups = [[]]
            for part in PART.finditer(run[0]):
                if len(part[0]) >= 4 and not is_dense(part[0]):
                    groups.append([])
                else:
                    groups[-1].append(part)
            spans = [(group[0].start(), group[-1].end(), len(group)) for group in groups if group]
            # many short parts are a date or a list of abbreviations, not a key
            return [(run.start() + start, run.start() + end) for start, end, n in spans if end - start >= 6 * n]

        def random_spans(text: bytes, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
            fits = lambda span: (not any(start < span[1] and span[0] < end for _, start, end in taken)
                                 and is_random(text[slice(*span)]))
            for run in CANDIDATE.finditer(text):
                for span in [run.span()] if fits(run.span()) else filter(fits, stretches(run)):
                    yield "random", *span

        def scan(text: bytes) -> tuple:
            found = []
            lower = text.lower()
            if any(hint in lower for hint in ASSIGN_HINTS):
                found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
            if b"AKIA" in text:
                found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
            if b"x" * 24 in text.translate(hex_mask):
                found += [("hex", *m.span()) for m in HEX.finditer(text)]
            if b"x" * 20 in text.translate(run_mask):
                found += list(random_spans(text, found))
            found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
            return (_code_points(text, found),)

        return scan

    return scan_texts(docs, scanner, "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>")


def _code_points(text: bytes, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Byte offsets of spans, sorted by start, as code point offsets (matches are ASCII)."""
    out, at, chars = [], 0, 0
    for kind, start, end in spans:
        chars += len(text[at:start].decode("utf-8", "replace"))
        at = start
        out.append({"kind": kind, "start": chars, "end": chars + end - start})
    return out
