"""Finds licence notices: set phrases, and passages shared with known licences.

The known texts are whole licences, their standard file headers and short
notices.  They form one generalised suffix automaton over words.  Streaming a
document through it gives, at each word, the longest passage ending there that
some text contains (matching statistics).  Each long passage is credited to every
text that holds parts of it.  Parts that follow each other closely are chained
into one span, whose score is the share of the text that it covers.
"""

from __future__ import annotations

import functools
import json
import os
import re
from itertools import repeat

from pyspark.sql import DataFrame

from sensorium.llm.scan import WORD_BYTES, scan_texts

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def load_notices(path: str | None = None) -> list[tuple[str, str]]:
    """Label and text of the known licences, headers and notices; the file defaults to the one beside this module."""
    with open(path or os.path.join(os.path.dirname(__file__), "licenses.json"), encoding="utf-8") as file:
        return [(notice["label"], notice["text"]) for notice in json.load(file)]


def split_words(text: bytes) -> list[bytes]:
    """Words of a text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All passages of several sequences, with the sequences that hold each."""

    def __init__(self, sequences: list[str]):
        self.next, self.link, self.length, self.owners = [{}], [-1], [0], [set()]
        for owner, sequence in enumerate(sequences):
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol)
                state = last
                while state > 0 and owner not in self.owners[state]:
                    self.owners[state].add(owner)
                    state = self.link[state]

    def _add(self, length: int, follow: dict, link: int, owners: set) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.owners.append(owners)
        return len(self.next) - 1

    def _split(self, before: int, symbol: str) -> int:
        """The state reached from ``before``, holding no passage longer than that step allows."""
        target = self.next[before][symbol]
        if self.length[target] == self.length[before] + 1:
            return target
        copy = self._add(self.length[before] + 1, dict(self.next[target]), self.link[target], set(self.owners[target]))
        self.link[target] = copy
        while before >= 0 and self.next[before].get(symbol) == target:
            self.next[before][symbol] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, symbol: str) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._add(self.length[last] + 1, {}, 0, set())
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def longest_matches(self, text: str, least: int) -> list[tuple[int, int, set]]:
        """Start, end and owners of the passages of ``least`` symbols or more that cannot be extended."""
        found, state, length = [], 0, 0
        for at, symbol in enumerate(text):
            if symbol not in self.next[state] and length >= least:
                found.append((at - length, at, self.owners[state]))
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
        if length >= least:
            found.append((len(text) - length, len(text), self.owners[state]))
        return found


class NoticeIndex:
    """The words of known texts as single characters, their automaton, and the texts that hold each short passage."""

    def __init__(self, texts: tuple[str, ...], phrases: tuple[str, ...], least_words: int):
        words = [split_words(text.encode()) for text in (*texts, *phrases)]
        self.code = {word: chr(256 + i) for i, word in enumerate(dict.fromkeys(w for part in words for w in part))}
        spelled = ["".join(map(self.code.get, part)) for part in words]
        self.texts, self.phrases = spelled[:len(texts)], spelled[len(texts):]
        self.automaton = SuffixAutomaton(self.texts)
        self.holders: dict[str, list[int]] = {}
        for owner, text in enumerate(self.texts):
            for passage in {text[i:i + least_words] for i in range(len(text) - least_words + 1)}:
                self.holders.setdefault(passage, []).append(owner)


@functools.lru_cache(maxsize=1)
def notice_index(texts: tuple[str, ...], phrases: tuple[str, ...], least_words: int) -> NoticeIndex:
    """The index of these texts, built once per Python worker."""
    return NoticeIndex(texts, phrases, least_words)


def clearest(spans: list[tuple[int, int, int, float, str]]) -> list[tuple[int, int, int, float, str]]:
    """Of spans (start, end, words, score, label) at one place, the one with most words, then the highest score."""
    kept = []
    for span in sorted(spans, key=lambda s: (-s[2], -s[3], s[0], s[4])):
        if all(2 * (min(span[1], other[1]) - max(span[0], other[0])) <= span[1] - span[0] for other in kept):
            kept.append(span)
    return sorted(kept, key=lambda s: (s[0], s[1], s[4]))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, phrases: dict[str, str] = PHRASES,
                  least_words: int = 4, max_gap: int = 3, least_cover: float = 0.6, least_passage: int = 40) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` (label, word) and ``notices`` (label, start, end, score).

    ``phrases`` has every place where the words of a phrase stand
    consecutively.  ``notices`` has the passages that cover at least
    ``least_cover`` of a known text, or ``least_passage`` of its words, by matches
    of ``least_words`` words or more.  Between them may stand ``max_gap`` other
    words, or a tenth of the words matched so far, which leaves room for the names
    of holders.  Licences share paragraphs: a passage counts for the text that
    shares most words with it.  Positions count words from 0; ``end`` is exclusive.
    The known texts default to ``load_notices()``.

    One row per input row.  Null and empty texts have no words; repeated rows
    are scanned each on their own; other columns are ignored.
    """
    labels, texts = zip(*(load_notices() if notices is None else notices))
    sought_phrases = tuple(phrases)

    def scanner():
        index = notice_index(texts, sought_phrases, least_words)
        code, holders, lengths = index.code, index.holders, list(map(len, index.texts))
        sought = list(zip(index.phrases, phrases.values()))
        run = re.compile(f"[^ ]{{{least_words},}}")

        def scan(text: bytes) -> tuple:
            words = split_words(text)
            codes = "".join(map(code.get, words, repeat(" ")))
            places = []
            for phrase, label in sought:
                at = codes.find(phrase)
                while at >= 0:
                    places.append({"label": label, "word": at})
                    at = codes.find(phrase, at + 1)
            chains: dict[int, list[list[int]]] = {}
            for part in run.finditer(codes):
                seen = part.start()
                for first, last, _ in index.automaton.longest_matches(part[0], least_words):
                    for start in range(max(seen, first + part.start()), last + part.start() - least_words + 1):
                        end = start + least_words
                        for owner in holders[codes[start:end]]:
                            chain = chains.setdefault(owner, [])
                            if (chain and start - chain[-1][1] <= max(max_gap, chain[-1][2] // 10)
                                    and chain[-1][2] < lengths[owner]):
                                chain[-1][2] += end - max(start, chain[-1][1])
                                chain[-1][1] = end
                            else:
                                chain.append([start, end, least_words])
                        seen = start + 1
            spans = [(start, end, n, min(1.0, n / lengths[owner]), labels[owner])
                     for owner, chain in chains.items() for start, end, n in chain
                     if n >= min(least_passage, least_cover * lengths[owner])]
            return len(words), places, [{"label": label, "start": start, "end": end, "score": score}
                                        for start, end, _, score, label in clearest(spans)]

        return scan

    return scan_texts(docs, scanner, "n_words BIGINT, phrases ARRAY<STRUCT<label: STRING, word: BIGINT>>,"
                                     " notices ARRAY<STRUCT<label: STRING, start: BIGINT, end: BIGINT, score: DOUBLE>>")
