"""Counts the tokens of a unigram tokenizer without producing them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming carries the best score and its number of pieces.
No piece holds a space behind another character, nor a line feed, so texts fall
into words whose counts add up, and the count of a repeated word is remembered.
"""

from __future__ import annotations

import re

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from sensorium.llm.scan import WordCache, scan_texts, tokenizer_file

SPACE = "▁"  # stands for a space in pieces


def load_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounter:
    """Counts the pieces of the best-scoring segmentation of a string.

    Ties go to the segmentation whose last piece is longer, as in unigram
    tokenizers.  A character that no piece covers alone costs ten below the
    lowest score and counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        if any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("a piece holds a line feed, or a space behind another character")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max(map(len, pieces), default=1)
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(0.0, *pieces.values()) - 10

    def count(self, text: str) -> int:
        width = self.longest + 1  # only positions that a piece can reach back to are kept, in turn
        best, pieces = [0.0] * width, [0] * width
        matches = self.automaton.iter(text)
        at, match = next(matches, (-1, None))
        for end, char in enumerate(text):
            top, length, n = None, 0, 0
            while at == end:
                size, score = match
                start = (end + 1 - size) % width
                score += best[start]
                if top is None or score > top or score == top and size > length:
                    top, length, n = score, size, pieces[start] + 1
                at, match = next(matches, (-1, None))
            if char not in self.single:
                score = best[end % width] + self.unknown
                if top is None or score > top:
                    top, n = score, pieces[end % width] + len(char.encode())
            best[(end + 1) % width], pieces[(end + 1) % width] = top, n
        return pieces[len(text) % width]


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` under the unigram vocabulary stored in a sentencepiece model.

    A space is put before the text, as the tokenizer does.  One row per input
    row; null and empty texts have no tokens; other columns are ignored.
    """
    path = model_path or tokenizer_file("piece_bpe_32k.model")

    def scanner():
        counter = PieceCounter(load_pieces(path))

        def of_word(word: bytes) -> int:
            text = word.decode("utf-8", "replace")
            return 1 + (counter.count(text[1:]) if text[1:] else 0) if text[:1] == "\n" else counter.count(SPACE + text)

        def of_spaced(part: bytes) -> int:
            return 1 if part == b"\n" else counter.count(part.decode("utf-8", "replace").replace(" ", SPACE))

        words, spaced = WordCache(of_word), WordCache(of_spaced, 100_000)

        def scan(text: bytes) -> tuple:
            if not text:
                return (0,)
            if b"  " in text or b" \n" in text or text[:1] in (b" ", b"\n"):  # several spaces may form one piece
                return (sum(map(spaced.__getitem__, re.findall(rb"\n| +[^ \n]*|[^ \n]+", b" " + text))),)
            return (sum(map(words.__getitem__, text.replace(b"\n", b" \n").split(b" "))),)

        return scan

    return scan_texts(docs, scanner, "n_tokens BIGINT")
