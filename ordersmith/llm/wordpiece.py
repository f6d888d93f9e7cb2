"""Count word pieces by longest match in linear time, without building the pieces.

The vocabulary's pieces form a trie. When no piece continues with the next
character, a failure link leads to the state in which matching goes on, and
the number of pieces that are final by then was counted when the link was
made. Each character is therefore read once, however long the pieces are.

A word whose first letters begin no piece starts with the bare word-start
piece. Characters that are no piece themselves are spelled in byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

CACHED_WORDS = 300_000
MARK = "▁"  # begins the pieces that begin a word
UNKNOWN = 1 << 40  # marks unknown words within a sum of counts


class PieceCounter(dict):
    """Number of pieces of a word; the mapping itself caches it.

    ``starts`` are the pieces that begin a word, without their mark, so that an
    empty one is the bare mark; ``rests`` are those that continue a word. With
    ``spelled``, a character that no piece covers counts as its UTF-8 bytes, and
    so does a mark without a piece of its own. Otherwise a word that can't be
    cut into pieces counts as one unknown piece.
    """

    def __init__(self, starts: Iterable[str], rests: Iterable[str], spelled: bool = False):
        super().__init__()
        starts, rests = set(starts), set(rests)
        self.spelled = spelled
        bare = 1 if "" in starts else len(MARK.encode()) if spelled else 0
        letters = {letter for piece in starts | rests for letter in piece} - rests if spelled else set()
        self.next: list[dict[str, int]] = [{}, {}]  # states 0 and 1: at a word's beginning, and inside it
        final = [0, 0]  # pieces that a match ending here counts as
        for root, pieces in ((0, starts), (1, rests), (1, letters)):
            for piece in filter(None, pieces):
                state = root
                for letter in piece:
                    if letter not in self.next[state]:
                        self.next[state][letter] = len(self.next)
                        self.next.append({})
                        final.append(0)
                    state = self.next[state][letter]
                final[state] = len(piece.encode()) if pieces is letters else 1
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        if bare:
            self.fail[0], self.popped[0] = 1, bare
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for letter, state in self.next[parent].items():
                    below.append(state)
                    if final[state]:
                        self.fail[state], self.popped[state] = 1, final[state]
                        continue
                    at, count = self.fail[parent], self.popped[parent]
                    while at is not None and letter not in self.next[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    if at is not None:
                        self.fail[state], self.popped[state] = self.next[at][letter], count
            level = below

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 40:
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        if not word:
            return 0
        state, count = 0, 0
        for letter in word:
            while letter not in self.next[state]:
                if state == 1 and self.spelled:
                    count += len(letter.encode())
                    break
                count += self.popped[state]
                state = self.fail[state]
                if state is None:
                    return UNKNOWN + 1
            else:
                state = self.next[state][letter]
        while state != 1:
            count += self.popped[state]
            state = self.fail[state]
            if state is None:
                return UNKNOWN + 1
        return count


def vocabulary(path: str | None = None) -> tuple[list[str], list[str], bool]:
    """Pieces that begin and that continue a word, and whether there are byte pieces for all other characters.

    They come from a SentencePiece model (default: the one in TOKENIZER_DIR).
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = model.id_to_piece(ids)
    spelled = any(map(model.is_byte, range(model.get_piece_size())))
    return [p[1:] for p in pieces if p[0] == MARK], pieces, spelled  # a text may hold the mark itself


_ready: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, pieces: tuple[list[str], list[str], bool] | None = None) -> DataFrame:
    """Count the word pieces of whole texts in ``docs`` (doc_id, text).

    Words are what white space separates. Returns doc_id, n_words, n_tokens and
    n_unknown, a row for each input row; a null text has no words.
    """
    starts, rests, spelled = pieces or vocabulary()
    key = hash((tuple(starts), tuple(rests), spelled))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ready:  # kept between the tasks of a process
            _ready.clear()
            _ready[key] = PieceCounter(starts, rests, spelled)
        pieces_of = _ready[key].__getitem__
        for batch in batches:
            n_words, totals = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                n_words.append(len(words))
                totals.append(sum(map(pieces_of, words)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_words, pa.int64()),
                    pa.array([t % UNKNOWN for t in totals], pa.int64()),
                    pa.array([t // UNKNOWN for t in totals], pa.int64()),
                ],
                ["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_unknown long")


def token_counts_query(spark, tables_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
