"""SentencePiece ids for documents and back, for merge-type (BPE) models.

A text is encoded by walking through it with the longest vocabulary piece that
starts at each position. A piece may follow another only if merging their joint
text again gives just these two pieces; where nothing fits, the walk steps back
and marks the position as failed. A sequence whose neighbours all fit is the
one that merging the whole text would give.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.common import make_room, row_slices

SPACE = "▁"
NEVER = float("-inf")
#: Encoded words remembered by a worker, 150 to 400 bytes each. Longer ones than LONGEST characters, as in
#: languages without spaces, are encoded each time.
REMEMBERED, LONGEST = 250_000, 40
#: Bytes of text that one step looks at, besides a single longer text.
STEP_BYTES = 4_000_000


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text wherever no piece reaches across: before spaces, and between characters that no piece connects.

    Characters that stand side by side in a piece are of one kind. A word is a run
    of one kind with the spaces before it, as no piece has a space after another character.
    """
    kind: dict[str, set[str]] = {}
    for piece in pieces:
        solid = piece.lstrip(SPACE)
        for a, b in zip(solid, solid[1:]):
            one, other = sorted((kind.setdefault(a, {a}), kind.setdefault(b, {b})), key=len)
            if one is not other:
                other |= one
                kind.update(dict.fromkeys(one, other))
    runs = {id(x): "[" + re.escape("".join(sorted(x))) + "]+" for x in kind.values()}
    return re.compile(f"{SPACE}*(?:{'|'.join([*runs.values(), f'[^{SPACE}]'])})|{SPACE}+", re.DOTALL)


class TokenTexts(dict):
    """The ids of a piece in decimal. A character outside the vocabulary has one for each of its bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: list[int]):
        super().__init__((piece, str(i)) for piece, i in ids.items())
        self.byte_ids = byte_ids

    def __missing__(self, character: str) -> str:
        return ",".join(str(self.byte_ids[b]) for b in character.encode())


class PieceModel:
    """The vocabulary of a merge-type model, with encoding and decoding."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids, self.score, self.bytes_of = {}, {}, []
        byte_ids = [0] * 256
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif library.is_control(i):
                self.bytes_of.append(b"")
            elif library.is_unknown(i):
                self.bytes_of.append(" ⁇ ".encode())
            else:
                ids[piece], self.score[piece] = i, library.get_score(i)
                self.finder.add_word(piece)
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        self.finder.make_automaton()
        self.word = word_pattern(ids)
        self.ids = TokenTexts(ids, byte_ids)
        #: For each piece the longest other one that it begins with, or its first character.
        self.shorter = {x: next((x[:n] for n in range(len(x) - 1, 1, -1) if x[:n] in ids), x[:1] if len(x) > 1 else "") for x in ids}
        self.widest = max((len(x) for x in ids if not x.strip(SPACE)), default=1)
        self.text_of_id = {str(i): x for i, x in enumerate(self.bytes_of)}
        self.borders: dict[str, tuple[list, list] | None] = {}
        self.fits = lru_cache(maxsize=100_000)(self._fits)
        self.words: dict[str, str] = {}

    def merges(self, text: str) -> Iterator[tuple[float, int, list[str]]]:
        """Join the neighbours with the best-scored joint piece, leftmost first, until none are left.

        Gives each merge's score and place and what the text then consists of.
        """
        parts = list(text)
        while len(parts) > 1:
            joint = [self.score.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((x for x in joint if x is not None), default=None)
            if best is None:
                break
            at = joint.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            yield best, at, parts

    def merged(self, text: str) -> list[str]:
        parts = list(text)
        for _, _, parts in self.merges(text):
            pass
        return parts

    def _border(self, piece: str) -> tuple[list, list] | None:
        """What a piece has at its left and right end while it is merged, each with the score at which that changes.

        A merge waits for those before it, so the lowest score so far counts.
        A text that does not merge into one piece has none.
        """
        left, right, lowest, parts = [[piece[0], NEVER]], [[piece[-1], NEVER]], 0.0, [piece[0]]
        for score, at, parts in self.merges(piece):
            lowest = min(lowest, score)
            for end, changed, part in ((left, at == 0, parts[0]), (right, at == len(parts) - 1, parts[-1])):
                if changed:
                    end[-1][1] = lowest
                    end.append([part, NEVER])
        return (left, right) if parts[0] == piece else None

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the joint text gives just these two pieces.

        It does unless, at some point, what stands left and right of the border
        would sooner merge with each other than change on its own side.
        """
        for piece in (left, right):
            if piece and piece not in self.borders:
                self.borders[piece] = self._border(piece) if piece in self.shorter or len(piece) == 1 else None
        if self.borders[right] is None or not left:
            return self.borders[right] is not None
        befores, afters, i, j = self.borders[left][1], self.borders[right][0], 0, 0
        while True:
            (before, next_before), (after, next_after) = befores[i], afters[j]
            joint = self.score.get(before + after, NEVER)
            if joint > next_before and joint >= next_after and joint != NEVER:
                return False
            if next_before == next_after == NEVER:
                return True
            if next_before >= next_after:
                i += 1
            else:
                j += 1

    def split(self, word: str) -> list[str]:
        """The pieces of a word; characters outside the vocabulary stand alone."""
        fits, shorter, end = self.fits, self.shorter, len(word)
        longest = [1] * end
        for last, size in self.finder.iter(word):
            longest[last - size + 1] = size
        failed = bytearray(end + 1)
        pieces, at, left, piece = [], 0, "", word[:longest[0]]
        while at < end:
            while piece and (failed[at + len(piece)] or not fits(left, piece)):
                piece = shorter.get(piece, "")
            if piece:
                pieces.append(piece)
                at, left = at + len(piece), piece
                if at < end:
                    piece = word[at:at + longest[at]]
            else:
                failed[at] = 1
                last = pieces.pop()
                at, left, piece = at - len(last), pieces[-1] if pieces else "", shorter.get(last, "")
        return pieces

    def spaces(self, count: int) -> list[str]:
        """Pieces of spaces alone. Their scores are equal, so merging fills the longest piece from the left."""
        whole, rest = divmod(count, self.widest)
        return [SPACE * self.widest] * whole + self.merged(SPACE * rest)

    def encode_word(self, word: str) -> str:
        before = len(word) - len(word.lstrip(SPACE))
        if before == len(word):
            pieces = self.spaces(before)
        else:
            pieces = self.split(word[max(0, before - 1):])
            if before > 1:  # the last space belongs to the word if it merges with it, else to the others
                free = pieces[0] == SPACE
                pieces = self.spaces(before - 1 + free) + pieces[free:]
        return ",".join(map(self.ids.__getitem__, pieces))

    def encode(self, text: str) -> str:
        """Ids in decimal, joined by commas; an empty text has none."""
        if not text:
            return ""
        words = self.word.findall(SPACE + text.replace(" ", SPACE))
        known = self.words
        distinct = set(words)
        make_room(known, len(distinct), REMEMBERED)
        new = distinct.difference(known)
        for word in new:
            known[word] = self.encode_word(word)
        ids = ",".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST:
                del known[word]
        return ids

    def decode(self, ids: str) -> str:
        """The text of comma-joined ids, without the space that encoding puts first."""
        if not ids:
            return ""
        data = b"".join(map(self.text_of_id.__getitem__, ids.split(",")))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _mapped(rows: DataFrame, model_path: str, steps: dict[str, str]) -> DataFrame:
    """Replace the last column of `rows` by one column for each step: a method of the model on the step before it."""
    with open(model_path, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    schema = rows.drop(rows.columns[-1]).withColumns({out: F.lit("") for out in steps}).schema

    def convert(batches):
        for batch in batches:
            for part in row_slices(batch, batch.num_columns - 1, STEP_BYTES):
                values, made = part.column(part.num_columns - 1).to_pylist(), []
                for method in steps.values():
                    turn = getattr(load_model(model.value), method)
                    values = [turn(x) for x in values]
                    made.append(pa.array(values, pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    return rows.mapInArrow(convert, schema)


def encode_pieces(docs: DataFrame, model_path: str, decoded: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id, n_tokens, ids` for each row: all ids of the text in decimal, joined by commas.

    The ids are those of the sentencepiece library without begin or end ids.
    A missing or empty text has no ids. Rows are independent: repeated rows and
    missing document ids stay as they are, and nothing is shuffled. With
    `decoded`, a column `text` has what the ids decode to, made in the same pass.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n_commas = F.octet_length("ids") - F.octet_length(F.replace("ids", F.lit(","), F.lit("")))
    n_tokens = F.when(F.col("ids") == "", 0).otherwise(n_commas + 1)
    steps = {"ids": "encode"} | ({"text": "decode"} if decoded else {})
    return _mapped(rows, model_path, steps).select("doc_id", n_tokens.cast("long").alias("n_tokens"), *steps)


def decode_pieces(tokens: DataFrame, model_path: str) -> DataFrame:
    """Replace the `ids` of `encode_pieces` by the `text` they stand for; other columns stay.

    Bytes that are no UTF-8 become U+FFFD.
    """
    return _mapped(tokens.select(*(x for x in tokens.columns if x != "ids"), "ids"), model_path, {"text": "decode"})
