"""Count the tokens of texts of any length with a tokenizer of the tokenizers library.

A text that is too long to encode at once is encoded in overlapping chunks. The next
chunk may start in the middle of a word, so its first tokens may be wrong, but soon both
chunks start a word at the same character. A tokenizer finds its words from left to right
and looks at nothing before them, so from such a common boundary on the later chunk is
right, and up to it the earlier one is. The counts are spliced there. Where the overlap
has no common boundary, as within a very long word, it is doubled.

Most tokenizers that drop white space also treat what stands between two spaces alike
wherever it stands. With such a one, each distinct piece of the shorter texts is encoded
once and its count is used again, since most words of a text are frequent ones.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

#: Characters encoded at once, and characters that neighbouring chunks share at first.
CHUNK, OVERLAP = 1 << 15, 1 << 9
#: Characters of short texts that are encoded together.
TOGETHER = 1 << 19
#: Characters before a chunk's end whose words may depend on what follows, beside the
#: longest added token.
LOOKAHEAD = 32
#: Characters of pieces whose counts a worker remembers.
REMEMBERED = 1 << 21
TOKEN_LIMIT = 2048


def _word_starts(encoding: Encoding, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in the text, and the number of tokens before each."""
    words = np.array(encoding.word_ids, dtype=np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-1))
    offsets = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)
    starts, kept = np.unique(offsets[first, 0], return_index=True)
    return starts + at, first[kept]


class TokenCounter:
    """Counts tokens in one Python worker."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP,
                 spaces_separate: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [len(t["content"]) for t in json.loads(definition).get("added_tokens") or []]
        self.margin = LOOKAHEAD + max(added, default=0)
        self.chunk, self.overlap = chunk, max(overlap, 2 * self.margin)
        self.spaces_separate = spaces_separate
        self.known: dict[str, int] = {}
        self.known_length = 0

    def _encoded(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return *_word_starts(encoding, start), len(encoding)

    def count_long(self, text: str) -> int:
        """Tokens of one text, encoded in chunks."""
        total, skipped, overlap = 0, 0, self.overlap
        start, end = 0, self.chunk
        words, before, size = self._encoded(text, start, end)
        while end < len(text):
            next_start, next_end = end - overlap, end + self.chunk
            later, later_before, later_size = self._encoded(text, next_start, next_end)
            common, i, j = np.intersect1d(words, later, assume_unique=True, return_indices=True)
            stable = np.flatnonzero((common > next_start) & (common <= end - self.margin))
            if len(stable):
                cut = stable[-1]
                total += int(before[i[cut]]) - skipped
                skipped = int(later_before[j[cut]])
                words, before, size = later, later_before, later_size
                start, end, overlap = next_start, next_end, self.overlap
            else:
                end += overlap
                overlap *= 2
                words, before, size = self._encoded(text, start, end)
        return total + size - skipped

    def _count_whole(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def _count_pieces(self, texts: list[str]) -> list[int]:
        """Tokens of each text as the sum over its pieces between spaces and line feeds."""
        if self.known_length > REMEMBERED:
            self.known, self.known_length = {}, 0
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self._count_whole(new)))
        self.known_length += sum(map(len, new))
        return [sum(map(self.known.__getitem__, own)) for own in pieces]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        counts, waiting, length = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                counts[i] = self.count_long(text)
            elif text:
                waiting.append(i)
                length += len(text)
            if waiting and (length > TOGETHER or i == len(texts) - 1):
                count_short = self._count_pieces if self.spaces_separate else self._count_whole
                for k, found in zip(waiting, count_short([texts[k] for k in waiting])):
                    counts[k] = found
                waiting, length = [], 0
        return counts


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = TOKEN_LIMIT, spaces_separate: bool = False) -> DataFrame:
    """Tokens of every whole text.

    ``definition`` is the content of the tokenizer's JSON file, whose words must not
    depend on the text before them. Nothing is added to a text, cut off or padded;
    strings of special tokens in it count as the tokenizer takes them. Returns one row
    per row of ``docs``: the id, ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit``,
    which tells if there are more than ``limit``. A null or empty text has no tokens.
    Rows may repeat, ids may be null, other columns are ignored.

    Set ``spaces_separate`` for a tokenizer that drops spaces and line feeds, and whose
    tokens and added tokens never span them nor depend on what is beyond them. Counts are
    the same without it, but take several times as long.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition, spaces_separate=spaces_separate)
        for batch in batches:
            counts = []
            for start in range(0, len(batch), 256):
                counts += counter.count(batch.column("text")[start:start + 256].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
    return found.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                        (F.col("n_tokens") > limit).alias("over_limit"))
