"""Pre-tokenize texts for a byte-level BPE tokenizer so each distinct piece is encoded once.

Such a tokenizer never merges across the matches of its split pattern. Texts are split here only
where that pattern is guaranteed to split too: before whitespace that follows a non-whitespace
character, and before ASCII punctuation that follows a letter or digit. Most pieces are then a
single pre-token. The library applies the full pattern to every piece, so the tokens are identical
to those from encoding the whole text.
"""

import os
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskmart.llm import batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded texts: ``codes`` index into a ``vocabulary`` of distinct pieces."""

    vocabulary: list[str]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, special_tokens: Sequence[str] = ()) -> "Pieces":
        """Split texts into pieces, never splitting inside any of the ``special_tokens``."""
        data, bounds = batches.text_bytes(texts)
        is_non_space = ~batches.character_byte_mask(data, str.isspace)
        is_ascii_space = batches.character_byte_mask(
            data, string.whitespace.__contains__
        )
        is_alnum = batches.character_byte_mask(data, _is_stable_alphanumeric)
        is_punct = batches.character_byte_mask(data, string.punctuation.__contains__)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (is_non_space[:-1] & is_ascii_space[1:]) | (
            is_alnum[:-1] & is_punct[1:]
        )
        for token in map(str.encode, special_tokens):
            if token in (raw := data.tobytes()):
                for match in re.finditer(b"(?=%s)" % re.escape(token), raw):
                    is_split[match.start() + 1 : match.start() + len(token)] = False
        is_split[bounds] = True
        offsets = np.flatnonzero(is_split)
        return cls(
            *batches.distinct(batches.to_string_array(data, offsets)),
            np.searchsorted(offsets, bounds),
        )


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer that is broadcast as JSON and loaded once per Python worker."""

    state: Broadcast

    @classmethod
    def of(cls, spark: SparkSession, tokenizer: Tokenizer) -> "SharedTokenizer":
        """Broadcast a tokenizer. The payload size is proportional to its vocabulary."""
        return cls(
            spark.sparkContext.broadcast({"json": tokenizer.to_str(), "cache": {}})
        )

    @property
    def cache(self) -> dict:
        """The worker-local cache, which persists across tasks."""
        return self.state.value["cache"]

    def load(self) -> Tokenizer:
        """Return this worker's tokenizer, deserializing it on first use."""
        state = self.state.value
        if "loaded" not in state:
            state["loaded"] = Tokenizer.from_str(state["json"])
        return state["loaded"]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all pieces in one call, returning the token ids and the token count per piece."""
        encoding = self.load().encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        piece_indices = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.int32), np.bincount(
            piece_indices, minlength=len(pieces)
        )


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, filename)


def _is_stable_alphanumeric(character: str) -> bool:
    """Check for a letter or digit below U+0500, where all Unicode versions in use agree."""
    return character < "\u0500" and character.isalnum()
