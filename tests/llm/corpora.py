"""Synthetic test documents and the reference encoding for tokenizer tests."""

import base64
import random
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.pretokens import vocabulary_path

# Column names that collide with the operators' internal columns or need escaping.
CLASHING_COLUMNS = (
    *(
        "doc",
        "version",
        "size",
        "copies",
        "plan",
        "language",
        "Deduped",
        "dropped",
        "kept",
        "root",
    ),
    *(
        "score",
        "words",
        "lines",
        "n",
        "rank",
        "block",
        "sketch",
        "votes",
        "n_words",
        "a.b",
        "c`d",
    ),
)

# The pre-tokenization regex used with the BPE rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Synthetic texts covering common tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "it's we'll  they'd've 'tis ?'s 1990's x''s",
    "tabs\t\tand  two   three spaces \n \r\n end  ",
    "no-break\u00a0 space\u3000\u3000 wide\u2028line\u0085 next \x1c\x1f control\x00nul",
    "naïve café, 東京タワー。 Привет, мир! e\u0301, ½. 🙂👨\u200d👩\u200d👧 \U0010ffff",
    "before <|endoftext|>after<|endoftext|><|endoftext|> <|endoftext|",
    "x" * 3000 + "," + "9" * 500,
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def make_unique_words(seed, count: int) -> list[str]:
    """Generate words that are unique to the given seed."""
    return [f"w{seed}x{i}" for i in range(count)]


def make_synthetic_text(syllables: str, seed, num_words: int) -> str:
    """Generate text in a synthetic language built from the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_sentences(
    seed, count: int, syllables: str = "ka lo mi ne pu ra so ti vu we"
) -> str:
    """Generate synthetic sentences of ten words each."""
    sentences = (
        make_synthetic_text(syllables, f"{seed}/{i}", 10) for i in range(count)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_fuzz_texts(count: int) -> list[str]:
    """Generate random strings that exercise token boundaries."""
    rng = random.Random(3)
    parts = [*"  \n\t'.,<|aé7東\u00a0\u200b\x1d", "'s", "'ll", "the", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(count)]


def make_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
