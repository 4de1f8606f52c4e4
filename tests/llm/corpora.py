"""Small test corpora. All text is synthetic, including the insults and the corrupted samples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu ré sa ti vö zu an el ing or ch".split()
INSULTS = ("blockhead", "nincompoop", "dunderhead", "scoundrel")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "one",
    "Tab\tand\r\nlines\n\nTab\tand\r\n \n \nlines",
    "no\u00a0break\u2003em\x85next\x1cfile\x00nul",
    "ÉTÉ été e\u0301te\u0301 İSTANBUL ΟΔΟΣ straße ǅ ﬁn Ⅻ ½ ٣",
    "日本語のテキスト 한국어 \u1112\u1161\u11ab 😀👍🏽 \U0010ffff \U0001e900",
    "don't 'tis I'LL we've'd ''s !'s 'rent 'r ' 3's",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338 <|endoftext",
    "#*$%&|<> 12345 3.14 a_b-c ▁sign  two   three ",
    "x" * 20_000,
    "ab " * 30_000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic words with occasional line breaks. Short words repeat more often."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 11 + [".\n"]) for word in words).strip()


def replace_random_words(
    text: str, rng: random.Random, replacements: Iterable[str]
) -> str:
    """Substitute each replacement for a randomly chosen word in the text."""
    words = text.split(" ")
    for word in replacements:
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def inject_insults(
    text: str, rng: random.Random, insults: Iterable[str] = INSULTS
) -> str:
    return replace_random_words(
        text, rng, rng.choices(list(insults), k=2 + len(text.split()) // 60)
    )


def junk(text: str, rng: random.Random) -> str:
    """Corrupt the text by uppercasing, appending symbols to, or repeating every word."""
    corrupt = rng.choice(
        [
            lambda word: word.upper() + "!",
            lambda word: f"{word}$$",
            lambda word: f"{word} {word}",
        ]
    )
    return " ".join(map(corrupt, text.split()))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, columns: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in columns.split()})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
