"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

SYLLABLES = ("ta", "ne", "ri", "so", "lu", "mi", "ka", "po", "de", "vo", "gan", "bel")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "Word",
    "two  words ",
    "a a a a a a a a",
    "It's 12,345.6 -- isn't it?!  \n\n  We'll see:'s",
    "ÉCOLE école e\u0301cole ΟΔΟΣ İstanbul straße ÿ×÷",
    "no\u00a0break\u2003em\x1cfield\x85next\u2028line \u00a0 end\x00nul",
    "日本語のテキスト 😀👍🏽 \ufeff",
    "<|endoftext|> <unk> ▁piece Āā",
    "line\nline\n\n\nline\r\n \n ",
    "x" * 3000,
    "x" * 2999 + "y",
]


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Replace the words at the given positions."""
    return " ".join(replacements.get(i, word) for i, word in enumerate(text.split()))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_keyed_documents(spark, enumerate(texts))


def make_keyed_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, "doc_id bigint, text string", rows).coalesce(2)


def append_invalid_utf8(docs: DataFrame) -> DataFrame:
    """Deliberately corrupt each text by appending an invalid UTF-8 byte."""
    return docs.withColumn("text", F.concat("text", F.lit(b"\xff").cast("string")))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's own columns."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("extra")))


def generate_labelled_texts(count: int) -> list[tuple[str, int]]:
    """Generate (text, toxicity label) pairs.

    Every fourth text contains two synthetic insults with a shared stem and random suffixes.
    """
    rng, examples = Random(0), []
    for seed in range(count):
        text, is_toxic = (
            generate_text(seed, n_words := rng.randint(55, 200)),
            seed % 4 == 0,
        )
        positions = rng.sample(range(n_words), 2 * is_toxic)
        insults = {i: "zorb" + rng.choice(SYLLABLES) for i in positions}
        examples.append((replace_words(text, insults), int(is_toxic)))
    return examples
