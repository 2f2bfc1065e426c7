"""Helpers for building small test corpora. All text, including low-quality and toxic examples, is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.tables import create_summary_df

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni mo ya".split(),
    "bb": "sch ber ung ein lich ge st ür äu pf".split(),
    "cc": "ло ва ни ст ко ре да ми пу же".split(),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "123 456 !!!",
    "É é   \x1c \x85 \x00 😀 J̌",
    "it's we'll 'tis ''s  \n\n x <|endoftext|> End.",
    "x" * 50_000,
    " ".join(f"w{n % 977}" for n in range(12_000)),
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "id",
    "size",
    "block",
    "draw",
    "row",
    "length",
    "kept",
    "component_id",
    "held_out",
    "toxic",
)


def generate_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 2, 3, 3))))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_low_quality_text(rng: random.Random, variant: int) -> str:
    words = generate_prose(rng, 80).split()
    variants = (
        (word + rng.choice(("###", "$$$", "***")) for word in words),
        (word.upper() + "!!" for word in words[:20] * 4),
        (word for word in words[:3] for _ in range(25)),
        (word + " |" for word in words),
    )
    return " ".join(variants[variant % len(variants)])


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        create_summary_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMN_NAMES))
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
