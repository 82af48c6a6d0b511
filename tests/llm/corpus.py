"""Builders for small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = "block key size shard slot score kept label row number digest ids start _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's  Two,\r\nlines.\n\nThe end \n",
    "ÉΣ 漢字 🙂\u00a0x \u2003y E\u0301 \x00\x01 z",
    "a <|endoftext|> b",
    "x" * 3000,
]

# Short texts with many characters that tokenisers split on.
tricky_texts = strategies.text(
    "aetHsE'.,_!1 \n\r\t\x01\x1c\x85\u00a0\u2003\u0301éİ×漢🙂", max_size=24
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, each two to six letters long by default."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    syllables = [consonant + vowel for consonant in "tnrsl" for vowel in "aeio"]
    return syllables[word_id % 20] + (
        _make_word(word_id // 20) if word_id >= 20 else ""
    )


def documents(spark: SparkSession, texts: list, ids=None, langs=None) -> DataFrame:
    """Build a documents DataFrame that includes `CLASHING_COLUMNS`. `ids` default to 0, 1, ..."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or [None] * len(texts), pa.string()),
        }
    )
    return with_clashing_columns(spark.createDataFrame(table))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def edge_case_rows() -> tuple[list, list]:
    """Return texts and ids that include nulls in both, a very long text and a duplicate row."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        "no id here",
        "twice the same",
        "twice the same",
    ]
    return texts, [*range(len(texts) - 3), None, 99, 99]


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
