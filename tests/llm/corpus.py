"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two THREE",
    "  leading and trailing  \n",
    "ÀÉÎ stay upper, a b c\u0085d and e\x1cf stay joined",
    "they're 1,234.50 o'clock...  I'LL go\n\n\nnow ,then .",
    "emoji 👩‍🔬🙂 and 漢字かな交じり文 and е́ привет  мир 　 x",
    "a \x00 nul and <|endoftext|> inside<|endoftext|>.",
    "x" * 5000,
    "again " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label fingerprint component_id node spans ids start length offset sequence_id pool "
    "block shard digest original point copies usable dimensions rank _hash identity scope"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra to vé di un".split()
    word_ids = rng.choices(
        range(vocab_size), [1 / (n + 2) for n in range(vocab_size)], k=num_words
    )
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions and potentially conflicting columns."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("unrelated")))


def make_edge_case_rows(
    extra_texts: Sequence[str] = (),
) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000), *extra_texts], start=-3)
    )
    return [*rows, rows[4], (None, "no id at all"), (2**62, generate_text(1, 50))]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def sort_by_first_column(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples sorted by the first column, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: (row[0] is None, row[0] or 0, repr(row[1:3]))
    )
