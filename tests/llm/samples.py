"""Synthetic texts and helpers for the corpus tests."""

import random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ter an so vel di ru nen ba é".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "  two\n\nwords \n",
    "no break em　wide \u0085next \x1cunit \x00nul",
    "é İstanbul ΟΔΟΣ ǅ ſ K 😀👩‍👧 汉字かな \U0010ffff",
    "it's we'LL  don't\n\n\n 1234567 3.14, a.b, c. ,",
    "a\n\n<|endoftext|>  <|endoftext|>x <|startoftext|> <|endoftext| <",
    "z" * 5000,
    "la " * 700,
]

# Names that the operators use for their internal columns.
CLASHING_COLUMNS = """id first anchor digest salt salts route words listed_0 result_0 rest_0 id_hash_0 key_0
    rank_0 count bytes copies content part value step_0 index_0 place_0 doc""".split()

edge_case_text_strategy = st.lists(
    st.sampled_from([*" \n\t\r\x0b  　.,'<sA1é", "  ", "<|endoftext|>", " the", "İ"])
    | st.characters(codec="utf-8"),
    max_size=25,
).map("".join)


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return [
        f"edit{seed}x{i}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def to_string_array(texts: list[str | None]) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a DataFrame of up to three partitions from texts or word lists. Ids default to the index."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(joined_texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_survive(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def reference_connected_components(
    ids: list[int], has_edge
) -> dict[int, tuple[int, int]]:
    """Map each id to the smallest id in its component and its own degree, by brute force."""
    neighbors = {a: [b for b in ids if b != a and has_edge(a, b)] for a in ids}
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return {a: (roots[a], len(neighbors[a])) for a in ids}
